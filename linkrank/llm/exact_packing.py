"""Pack token pieces into full sequences by looking up exact complements.

A sequence starts with the longest piece left.  Its gap is looked up among the
available lengths, then among sums of two and of three of them; a combination
that fills the gap exactly closes the sequence.  Where none exists, the piece
that fits best goes in and the smaller gap is looked up again.  A layout found
once is used as often as the counts of its lengths allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.placement import Layout, place
from linkrank.llm.storage import written
from linkrank.llm.tokens import token_pieces


def _filling(left: np.ndarray, gap: int, most: int) -> tuple[int, ...]:
    """Up to ``most`` available lengths that sum to ``gap``, fewest first, longest first; else none.

    ``left[n]`` is the number of unused pieces of length ``n``.
    """
    if left[gap]:
        return (gap,)
    if most == 1:
        return ()
    lengths = np.flatnonzero(left[: gap])[::-1]
    if not len(lengths) or lengths[0] * most < gap:
        return ()
    partners = gap - lengths
    paired = (lengths >= partners) & (left[partners] > (lengths == partners))
    if paired.any():
        first = int(lengths[paired.argmax()])
        return first, gap - first
    if most > 2:
        for first in map(int, lengths[lengths * 3 >= gap]):
            left[first] -= 1
            rest = _filling(left, gap - first, 2)
            left[first] += 1
            if rest:
                return first, *rest
    return ()


def exact_complement_plan(counts: dict[int, int], capacity: int) -> Iterator[Layout]:
    """Layouts of at most ``capacity`` that hold every counted piece once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    while left.any():
        layout, unused, gap = [], left.copy(), capacity
        while gap:
            more = _filling(unused, gap, 3) if layout else ()
            if not more:
                fitting = np.flatnonzero(unused[: gap + 1])
                if not len(fitting):
                    break
                more = (int(fitting[-1]),)
            layout += more
            gap -= sum(more)
            for length in more:
                unused[length] -= 1
        used = left - unused
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        yield tuple(layout), times


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``.  Documents longer than a sequence are cut every
    ``capacity`` tokens, no other is.

    * A null or empty text is one end-of-text token.
    * Repeated rows and null ids are packed like any other row.
    * Other columns are ignored; an empty table gives an empty result.
    """
    pieces = written(token_pieces(docs, id_col, text_col, capacity, tokenizer_path), "packing-pieces")
    return place(pieces, capacity, exact_complement_plan).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
