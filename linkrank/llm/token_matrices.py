"""Binary training sequences, packed by best-fit decreasing.

Lengths are placed from long to short.  Each goes into the open sequences with
the least room that still holds it, found in a segment tree over remaining
room; new sequences open only where none fits.  The tree's leaves hold groups
of equally filled sequences, so the work depends on the number of different
lengths, not of documents.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.placement import Layout, place
from linkrank.llm.storage import written
from linkrank.llm.tokens import token_pieces


class _Room:
    """Open sequences by remaining room, searched through a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)  # whether any room below a node has sequences
        self.groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.groups[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def put(self, room: int, layout: tuple[int, ...], times: int) -> None:
        self.groups[room].append((layout, times))
        self._mark(room)

    def take(self, room: int) -> tuple[tuple[int, ...], int]:
        group = self.groups[room].pop()
        self._mark(room)
        return group

    def least(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is a right sibling
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing_plan(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts of at most ``capacity`` that hold every counted piece once."""
    room = _Room(capacity)
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            best = room.least(length)
            layout, times = room.take(best) if best is not None else ((), n)
            best = capacity if best is None else best
            each = min(best // length, n)  # the sequence just filled stays the best fit
            filled = min(times, n // each)
            if filled < times and layout:
                room.put(best, layout, times - filled)
            room.put(best - each * length, layout + (length,) * each, filled)
            n -= filled * each
    return [group for groups in room.groups.values() for group in groups]


def pack_token_matrix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into binary sequences of ``capacity`` token ids.

    Returns one row per sequence, a row of the id matrix:

    * ``sequence_id``, ``n_tokens`` (without padding);
    * ``token_ids``: ``capacity`` little-endian unsigned ids, two bytes each
      where the vocabulary allows, else four; zeros pad the end;
    * ``segment_ends``: cumulative segment lengths, beginning with 0;
    * ``position_resets``: where position ids start again at 0;
    * ``documents``: id, piece and first token of each segment's document part.

    Documents longer than a sequence are cut every ``capacity`` tokens and lose
    nothing.  A null or empty text is one end-of-text token; repeated rows and
    null ids are packed like any other; other columns are ignored; an empty
    table gives an empty result.
    """
    # Row numbers, fixed by storing them, tell repeated rows and null ids apart.
    pieces = written(
        token_pieces(docs, id_col, text_col, capacity, tokenizer_path, with_ids=True).withColumn("row", F.monotonically_increasing_id()),
        "matrix-pieces",
    )
    first = pieces.select(F.expr("octet_length(ids) div length").alias("width")).first()
    width = first["width"] if first else 2
    placed = place(pieces.select(F.col("row").alias("id"), F.lit(0).alias("piece"), "length"), capacity, best_fit_decreasing_plan)
    return (
        placed.select(F.col("id").alias("row"), "sequence_id", "offset")
        .join(pieces, "row")
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "length", F.struct("id", "piece", "start").alias("part"), "ids"))).alias("s"))
        .select(
            "sequence_id",
            F.expr("element_at(s, -1).offset + element_at(s, -1).length").alias("n_tokens"),
            F.expr("s.ids").alias("ids"),
            F.expr("concat(array(0L), transform(s, x -> x.offset + x.length))").alias("segment_ends"),
            F.expr("s.offset").alias("position_resets"),
            F.expr("s.part").alias("documents"),
        )
        .withColumn("ids", F.expr("aggregate(ids, X'', (all, x) -> concat(all, x))"))
        .withColumn("token_ids", F.expr(f"rpad(ids, {capacity * width}, X'00')"))
        .select("sequence_id", "n_tokens", "token_ids", "segment_ends", "position_resets", "documents")
    )
