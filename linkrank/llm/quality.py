"""Score text quality by how well dictionaries of good and bad text compress it.

One Zstandard dictionary is trained on good and one on bad documents.  A text
close to the good ones shrinks more with the good dictionary; the difference of
the two compressed sizes, divided by the larger, is calibrated to a probability
on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.calibration import isotonic_steps
from linkrank.llm.samples import labelled_sample

SAMPLE_ROWS = 1_500  # labelled documents per class that the model is fitted on
DICTIONARY_BYTES = 110 * 1024
PIECE_BYTES = 4_000  # long texts train a dictionary in pieces of this size
LEVEL = 3


class CompressionScorer:
    """Compares compressed sizes under two dictionaries."""

    def __init__(self, good: bytes, bad: bytes, points: np.ndarray | None = None, shares: np.ndarray | None = None):
        self.parts = good, bad, points, shares
        self.points, self.shares = points, shares
        self.compress = []
        for raw in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(raw)
            dictionary.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False, write_checksum=False
            ).compress)

    def __reduce__(self):
        return CompressionScorer, self.parts

    def difference(self, text: str) -> float:
        """From -1 (only the bad dictionary helps) to 1 (only the good one does)."""
        data = text.encode("utf-8", "surrogatepass")
        good, bad = (len(f(data)) for f in self.compress)
        return (bad - good) / max(bad, good)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.interp([self.difference(t or "") for t in texts], self.points, self.shares)


def _dictionary(texts: list[str]) -> bytes:
    whole = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = [t[at : at + PIECE_BYTES] for t in whole for at in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(data)[-DICTIONARY_BYTES:]


def fit_quality(sample: list[tuple[str, int]]) -> CompressionScorer:
    """Fit a scorer on ``(text, label)`` rows; label 1 is good text.

    Even rows train the dictionaries, odd rows calibrate.
    """
    sample = sorted(sample)
    halves = sample[::2], sample[1::2]
    scorer = CompressionScorer(*[_dictionary([t for t, y in halves[0] if y == label]) for label in (1, 0)])
    values = np.array([scorer.difference(t) for t, _ in halves[1]])
    return CompressionScorer(*scorer.parts[:2], *isotonic_steps(values, np.array([y for _, y in halves[1]])))


def quality_score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Column:
    """A column that scores the texts of ``docs`` between 0 and 1; higher is likelier good.

    The model is fitted now, on about ``SAMPLE_ROWS`` documents of each label
    in ``labels``; since both labels weigh the same, one half means that
    neither is likelier than before reading the text.

    * Null and empty texts get the calibrated score of an empty text.
    * Without labelled documents every score is one half.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_ROWS).collect()
    scorer = fit_quality([(r["text"], r["label"]) for r in sample])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(texts.tolist()))

    return score(F.col(text_col))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Keep the documents that score at least ``least``, with all their columns."""
    return docs.where(quality_score(docs, labels, id_col, text_col, label_col) >= least)
