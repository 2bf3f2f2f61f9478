"""Score toxicity with gradient-boosted trees over a few dense text features.

Words and word beginnings that mark toxic documents are learned from a sample.
Every text then becomes a short vector: how densely it uses them, whether they
stand near a second-person word, capitals, punctuation and disguised spellings.
Trees are boosted on the vectors of labelled documents and their values are
calibrated on labelled documents kept apart from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.calibration import isotonic_steps
from linkrank.llm.samples import labelled_sample
from linkrank.llm.storage import written

SAMPLE_ROWS = 2_000  # labelled documents per class that the word lists are learned from
TRAINING_ROWS = 20_000  # labelled vectors per class that the trees are grown on
CALIBRATION_ROWS = 5_000  # labelled vectors per class that the probabilities are fitted on
LIST_WORDS = 3_000  # most entries in each word list
STEM = 5  # letters of a word beginning

SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti usted ustedes os vosotros".split()
)
_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$*!|]+[^\W\d_]+[^\W_]*")
_PLAIN = str.maketrans("013457@$!|", "oieastasii")
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARK = re.compile(r"[!?*#@$%&]")

FEATURES = ("words_per_100", "word_hits", "beginnings_per_100", "beginning_hits", "near_second_person", "capitals", "marks", "disguised", "disguised_hits", "length")


def text_features(text: str, words: frozenset[str], beginnings: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    found = _WORD.findall(text.lower())
    n = max(1, len(found))
    hits = [i for i, w in enumerate(found) if w in words]
    starts = sum(w[:STEM] in beginnings for w in found if len(w) >= STEM)
    near = sum(any(w in SECOND_PERSON for w in found[max(0, i - 5) : i + 6]) for i in hits)
    disguised = _DISGUISED.findall(text)
    revealed = sum(w.lower().translate(_PLAIN) in words for w in disguised)
    size = max(1, len(text))
    return [
        100 * len(hits) / n, min(len(hits), 20), 100 * starts / n, min(starts, 20), near / max(1, len(hits)),
        len(_CAPITAL.findall(text)) / size, len(_MARK.findall(text)) / size, 100 * len(disguised) / n, min(revealed, 20), float(np.log1p(size)),
    ]


def toxic_word_lists(sample: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings of ``sample(text, label)`` that are far commoner where the label is 1."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    starts = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM))))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return frozenset(), frozenset()
    marked = F.sum(F.col("label").cast("long"))
    terms = (
        sample.select("label", F.explode(F.concat(words, starts)).alias("term"))
        .groupBy("term").agg(marked.alias("toxic"), (F.count("*") - marked).alias("clean"))
        .where((F.col("toxic") >= 4) & (F.col("toxic") / toxic > 20 * (F.col("clean") + 0.5) / (clean + 1)))
    )
    lists = [
        frozenset(r["term"].lstrip("^") for r in terms.where(kind).orderBy(F.desc("toxic"), "term").limit(LIST_WORDS).collect())
        for kind in ("term not like '^%'", "term like '^%'")
    ]
    return lists[0], lists[1]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Score every text of ``docs`` between 0 and 1; higher is likelier toxic.

    ``labels`` holds the ids and labels to learn from.  Returns ``id_col`` and
    ``score``.

    * Null and empty texts are scored as texts without words.
    * If no document has one of the labels, every score is the share of toxic labels (0 without labels).
    * Repeated rows and null ids get a row each; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    labelled = {r["label"] for r in source.join(known, "id").select("label").distinct().collect()}
    if len(labelled) < 2:
        share = counts.get(1, 0) / max(1, sum(counts.values()))
        return source.select(F.col("id").alias(id_col), F.lit(float(share)).alias("score"))
    words, beginnings = toxic_word_lists(labelled_sample(source, known, "id", "text", "label", SAMPLE_ROWS))
    lists = docs.sparkSession.sparkContext.broadcast((words, beginnings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t or "", *lists.value) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["id", "values"])

    id_type = source.schema["id"].dataType.simpleString()
    rows = written(source.mapInArrow(run, f"id {id_type}, values array<double>"), "toxicity-features")
    model, points, shares = _fit(rows, known, counts)
    raised = F.pandas_udf(lambda margin: margin.map(lambda m: float(np.interp(m, points, shares))), "double")
    return _margins(model, rows).select(F.col("id").alias(id_col), raised("margin").alias("score"))


def _margins(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("features", array_to_vector("values")))
    return scored.withColumn("margin", F.get(vector_to_array("rawPrediction"), F.lit(1)))


def _fit(rows: DataFrame, known: DataFrame, counts: dict[int, int]) -> tuple[GBTClassificationModel, np.ndarray, np.ndarray]:
    """Grow the trees on two thirds of the labelled vectors and calibrate on the rest."""
    size = F.when(F.col("label") == 1, F.lit(float(counts[1]))).otherwise(F.lit(float(counts[0])))
    chance = F.pmod(F.xxhash64("id", F.lit("vectors")), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(chance < F.lit(float(TRAINING_ROWS + CALIBRATION_ROWS)) / size)
    vectors = written(
        rows.join(chosen, "id").select("id", "label", "values", (F.pmod(F.xxhash64("id", F.lit("part")), F.lit(3)) == 0).alias("apart")),
        "toxicity-training",
    )
    if vectors.select("apart", "label").distinct().count() < 4:  # too few documents to keep some apart
        vectors = vectors.withColumn("apart", F.explode(F.array(F.lit(True), F.lit(False))))
    training = vectors.where("not apart").withColumn("features", array_to_vector("values"))
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(training)
    few = vectors.where("apart").where(chance < F.lit(float(CALIBRATION_ROWS)) / size)
    held = _margins(model, few).select("margin", "label").collect()
    return model, *isotonic_steps(np.array([r["margin"] for r in held]), np.array([r["label"] for r in held]))
