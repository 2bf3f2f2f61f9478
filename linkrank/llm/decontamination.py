"""Remove benchmark passages from training documents.

The benchmark's word windows are hashed into one broadcast set.  Documents are
scanned window by window against it, a second join verifies each hash hit on
the words themselves, and overlapping hits merge into spans.  Everything is a DataFrame
expression; a document's text never leaves the task that reads it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import written

WINDOW = 13  # words; a shorter benchmark item is a single window
BROADCAST_HASHES = 2_000_000  # distinct benchmark windows up to which their 8-byte hashes are broadcast
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII other than letters and digits


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, f"[{SEPARATORS}]+"), "")


def _passage(at: str, length: str) -> Column:
    """The ``length`` words from position ``at``, counted from 1."""
    return F.expr(f"slice(words, greatest({at}, 1), {length})")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``hash``, ``window`` (its words), ``width`` and ``items``."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    sized = items.withColumn("width", F.least(F.lit(WINDOW), F.size("words")))
    return (
        sized.withColumn("at", F.explode(F.expr("sequence(1, size(words) - width + 1)")))
        .groupBy(_passage("at", "width").alias("window"), "width")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Find the benchmark passages in every document.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``
    (words inside any occurrence of a benchmark window), ``items`` (items with
    such windows, sorted as strings), ``spans`` (hit words as 1-based first
    and last positions) and ``contaminated`` (at least one word in twenty is hit).

    * Null, empty and wordless texts have no words and are clean; such
      benchmark items match nothing, and items without an id are not listed.
    * Repeated rows and null ids get a row each; other columns are ignored.
    * An empty benchmark leaves every document clean.
    """
    windows = written(benchmark_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect()) or [WINDOW]
    hashes = windows.select(F.col("hash").alias("known")).distinct()
    if hashes.count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    scanned = (
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words_of(F.col(text_col)).alias("words"))
        .withColumn("scanned", F.explode(F.array(*[F.lit(w) for w in widths])))
        # Position 0 stands for the document itself, so one without hits keeps its row.
        .withColumn("at", F.explode(F.expr("sequence(0, greatest(size(words) - scanned + 1, 0))")))
        .select("id", "row", F.size("words").cast("long").alias("n_words"), "at", _passage("at", "scanned").alias("passage"))
        .withColumn("probe", F.when(F.col("at") > 0, F.xxhash64("passage")).otherwise(F.xxhash64("row")))
    )
    hits = (
        scanned.join(hashes, (F.col("probe") == F.col("known")) & (F.col("at") > 0), "left")
        .where("at = 0 or known is not null")
        .join(windows, (F.col("known") == F.col("hash")), "left")
        .where("at = 0 or passage = window")
        .select("id", "row", "n_words", "items",
                F.when(F.col("at") > 0, F.struct(F.col("at").alias("first"), F.expr("at + width - 1").alias("last"))).alias("hit"))
    )
    # With first and last words sorted apart, a span ends behind the i-th last word
    # exactly where the next first word leaves a gap to it.
    starts = "filter(firsts, (f, i) -> i = 0 or f > get(lasts, i - 1) + 1)"
    ends = "filter(lasts, (l, i) -> i = size(lasts) - 1 or get(firsts, i + 1) > l + 1)"
    return (
        hits.groupBy("row")
        .agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"),
             F.sort_array(F.collect_list("hit.first")).alias("firsts"), F.sort_array(F.collect_list("hit.last")).alias("lasts"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("spans", F.expr(f"zip_with({starts}, {ends}, (f, l) -> named_struct('first', f, 'last', l))"))
        .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)"))
        .select(F.col("id").alias(id_col), "n_words", "n_hit", "items", "spans",
                ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what follows them up to the next word."""
    parts = F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), F.lit(0))
    lead = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    left = F.filter(parts, lambda _, i: ~F.exists(spans, lambda s: (s["first"] <= i + 1) & (i + 1 <= s["last"])))
    return F.concat(lead, F.array_join(left, ""))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_only: bool = False
) -> DataFrame:
    """Remove contaminated documents, or with ``spans_only`` just their benchmark passages.

    Rows follow :func:`contamination`; rows without an id are left as they are.
    """
    found = contamination(docs, benchmark, id_col, text_col).where("contaminated").dropDuplicates([id_col])
    if not spans_only:
        return docs.join(found.select(id_col), id_col, "left_anti").select(docs.columns)
    marked = found.select(F.col(id_col).alias("__id"), F.col("spans").alias("__spans"))
    cut = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(without_spans(F.col(text_col), F.col("__spans")))
    return docs.join(marked, docs[id_col] == marked["__id"], "left").withColumn(text_col, cut).select(docs.columns)
