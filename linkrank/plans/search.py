"""A word index of a dump's pages that carries their ranks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.extract import first_title
from linkrank.plans import DEFAULT_DUMP
from linkrank.plans.dump_jobs import rank_with_params
from linkrank.session import require_new_path, scratch_path
from linkrank.sources.dump import dump_lines

TAG_PATTERN = "<[^>]*>"
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def ranked_words(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """How often each ranked page holds each word: ``word, node, occurrences, rank``.

    ``lines`` holds ``value``, one row per line, and ``ranks`` holds ``node,
    rank``.  A word is a run of letters, combining marks and decimal digits, in
    lower case; a tag or comment counts as a space.  Lines of the same title are
    counted together, untitled and null lines not at all.

    Texts meet their rank before they are cut into words.  All lines of a page
    are in one place then, so its words are counted there and never shuffled.
    """
    titled = lines.select(first_title("value").alias("node"), "value").where("node is not null").join(ranks.select("node", "rank"), "node")
    text = F.regexp_replace("value", TAG_PATTERN, " ")
    words = titled.select("node", "rank", F.explode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    counts = words.groupBy("node", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"), F.first("rank").alias("rank"))
    return counts.select("word", "node", "occurrences", "rank")


def search_index(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, path: str | None = None) -> DataFrame:
    """Store a word index of the dump's pages: ``word, node, occurrences, rank``.

    The files are sorted by word, then rank from the highest, so a filter on
    ``word`` reads only the parts that hold it and finds its best pages first.
    A frequent word may span several files.
    """
    require_new_path(spark, path)
    path = path or scratch_path(spark, "search-index")
    ranks = rank_with_params(spark, tables_dir, dump)
    # Held, since finding the ranges of the files reads the index once more.
    index = ranked_words(dump_lines(spark, tables_dir, dump, ["value"]), ranks).persist(StorageLevel.DISK_ONLY)
    order = [F.col("word"), F.col("rank").desc(), F.col("node")]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    index.unpersist()
    return spark.read.parquet(path)
