"""Pages that a text names without linking to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.extract import LINK_PATTERN, first_title, has_title, line_links
from linkrank.session import cut_lineage

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
BREAK = "\0"  # stands for a link or tag, over which no mention runs


def _words(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda word: F.lower(word))


def _phrase(name: Column) -> Column:
    return F.array_join(_words(name), " ")


def mentioned_phrases(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each page names each of ``phrases``: ``node, phrase, mentions``.

    ``lines`` holds ``line_id, node, text``, ``phrases`` distinct ``phrase,
    width`` (its number of words).  A phrase inside a longer one does not count.
    """
    widths = [F.lit(r["width"]) for r in phrases.select("width").distinct().collect()] or [F.lit(0)]
    parts = lines.select("line_id", "node", F.posexplode(F.split("text", BREAK)).alias("part", "piece")).select(
        "line_id", "node", "part", _words(F.col("piece")).alias("words")
    )
    starts = parts.withColumn("width", F.explode(F.array(*widths))).where("width > 0 and size(words) >= width")
    placed = starts.withColumn("at", F.explode(F.expr("sequence(1, size(words) - width + 1)"))).select(
        "line_id", "node", "part", "at", "width", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("phrase")
    )
    found = placed.join(phrases.select("phrase"), "phrase")
    # A phrase lies in a longer one if one that starts earlier, or there and is longer, reaches as far.
    before = Window.partitionBy("line_id", "part").orderBy("at", F.desc("width")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("at") + F.col("width")).over(before)
    whole = found.withColumn("reached", reached).where("reached is null or reached < at + width")
    return whole.groupBy("node", "phrase").agg(F.count(F.lit(1)).alias("mentions"))


def suggest_links(lines: DataFrame) -> DataFrame:
    """Pages that a page names without linking to them: ``node, suggested, mentions``.

    ``lines`` holds ``line_id, value``, one row per line.  A page is named where
    all words of its title stand in a row, in any letter case.  Pages whose
    titles have the same words are all suggested.
    """
    text = F.regexp_replace(F.regexp_replace("value", LINK_PATTERN, BREAK), "<[^>]*>", BREAK)
    titled = cut_lineage(lines.where(has_title("value")).select("line_id", first_title("value").alias("node"), text.alias("text"), line_links("value").alias("links")))
    titles = cut_lineage(titled.select("node").distinct().select("node", _phrase(F.col("node")).alias("phrase")).where("phrase != ''"))
    phrases = cut_lineage(titles.select("phrase", F.size(F.split("phrase", " ")).alias("width")).distinct())
    linked = titled.select("node", F.explode("links").alias("link")).distinct().select(
        "node", _phrase(F.substring_index(F.substring_index("link", "|", 1), "#", 1)).alias("phrase")
    )
    missing = mentioned_phrases(titled, phrases).join(linked.unionByName(titles).distinct(), ["node", "phrase"], "left_anti")
    return missing.join(titles.withColumnRenamed("node", "suggested"), "phrase").select("node", "suggested", "mentions")
