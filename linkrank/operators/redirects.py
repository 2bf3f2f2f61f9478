"""Redirect pages: cleaned names, and the page that each redirect stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.extract import first_title, has_title, line_links
from linkrank.session import cut_lineage

# The mark of a redirect: it opens the page's text, in any letter case.
REDIRECT_PATTERN = "<text>(?i:#redirect)"


def page_name(name: Column) -> Column:
    """The page that a title or link means: no label, no section, upper-case first letter.

    A first letter whose upper case is more than one character stays as it is.
    """
    bare = F.trim(F.substring_index(F.substring_index(name, "|", 1), "#", 1))
    first = F.upper(F.left(bare, F.lit(1)))
    return F.when(F.char_length(first) == 1, F.concat(first, F.substr(bare, F.lit(2)))).otherwise(bare)


def named_pages(lines: DataFrame) -> DataFrame:
    """Titled lines (``line_id, value``) with cleaned names: ``line_id, node, links, redirects``.

    Copies of a line collapse; links without a name are dropped.
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    links = F.filter(F.transform(line_links(value), page_name), lambda name: name != "")
    return lines.where(has_title(value)).select(
        "line_id", page_name(first_title(value)).alias("node"), links.alias("links"), value.rlike(REDIRECT_PATTERN).alias("redirects")
    ).distinct()


def redirect_targets(pages: DataFrame) -> DataFrame:
    """The page each redirect stands for: ``node, target``, null where redirects form a circle.

    A redirect leads to the first link of its line, or the smallest one if
    several lines name one.  Chains are followed by pointer jumping: each pass
    replaces a target by that target's own, so a chain of n redirects takes
    log2(n) passes.  Redirects that only lead into a circle have no page either.
    """
    marked = pages.where(F.col("redirects") & (F.size("links") > 0))
    jumps = cut_lineage(marked.groupBy("node").agg(F.min(F.col("links")[0]).alias("target")))
    open_before = None
    while True:
        further = jumps.select(F.col("node").alias("target"), F.col("target").alias("next"))
        jumps = cut_lineage(jumps.join(further, "target", "left").select(
            "node", F.coalesce("next", "target").alias("target"), F.col("next").isNotNull().alias("open")
        ))
        # Each pass settles the shorter half of the open chains; once it settles none, only circles are left.
        still_open = jumps.where("open").count()
        if still_open in (0, open_before):
            return jumps.select("node", F.when(~F.col("open"), F.col("target")).alias("target"))
        open_before = still_open
        jumps = jumps.drop("open")


def follow_redirects(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between real pages, and the titles of those pages.

    Returns ``src, dst`` (one row per link occurrence) and ``node``.  Links to
    a redirect lead to the page it stands for; links into a circle of
    redirects are dropped.
    """
    targets = redirect_targets(pages)
    real = pages.join(targets, "node", "left_anti")
    links = real.select(F.col("node").alias("src"), F.explode("links").alias("named"))
    led = links.join(targets.select(F.col("node").alias("named"), "target", F.lit(True).alias("leads")), "named", "left")
    edges = led.select("src", F.when(F.col("leads"), F.col("target")).otherwise(F.col("named")).alias("dst")).where("dst is not null")
    return edges, real.select("node").distinct()
