"""Graph construction: dump lines to page records, edges, names and adjacency.

Every function accepts optional grouping columns ``by`` (for example
``dump_name``): graphs of different groups never share nodes, so one job can
build the graphs of many dumps at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.extract import all_titles, line_links
from linkrank.operators.common import BROADCAST_ROW_LIMIT, join_small
from linkrank.session import cut_lineage


def parse_lines(lines: DataFrame, by: Sequence[str] = (), dedupe: bool = True) -> DataFrame:
    """Every line's titles and links: ``by..., line_id, titles, links``.

    The regular expressions run once per line, and the prose is dropped, so
    what follows (the copy removal and every count) moves only names.  A line
    without ``<title>`` and without ``[[`` cannot hold either, so it is
    skipped by a plain substring test before any regular expression runs.
    With ``dedupe`` the copies of a line (equal in every column, so equal
    once parsed) collapse into one row through a hash aggregate.
    """
    by = list(by)
    value = F.coalesce(F.col("value"), F.lit(""))
    parsed = lines.where(value.contains("<title>") | value.contains("[[")).select(
        *by,
        "line_id",
        all_titles(value).alias("titles"),
        line_links(value).alias("links"),
    )
    if dedupe:
        parsed = parsed.distinct()
    return parsed


def store_parsed(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every line's titles and links, stored, with copies of a line removed: ``by..., line_id, titles, links``.

    Copies are looked for among the lines whose ``line_id`` comes more than
    once, so the names of all other lines stay where they were parsed.
    """
    parsed = cut_lineage(parse_lines(lines, by, dedupe=False).withColumn("_row", F.monotonically_increasing_id()))
    repeated = cut_lineage(parsed.groupBy("line_id").count().where("count > 1").select("line_id"))
    equal = Window.partitionBy(*by, "line_id", "titles", "links").orderBy("_row")
    copies = cut_lineage(
        join_small(parsed, repeated, ["line_id"], "left_semi")
        .withColumn("_copy", F.row_number().over(equal)).where("_copy > 1").select("_row")
    )
    unique = join_small(parsed, copies, ["_row"], "left_anti").drop("_row")
    # A few copies are passed over whenever the lines are read; many are removed once.
    return unique if copies.count() <= BROADCAST_ROW_LIMIT else cut_lineage(unique)


def records_from_parsed(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Page records of parsed lines: ``by..., line_id, node, links``."""
    return parsed.where(F.size("titles") > 0).select(
        *by, "line_id", F.get(F.col("titles"), 0).alias("node"), "links"
    )


def parse_pages(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dump lines to page records: the first title of each titled line and its links.

    Output ``by..., line_id, node, links``; links are in line order, repeats
    kept.  Lines without a title give no record.
    """
    return records_from_parsed(parse_lines(lines, by, dedupe=False), by)


def extract_edges(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One edge per link occurrence: ``by..., src, dst`` (a multiset; self-links kept)."""
    return records.select(*by, F.col("node").alias("src"), F.explode("links").alias("dst"))


def mentioned_names(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every title and every link of every line, one row per mention."""
    return parsed.select(*by, F.explode(F.concat("titles", "links")).alias("node"))


def distinct_nodes(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct name: all titles and all links of all lines (titled or not)."""
    return mentioned_names(parsed, by).distinct()


def count_nodes(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact count of distinct names ``N``: ``by..., n_nodes``.

    Without ``by`` the result is one row, 0 for an empty dump.  The distinct
    step is a partial aggregate, so a name mentioned millions of times is
    reduced before the shuffle.
    """
    names = distinct_nodes(parsed, by)
    if by:
        return names.groupBy(*by).agg(F.count(F.lit(1)).alias("n_nodes"))
    return names.agg(F.count(F.lit(1)).alias("n_nodes"))


def build_adjacency(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per titled page: all link lists of its records concatenated.

    Pages whose records have no links get ``[]``; repeats and self-links are
    kept.  The merged list is sorted, so the result does not depend on the
    order in which records reach the aggregate.
    """
    return records.groupBy(*by, "node").agg(
        F.sort_array(F.flatten(F.collect_list("links"))).alias("links")
    )


def titled_pages(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct first titles: ``by..., node``."""
    return records.select(*by, "node").distinct()


@dataclass(frozen=True)
class NameNumbers:
    """A number for every name of each group: ``names`` holds ``by..., node, id``.

    A number is a hash of the name and its group, so any job can work it out
    without a join.  ``seed`` is one with which no two names share a number.
    """

    names: DataFrame
    by: tuple[str, ...]
    seed: int

    def of(self, node: str) -> Column:
        """The number of the name in column ``node``."""
        return _name_hash(self.seed, self.by, node)


def _name_hash(seed: int, by: Sequence[str], node: str) -> Column:
    # Nulls leave a hash unchanged, so whether a column is null is hashed too.
    return F.xxhash64(F.lit(seed), *[part for c in by for part in (F.col(c).isNull(), F.col(c))], F.col(node))


def number_names(names: DataFrame, by: Sequence[str] = ()) -> NameNumbers:
    """Number every distinct name of each group.

    Numbers are unique over all groups, so work on the graph can leave out both
    names and groups.  Should two names meet in one number, another seed is tried.
    """
    by = tuple(by)
    distinct = cut_lineage(names.select(*by, "node").distinct())
    seed = 0
    while not distinct.groupBy(_name_hash(seed, by, "node").alias("id")).count().where("count > 1").isEmpty():
        seed += 1
    return NameNumbers(distinct.withColumn("id", _name_hash(seed, by, "node")), by, seed)


def as_numbers(rows: DataFrame, numbers: NameNumbers) -> DataFrame:
    """Rows ``by..., node, ...`` with the number as ``node``, and without ``by``."""
    return rows.withColumn("node", numbers.of("node")).drop(*numbers.by)


def as_names(rows: DataFrame, numbers: NameNumbers) -> DataFrame:
    """Rows with numbers as ``node`` under their names again: ``by..., node, ...``."""
    return rows.withColumnRenamed("node", "id").join(numbers.names, "id").drop("id")


def numbered_edges(pages: DataFrame, numbers: NameNumbers) -> DataFrame:
    """The links of ``pages`` (``by..., node, links``) as numbers ``src, dst``, one row per occurrence."""
    links = pages.select(*numbers.by, numbers.of("node").alias("src"), F.explode("links").alias("dst"))
    return links.select("src", numbers.of("dst").alias("dst"))
