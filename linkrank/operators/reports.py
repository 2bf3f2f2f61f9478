"""Checks and reports over the parsed dump: what enters the graph and what does not.

Most reports are one aggregate over a union of tagged rows, so each needs one
shuffle whose partial step runs before it; names that draw a third of all
links are reduced map-side instead of piling up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.extract import TITLE_PATTERN, line_links
from linkrank.operators.graph import extract_edges, number_names
from linkrank.session import cut_lineage

# Most names that one task tells apart when it counts distinct ones.
NAMES_PER_TASK = 250_000


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``position``.

    Each task keeps at most ``k`` rows before the merge, so only ``k`` rows
    per task ever leave it; the position window then runs over ``k`` rows.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    top = df.orderBy(*order_by).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("long").alias("position"), *df.columns)


def node_degrees(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every node of V with ``titled``, ``out_degree`` and ``in_links``."""
    by = list(by)
    edges = extract_edges(records, by)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    tagged = (
        records.select(*by, "node", F.lit(True).alias("titled"), zero.alias("o"), zero.alias("i"))
        .unionByName(edges.select(*by, F.col("src").alias("node"), F.lit(False).alias("titled"), one.alias("o"), zero.alias("i")))
        .unionByName(edges.select(*by, F.col("dst").alias("node"), F.lit(False).alias("titled"), zero.alias("o"), one.alias("i")))
    )
    return tagged.groupBy(*by, "node").agg(
        F.max("titled").alias("titled"),
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_links"),
    )


def dangling_pages(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nodes of V without out-links: ``node, titled, in_links``."""
    return node_degrees(records, by).where(F.col("out_degree") == 0).select(
        *by, "node", "titled", "in_links"
    )


def in_link_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per edge target: ``in_links`` (edges) and ``linking_pages`` (distinct sources)."""
    by = list(by)
    pairs = extract_edges(records, by).groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(*by, F.col("dst").alias("node")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("linking_pages")
    )


def link_only_nodes(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edge targets that are not the first title of any line."""
    by = list(by)
    titles = records.select(*by, "node").distinct()
    return in_link_counts(records, by).join(titles, [*by, "node"], "left_anti").select(
        *by, "node", "in_links", "linking_pages"
    )


def most_linked_names(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` names with most in-links (ties by name): ``position, node, in_links, linking_pages``."""
    counts = in_link_counts(records)
    return top_k(counts, k, [F.col("in_links").desc(), F.col("node").asc()])


def out_degree_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per page (first title): ``out_degree`` and ``distinct_targets``; linkless pages give 0."""
    by = list(by)
    pairs = extract_edges(records, by).groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_src = pairs.groupBy(*by, F.col("src").alias("node")).agg(
        F.sum("n").alias("out_degree"), F.count(F.lit(1)).alias("distinct_targets")
    )
    titles = records.select(*by, "node").distinct()
    return titles.join(per_src, [*by, "node"], "left").select(
        *by,
        "node",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce(F.col("distinct_targets"), F.lit(0)).cast("long").alias("distinct_targets"),
    )


def top_out_degree_pages(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages with most out-links: ``position, node, out_degree, distinct_targets``."""
    return top_k(out_degree_counts(records), k, [F.col("out_degree").desc(), F.col("node").asc()])


def self_link_pages(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pages with a link to themselves: ``node, self_links, out_degree``."""
    by = list(by)
    edges = extract_edges(records, by)
    per_src = edges.groupBy(*by, F.col("src").alias("node")).agg(
        F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).cast("long").alias("self_links"),
        F.count(F.lit(1)).alias("out_degree"),
    )
    return per_src.where(F.col("self_links") > 0)


def repeated_title_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Titles first on two or more lines: ``node, records, linkless_records, out_degree``."""
    by = list(by)
    return (
        records.groupBy(*by, "node")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.when(F.size("links") == 0, 1).otherwise(0)).cast("long").alias("linkless_records"),
            F.sum(F.size("links")).cast("long").alias("out_degree"),
        )
        .where(F.col("records") >= 2)
    )


def counted_unranked_names(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Names counted in N that never get a rank: second titles and links of untitled lines.

    ``parsed`` holds ``line_id, titles, links`` of every line.
    """
    by = list(by)
    titled = F.size("titles") > 0
    mentions = (
        parsed.select(*by, F.posexplode("titles").alias("pos", "node")).select(
            *by,
            "node",
            (F.col("pos") == 0).alias("first"),
            (F.col("pos") > 0).alias("second"),
            F.lit(False).alias("target"),
            F.lit(False).alias("untitled"),
        )
    ).unionByName(
        parsed.select(*by, titled.alias("t"), F.explode("links").alias("node")).select(
            *by,
            "node",
            F.lit(False).alias("first"),
            F.lit(False).alias("second"),
            F.col("t").alias("target"),
            (~F.col("t")).alias("untitled"),
        )
    )
    flags = mentions.groupBy(*by, "node").agg(
        F.max("first").alias("first"),
        F.max("second").alias("as_second_title"),
        F.max("target").alias("target"),
        F.max("untitled").alias("in_untitled_line"),
    )
    return flags.where(~F.col("first") & ~F.col("target")).select(
        *by, "node", "as_second_title", "in_untitled_line"
    )


def untitled_line_report(lines: DataFrame) -> DataFrame:
    """Lines that give no page, with the reason and the links they still add to N.

    ``lines`` are the loaded rows with their raw (possibly null) ``value``.
    The report is built row by row first and copies of a line (equal in every
    column) are removed from the few report rows, not from the whole dump.
    Reasons: ``null``; ``blank`` (empty or only characters up to U+0020);
    ``title_variant`` (a ``<title`` in any letter case, but no exact title
    element); ``no_title``.
    """
    value = F.col("value")
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike(r"\A[\x00-\x20]*\z"), F.lit("blank"))
        .when(value.rlike(r"(?i)<title"), F.lit("title_variant"))
        .otherwise(F.lit("no_title"))
    )
    return lines.where(value.isNull() | ~value.rlike(TITLE_PATTERN)).select(
        "line_id",
        "dump_name",
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.size(line_links(F.coalesce(value, F.lit("")))).alias("links"),
    ).dropDuplicates(["line_id"])


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` values delivered more than once, with copy count and agreement.

    Copies agree when all their columns are equal, nulls equal to nulls.  Each
    row is reduced to a SHA-256 fingerprint of all its columns before the
    shuffle, so only ids and digests move, never the line texts.
    """
    # JSON leaves nulls out and would cut time stamps to milliseconds.
    exact = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in lines.dtypes]
    fingerprint = F.sha2(F.to_json(F.struct(*exact)), 256)
    return (
        lines.select("line_id", fingerprint.alias("_fp"))
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_fp").alias("_variants"))
        .where(F.col("copies") >= 2)
        .select("line_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def link_totals(edges: DataFrame) -> DataFrame:
    """Count links by dump, namespace and load day, with every subtotal.

    ``edges`` holds ``dump_name, loaded_at, src, dst``.  Returns ``dump_name,
    namespace, load_day, all_dumps, all_namespaces, all_days, links, pages,
    targets``.  A flag is true where its column is totalled over, so that a
    missing namespace or load day stays a group of its own.  Pages and targets
    are distinct names, counted as numbers over enough tasks that none holds
    more than about NAMES_PER_TASK of either.

    All that is known of a name meets in one task, which works out the name's
    part in every total, so no row is moved once for each total.
    """
    keys = {"dump_name": "all_dumps", "namespace": "all_namespaces", "load_day": "all_days"}
    colon = F.instr("dst", ":")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))  # in UTC, whatever the session's zone
    numbers = number_names(edges.select(F.explode(F.array("src", "dst")).alias("node")))
    ends = F.array(*[F.struct(F.lit(end == "dst").alias("is_target"), numbers.of(end).alias("name")) for end in ("src", "dst")])
    named = cut_lineage(edges.select(
        "dump_name", F.when(colon > 0, F.left("dst", colon - 1)).alias("namespace"), day.alias("load_day"), F.inline(ends),
    ).groupBy(*keys, "is_target", "name").agg(F.count(F.lit(1)).alias("n")))
    levels = F.array(*[
        F.struct(*[F.when(F.lit(not total), F.col(key)).alias(key) for key, total in zip(keys, totalled)],
                 *[F.lit(total).alias(flag) for flag, total in zip(keys.values(), totalled)])
        for totalled in product((False, True), repeat=len(keys))
    ])
    most = named.groupBy("is_target").count().agg(F.max("count")).first()[0] or 0
    tasks = math.ceil(most * 2 ** len(keys) / NAMES_PER_TASK) or 1
    totals = [*keys, *keys.values()]
    names = (
        named.repartition(tasks, "is_target", "name").select(F.inline(levels), "is_target", "name", "n")
        .groupBy(*totals, "is_target", "name").agg(F.sum("n").alias("n"))
    )
    return names.groupBy(*totals).agg(
        F.sum(F.when(F.col("is_target"), F.col("n"))).alias("links"),
        F.count_if(~F.col("is_target")).alias("pages"),
        F.count_if("is_target").alias("targets"),
    )
