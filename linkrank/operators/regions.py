"""The core of a link graph, and where the other pages lie around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import with_positions
from linkrank.operators.spread import numbered_links, reverse, spread
from linkrank.session import cut_lineage

# Trimming stops once a pass removes less than this share of the links.
LEAST_TRIMMED = 0.1


def trimmed(links: DataFrame) -> DataFrame:
    """Drop links that cannot lie on a circle: nothing leads to their source, or nothing leaves their target."""
    before = links.count()
    while before:
        led_to = links.select(F.col("dst").alias("src")).distinct()
        leading = links.select(F.col("src").alias("dst")).distinct()
        links = cut_lineage(links.join(led_to, "src", "left_semi").join(leading, "dst", "left_semi"))
        left = links.count()
        if left > (1 - LEAST_TRIMMED) * before:
            break
        before = left
    return links


def by_importance(links: DataFrame) -> DataFrame:
    """A start label for each node, least for those with most links in and out: ``node, label``.

    Nodes alike in that are ordered by a hash, so that they don't follow the links.
    """
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("dst", F.lit(0), F.lit(1))
    ).groupBy("node").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    order = [(F.col("out").cast("double") * F.col("into")).desc(), F.xxhash64("node"), F.col("node")]
    return with_positions(ends, order, position="label").select("node", "label")


def largest_core(links: DataFrame) -> DataFrame:
    """The largest set of nodes that all reach each other: ``node`` (the least node decides ties).

    ``links`` holds ``src, dst``, distinct and without self-links.  In each
    pass every node learns the most important node that reaches it, its
    root.  Nodes that reach their root in turn form one core with it, so a pass
    finds a core for every root at once.  What is left of a root's nodes is
    searched again while it could still hold a larger core.  Without any
    circle the result is empty.
    """
    best, members = (0, 0), None
    rest = trimmed(links)
    while not rest.isEmpty():
        order = by_importance(rest)
        roots = cut_lineage(spread(rest, order).withColumnRenamed("label", "root").join(order, "node"))
        within = rest.join(roots.select(F.col("node").alias("src"), F.col("root").alias("a")), "src").join(
            roots.select(F.col("node").alias("dst"), F.col("root").alias("b")), "dst"
        ).where("a = b")
        within = cut_lineage(within.select("src", "dst", F.col("a").alias("root")))
        start = roots.select("node", F.when(F.col("root") == F.col("label"), F.col("root")).alias("label"))
        found = cut_lineage(spread(reverse(within), start).join(roots.select("node", "root"), "node"))
        cores = found.where("label is not null").groupBy("root").agg(F.count("*").alias("size"), F.min("node").alias("least"))
        top = cores.orderBy(F.desc("size"), "least").first()
        if (top["size"], -top["least"]) > best:
            best, members = (top["size"], -top["least"]), found.where((F.col("root") == top["root"]) & F.col("label").isNotNull()).select("node")
        left = found.where("label is null")
        large = left.groupBy("root").count().where(F.col("count") >= best[0]).select("root")
        left = left.join(large, "root", "left_semi").select("node")
        rest = trimmed(within.join(left.withColumnRenamed("node", "src"), "src", "left_semi").join(
            left.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst"))
    return members if best[0] > 1 else links.select(F.col("src").alias("node")).limit(0)


def link_regions(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Where each node lies: ``node, region``.

    ``core`` is the largest set of nodes that all reach each other (one node
    counts as a set; ties go to the set with the smallest name), ``in`` leads
    there, ``out`` is led to from there, ``attached`` is joined to it only if
    directions are ignored, and ``separate`` is the rest.
    """
    nodes, links = numbered_links(edges, titles)
    core = largest_core(links)
    if core.isEmpty():  # no circle: every node is a set of its own
        core = nodes.orderBy("id").limit(1).select(F.col("id").alias("node"))
    core = cut_lineage(core.withColumn("label", F.lit(0)))
    start = nodes.select(F.col("id").alias("node")).join(core, "node", "left")
    places = start.withColumnRenamed("label", "core")
    for name, way in (("out", links), ("in", reverse(links)), ("attached", links.union(reverse(links)))):
        places = places.join(spread(way, start).withColumnRenamed("label", name), "node")
    region = F.lit("separate")
    for name in ("attached", "out", "in", "core"):
        region = F.when(F.col(name).isNotNull(), name).otherwise(region)
    return places.withColumnRenamed("node", "id").join(nodes, "id").select("node", region.alias("region"))
