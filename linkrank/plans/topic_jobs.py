"""Rankings in which not every page or name counts alike: one topic, or redirects followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.operators.rank import engine_state, iterate, prepare_graph, release
from linkrank.operators.redirects import follow_redirects, named_pages
from linkrank.plans import DEFAULT_DUMP
from linkrank.plans.dump_jobs import parsed_dump
from linkrank.session import cut_lineage
from linkrank.sources.dump import loaded_lines


def rank_with_redirects(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                        iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Rank the dump's real pages, redirects followed: ``node, rank, in_links``."""
    lines = loaded_lines(spark, tables_dir).where(F.col("dump_name") == F.lit(dump))
    edges, titles = follow_redirects(cut_lineage(named_pages(lines)))
    edges = cut_lineage(edges)
    linked = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    nodes = cut_lineage(titles.withColumn("in_links", F.lit(0)).unionByName(linked).groupBy("node").agg(F.max("in_links").alias("in_links")))
    graph = prepare_graph(edges, mark_leading=True)
    start = nodes.select("node", F.lit(1.0 / max(nodes.count(), 1)).alias("rank"))
    ranks = iterate(graph, engine_state(graph, start), iterations, damping)
    release(graph)
    return ranks.join(nodes, "node").select("node", "rank", "in_links")


def largest_category(edges: DataFrame, prefix: str = "Category:") -> str | None:
    """The link target with this prefix that most pages link to; ties go to the smallest name."""
    pages = edges.where(F.col("dst").startswith(prefix)).distinct().groupBy("dst").count()
    first = pages.orderBy(F.desc("count"), "dst").first()
    return first["dst"] if first else None


def rank_around_topic(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, category: str | None = None,
                      iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Rank pages by their closeness to one category's member pages: ``node, member, rank``.

    Only members start with a rank and get the teleport term, so all rank
    flows from them.  Without ``category`` the one with most members is taken.
    """
    parsed = parsed_dump(spark, tables_dir, dump)
    edges = parsed.edges()
    category = largest_category(edges) if category is None else category
    members = edges.where(F.col("dst") == F.lit(category)).select(F.col("src").alias("node"), F.lit(1.0).alias("member"))
    names = parsed.records.select("node").union(edges.select("dst")).withColumn("member", F.lit(0.0))
    nodes = names.unionByName(members).groupBy("node").agg(F.max("member").alias("member"))
    share = 1.0 / max(parsed.n_nodes().first()[0], 1)
    graph = prepare_graph(edges, mark_leading=True)
    state = engine_state(graph, nodes.withColumn("rank", F.col("member") * share), carry=["member"])
    ranks = iterate(graph, state, iterations, damping, teleport_share="member")
    release(graph)
    return ranks.select("node", (F.col("member") > 0).alias("member"), "rank")
