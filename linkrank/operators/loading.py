"""What was loaded when: how much of a dump a run could see, and silences in its delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.common import join_small
from linkrank.operators.order import running
from linkrank.session import cut_lineage

MICROSECONDS = 3_600_000_000  # in an hour


def input_of_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """How much of its dump each run could see when it started.

    ``runs`` holds ``log_id, dump_name, started_at``, ``lines`` holds ``line_id,
    dump_name, loaded_at``; copies in either count once, and lines without a
    load time not at all.  Returns ``log_id, dump_name, started_at,
    last_loaded_at, lines_seen, lines_missed``.

    Load and start times are sorted together and lines are counted along them,
    so a dump's lines spread over many tasks.
    """
    loads = cut_lineage(
        lines.where("loaded_at is not null").select("line_id", "dump_name", "loaded_at").distinct()
        .groupBy("dump_name", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    )
    starts = runs.dropDuplicates(["log_id"]).select(
        "dump_name", F.col("started_at").alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp").alias("loaded_at"), "log_id"
    )
    loaded = loads.select("dump_name", F.col("loaded_at").alias("at"), F.lit(0).alias("kind"), "n", "loaded_at", F.lit(None).cast("long").alias("log_id"))
    # A load at the very moment of a start comes first, so the run sees it.
    counted = running(loaded.unionByName(starts), ["at", "kind"], ["dump_name"], sums={"lines_seen": "n"}, lasts={"last_loaded_at": "loaded_at"})
    totals = cut_lineage(loads.groupBy("dump_name").agg(F.sum("n").alias("total")))
    return join_small(counted.where("kind = 1"), totals, ["dump_name"], "left").select(
        "log_id", "dump_name", F.col("at").alias("started_at"), "last_loaded_at", "lines_seen",
        (F.coalesce("total", F.lit(0)) - F.col("lines_seen")).cast("long").alias("lines_missed"),
    )


def loading_spells(lines: DataFrame, hours: float) -> DataFrame:
    """First and last load time of each dump within every stretch of ``hours``: ``dump_name, stretch, first, last``.

    Two load times in one stretch are less than ``hours`` apart, so nothing
    between them can be a silence.  Works on streams as well; the state of one
    grows with the time that passes, not with the lines.
    """
    stretch = F.floor(F.unix_micros("loaded_at") / F.lit(int(hours * MICROSECONDS)))
    return lines.where("loaded_at is not null").groupBy("dump_name", stretch.alias("stretch")).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )


def silences(spells: DataFrame, hours: float) -> DataFrame:
    """The stretches of at least ``hours`` in which nothing of a dump was loaded: ``dump_name, silent_from, silent_until``.

    A dump that has stopped while others went on is silent until null.
    """
    least = int(hours * MICROSECONDS)
    latest = spells.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("dump_name").orderBy("stretch"))
    gaps = spells.select("dump_name", F.col("last").alias("silent_from"), following.alias("silent_until"))
    end = F.coalesce("silent_until", F.lit(latest).cast("timestamp"))
    return gaps.where(F.unix_micros(end) - F.unix_micros("silent_from") >= least)
