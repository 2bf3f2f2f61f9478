"""Deal documents to shards that are balanced in bytes, tokens and rows at once.

Equal texts form a group and stay together.  Each group is a vector of its
share of all bytes, tokens and rows; from large to small it goes to the shard
where the dot product with the room left is highest.  Small groups are first
bundled by a hash, so the driver places a bounded number of vectors whatever
the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.placement import number_within
from linkrank.llm.storage import written
from linkrank.llm.tokens import token_counts

BUNDLES = 4096  # bundles of small groups; a group above 1/BUNDLES of anything is placed by itself
MEASURES = ("size", "tokens", "rows")
SLACK = 0.02


def assign_shards(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector; columns are shares of the whole, so each shard has room for 1/shards.

    The first measure is held to that; the others may exceed it by ``SLACK``.
    """
    placed = np.zeros(len(vectors), dtype=np.int64)
    room = np.full((shards, vectors.shape[1]), (1 + SLACK) / shards)
    room[:, 0] = 1 / shards
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        fits = (room >= vectors[i]).all(axis=1)
        score = room @ vectors[i]
        placed[i] = np.where(fits, score, -np.inf).argmax() if fits.any() else room[:, 0].argmax()
        room[placed[i]] -= vectors[i]
    return placed


def balanced_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None
) -> DataFrame:
    """Give every document a shard and a place in it.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (UTF-8 bytes plus
    one), ``tokens`` (ids that the tokenizer gives its text), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (gapless from 0 within the shard).

    * Rows of equal text share a shard, unless their group outgrows one; then
      it is split by a hash of the row into the fewest equal parts that fit.
    * Null and empty texts have size 1 and form one group.
    * Repeated rows and null ids get slots of their own; other columns are
      ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            token_counts(docs, text_col, tokenizer_path).alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size"), F.greatest(F.sum("tokens"), F.lit(1)), F.count("*")).first()
    if not total[2]:
        return rows.select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    groups = written(rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "shard-groups")
    large = F.greatest(*[F.col(m) / F.lit(float(t)) for m, t in zip(MEASURES, total)]) > 1 / BUNDLES
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES)).cast("int")
    alone = groups.where(large).collect()  # at most BUNDLES for each measure
    bundles = groups.where(~large).groupBy(bundle.alias("bundle")).agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()

    units, vectors = [], []
    for r in alone:
        share = np.array([r[m] / t for m, t in zip(MEASURES, total)])
        parts = int(np.ceil(share.max() * shards - 1e-9)) if share.max() * shards > 1 else 1
        units += [(bytes(r["text_key"]), part, parts) for part in range(parts)]
        vectors += [share / parts] * parts
    vectors += [np.array([r[m] / t for m, t in zip(MEASURES, total)]) for r in bundles]
    placed = assign_shards(np.array(vectors), shards).tolist()

    homes: dict[bytes, list[int]] = {}
    for (key, _, _), shard in zip(units, placed):
        homes.setdefault(key, []).append(shard)
    by_text = spark.createDataFrame([(bytearray(k), v) for k, v in homes.items()], "text_key binary, homes array<int>")
    by_bundle = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundles, placed[len(units) :])], "bundle int, home int")
    part = F.pmod(F.xxhash64("row"), F.size("homes")).cast("int")
    dealt = written(
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(by_text), "text_key", "left")
        .join(F.broadcast(by_bundle), "bundle", "left")
        .select("id", "row", "size", "tokens", "text_crc32", F.coalesce(F.get("homes", part), "home").alias("shard")),
        "shard-homes",
    )
    return number_within(dealt, "shard", "row").select(
        F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard", F.col("rank").alias("slot")
    )
