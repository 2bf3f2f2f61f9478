"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of word shingles.  Each distinct set gets a MinHash
signature; bands of the signature put similar sets into shared buckets.  A
candidate pair is then judged batch by batch: after every batch of signature
values the posterior of its similarity decides whether it can still reach the
threshold, and only pairs that survive all batches are compared on their full
sets.

First the members of a bucket meet one hub, and linked documents merge into
components.  Where a bucket still holds several components, every pair of its
members from different components is then judged, block against block; members
of its largest component are not brought together again.  Pairs
are made and judged inside the tasks, each in the first bucket that it shares,
and only links leave them.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import component_roots
from linkrank.llm.shingles import shingle_sets
from linkrank.llm.storage import written

HASHES = 144  # signature length
BATCH = 24  # signature values looked at between two decisions
MISS = 1e-4  # chance of losing a pair at the threshold, in banding and in each decision
BLOCK = 256  # members of a bucket that meet those of another block in one task


def band_rows(similarity: float) -> int:
    """The most signature values a band can hold while missing at most ``MISS`` of the pairs."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= MISS)


def least_matches(similarity: float) -> list[int]:
    """Fewest matches after each batch that leave the threshold possible.

    With a uniform prior the similarity after ``m`` matches among ``n`` values
    has a Beta(m + 1, n - m + 1) posterior; a pair is dropped when the chance
    that it lies at or above the threshold falls below ``MISS``.
    """

    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= MISS) for n in range(BATCH, HASHES + 1, BATCH)]


def _signatures(shingle_words: int):
    """A function for mapInArrow: one signature row per document."""
    factors = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signature(shingles: np.ndarray) -> bytes:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
        for k in range(0, len(values), 2048):
            np.minimum(lowest, (factors[:, None] * values[None, k : k + 2048]).min(axis=1), out=lowest)
        return lowest.astype("<u2").tobytes()

    def run(batches):
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for s in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(s))
                # Two sums over differently mixed values tell sets apart as 128 bits would.
                digests.append(s.sum(dtype=np.uint64).tobytes() + (s * (s >> np.uint64(29))).sum(dtype=np.uint64).tobytes() if len(s) else None)
                signatures.append(signature(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "digest", "signature"],
            )

    return run


def _pairs_in_reach(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, needed: list[int]):
    """Which pairs of signatures, ``left[i]`` and ``right[j]``, may reach the threshold, and their matches."""
    keep, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int64)
    for k, least in enumerate(needed):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches[keep] += (left[i[keep], part] == right[j[keep], part]).sum(axis=1)
        keep = keep[matches[keep] >= least]
    return keep, matches[keep]


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, HASHES)


def _similar(x: np.ndarray, y: np.ndarray, share: Fraction) -> bool:
    """Whether two shingle sets have at least the given Jaccard similarity."""
    less, more = sorted((len(x), len(y)))
    if less * share.denominator < share.numerator * more:
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared * share.denominator >= share.numerator * (less + more - shared)


def _each_meeting(judge, result):
    """A function for mapInArrow over rows sorted by ``bucket``, ``low`` and ``high``.

    Rows with equal values of the three are one meeting of two blocks, or of a
    block with itself.  ``judge`` picks row numbers of a meeting, and ``result``
    turns those of many meetings into a table.
    """

    def judged(rows: pa.Table, starts: np.ndarray) -> list[pa.RecordBatch]:
        picked = [s + judge(rows.slice(s, e - s)) for s, e in zip(starts[:-1].tolist(), starts[1:].tolist())]
        return result(rows, np.concatenate(picked)).to_batches()

    def run(batches):
        rows = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rows, new]) if rows else new
            keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)][: keys.shape[1]])
            if len(starts) > 1:  # the last meeting may go on in the next batch
                yield from judged(rows, starts)
                rows = rows.slice(starts[-1])
        if rows:
            yield from judged(rows, np.array([0, len(rows)]))

    return run


def _pairs_of_meeting(similarity: float):
    """A function that lists a meeting's pairs from different components that may reach the threshold.

    It returns their signature matches and both row numbers.  A pair is listed
    only in the first bucket that it shares.
    """
    needed = least_matches(similarity)
    width = band_rows(similarity)

    def pairs(rows: pa.Table, parts: np.ndarray) -> np.ndarray:
        if (parts == parts[0]).all():
            return np.zeros((3, 0), dtype=np.int64)
        band, low, high = (rows.column(c)[0].as_py() for c in ("band", "low", "high"))
        signatures = _signature_rows(rows.column("signature"))
        block = rows.column("block").to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = [np.zeros((3, 0), dtype=np.int64)]
        for k in range(0, len(left), 64):
            i, j = (side.ravel() for side in np.meshgrid(left[k : k + 64], right, indexing="ij"))
            apart = (parts[i] != parts[j]) & ((low != high) | (i < j))
            i, j = i[apart], j[apart]
            keep, matches = _pairs_in_reach(signatures, signatures, i, j, needed)
            i, j = i[keep], j[keep]
            first = np.ones(len(i), dtype=bool)
            for b in range(band + 1):
                equal = (signatures[i, b * width : (b + 1) * width] == signatures[j, b * width : (b + 1) * width]).all(axis=1)
                first &= equal == (b == band)
            near.append(np.stack([matches[first], i[first], j[first]]))
        return np.concatenate(near, axis=1)

    return pairs


def _components(rows: pa.Table) -> np.ndarray:
    return rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()


def _members_in_reach(similarity: float):
    """A function for mapInArrow: keep the members of each meeting that stand in a pair worth comparing."""
    pairs = _pairs_of_meeting(similarity)
    return _each_meeting(
        lambda rows: np.unique(pairs(rows, _components(rows))[1:]),
        lambda rows, picked: rows.take(pa.array(picked)),
    )


def _links_between_components(shingle_words: int, similarity: float):
    """A function for mapInArrow: links between components, found on full sets.

    Every pair worth comparing is judged unless links found in the same meeting
    have joined the two components already.
    """
    pairs = _pairs_of_meeting(similarity)
    share = Fraction(str(similarity))

    def links(rows: pa.Table) -> np.ndarray:
        parts = _components(rows)
        matches, i, j = pairs(rows, parts)
        used = np.unique(np.r_[i, j])
        sets = dict(zip(used.tolist(), shingle_sets(rows.column("text").take(pa.array(used)), shingle_words)))
        found = []
        for at in np.argsort(-matches, kind="stable"):
            x, y = int(i[at]), int(j[at])
            if parts[x] != parts[y] and _similar(sets[x], sets[y], share):
                parts[parts == parts[y]] = parts[x]
                found.append((x, y))
        return np.array(found, dtype=np.int64).reshape(-1, 2)

    def ends(rows: pa.Table, picked: np.ndarray) -> pa.Table:
        ids = rows.column("id")
        return pa.table({"a": ids.take(pa.array(picked[:, 0])), "b": ids.take(pa.array(picked[:, 1]))})

    return _each_meeting(links, ends)


def _similar_pairs(shingle_words: int, similarity: float):
    """A function for mapInArrow: keep the pairs whose full sets reach the threshold."""
    needed = least_matches(similarity)
    share = Fraction(str(similarity))

    def run(batches):
        for batch in batches:
            each = np.arange(batch.num_rows)
            keep, _ = _pairs_in_reach(_signature_rows(batch.column("signature_a")), _signature_rows(batch.column("signature_b")), each, each, needed)
            if len(keep):
                rows = batch.take(pa.array(keep))
                # The same hub stands in many pairs; its set is built once.
                a, b = (rows.column(c).dictionary_encode() for c in ("text_a", "text_b"))
                sets_a, sets_b = (list(shingle_sets(c.dictionary, shingle_words)) for c in (a, b))
                linked = [_similar(sets_a[i], sets_b[j], share) for i, j in zip(a.indices.to_pylist(), b.indices.to_pylist())]
                yield rows.select(["a", "b"]).filter(pa.array(linked))

    return run


def _open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component.

    ``members`` is the size of the bucket, ``largest`` its largest component and
    ``others`` the number of members outside that one.
    """
    placed = members.select("id", "band", "bucket").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "band", "bucket", F.coalesce("root", "id").alias("component")
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("members"), F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("others")
    )
    # Stored first, so that the join shuffles both sides and a large bucket can be split.
    return placed.join(written(sizes.where("others > 0"), "near-sizes"), "bucket")


def _blocks_met(divided: DataFrame) -> DataFrame:
    """Deal the members of each bucket into blocks, one row per meeting of a member's ``block``: ``low, high``.

    Only members of different components have to be compared.  So those of the
    largest component get blocks of their own, which meet the blocks of the
    others but not each other.  A bucket that fits one block stays whole.
    """
    small = F.col("members") <= BLOCK
    apart = F.when(small, 1).otherwise(F.ceil(F.col("others") / BLOCK))
    together = F.when(small, 0).otherwise(F.ceil((F.col("members") - F.col("others")) / BLOCK))
    in_largest = ~small & (F.col("component") == F.col("largest"))
    block = F.when(in_largest, apart + F.pmod(F.xxhash64("id"), together)).otherwise(F.pmod(F.xxhash64("id"), apart))
    met = F.when(in_largest, apart).otherwise(apart + together)
    return (
        divided.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "members", "largest", "others")
    )


def _by_meeting(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")


def _meetings(divided: DataFrame, compared: DataFrame, similarity: float) -> DataFrame:
    """One row, with its text, per member and meeting in which it stands in a pair worth comparing.

    Only signatures take part in all meetings; texts join those that are left.
    """
    met = _blocks_met(divided.join(compared.select("id", "signature"), "id")).select(
        "bucket", "low", "high", "block", "band", "id", "component", "signature"
    )
    near = written(_by_meeting(met).mapInArrow(_members_in_reach(similarity), met.schema), "near-meetings")
    return _by_meeting(near.join(compared.select("id", "text"), "id"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (it is that id).

    * A text with fewer than ``shingle_words`` words is one shingle.
    * Null, empty and blank texts have no shingles and link with nothing.
    * Equal sets are always linked; repeated rows come back repeated.
    * A null id belongs to no group: its component is null and it is kept.
    * Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = written(
        source.mapInArrow(_signatures(shingle_words), f"id {id_type}, n_shingles long, digest binary, signature binary"),
        "near-signatures",
    )
    usable = signed.where("digest is not null and id is not null")
    sets = written(usable.groupBy("digest").agg(F.min("id").alias("id")), "near-sets")
    rows = band_rows(similarity)
    bands = written(
        usable.join(sets, ["digest", "id"], "left_semi").dropDuplicates(["id"]).select(
            "id",
            F.posexplode(F.array(*[
                F.xxhash64(F.lit(width), F.lit(b), F.expr(f"substring(signature, {2 * width * b + 1}, {2 * width})"))
                for width in (rows, 2 * rows)  # in a large family of copies the wider bands bring the closest together
                for b in range(HASHES // width)
            ])).alias("band", "bucket"),
        ),
        "near-bands",
    )
    hubs = written(
        bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id")).alias("hub")).where("n > 1").select("bucket", "hub"),
        "near-hubs",
    )
    members = written(bands.join(hubs, "bucket"), "near-members")
    compared = written(
        source.join(members.select("id").distinct(), "id", "left_semi")
        .join(signed.select("id", "signature"), "id")
        .where("signature is not null")
        .dropDuplicates(["id"]),
        "near-compared",
    )
    side = {s: compared.select(*[F.col(c).alias(f"{c}_{s}") for c in ("id", "signature", "text")]) for s in "ab"}
    met = (
        members.where("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
        .join(side["a"], F.col("a") == F.col("id_a"))
        .join(side["b"], F.col("b") == F.col("id_b"))
        .select("a", "b", "signature_a", "signature_b", "text_a", "text_b")
    )
    links = written(met.mapInArrow(_similar_pairs(shingle_words, similarity), f"a {id_type}, b {id_type}"), "near-links")
    roots = component_roots(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    # Whoever shares a wider band shares a narrow one too.
    divided = written(_open_buckets(members.where(F.col("band") < HASHES // rows), roots), "near-members")
    links = written(
        _meetings(divided, compared, similarity).mapInArrow(_links_between_components(shingle_words, similarity), f"a {id_type}, b {id_type}"), "near-links"
    )
    roots = component_roots(links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(roots.select("node", "root")))
    grouped = written(
        sets.join(roots, sets["id"] == roots["node"], "left").select("digest", F.coalesce("root", "id").alias("component")), "near-components"
    )
    return signed.select("id", "n_shingles", "digest").join(grouped, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.coalesce("component", "id") == F.col("id"))).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Rows follow :func:`near_duplicate_groups`; rows that repeat a kept id stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, similarity)
    dropped = groups.where("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
