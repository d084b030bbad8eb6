"""Groups of near-duplicate texts by SimHash, searched with pigeonring filtering.

A text's fingerprint has a bit set where more than half of its shingles'
hashes have it set. To find fingerprints that differ in at most two bits, the
64 bits are cut into a ring of three segments. By the pigeonring principle,
two such fingerprints have a segment from which every chain of consecutive
segments stays within its proportional share of the two bits: no difference
in the first, at most one in the first two, at most two in all three. So only
fingerprints with an equal segment meet, and the chain prunes them before the
whole distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import texts, words
from reelrank.session import materialize

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# A group of fingerprints with an equal segment is compared in one task up to this size.
GROUP_LIMIT = 20_000

_ALL = (1 << 64) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 without words."""
    listed = words(text)
    if not listed:
        return 0
    joined = b" ".join(listed)
    lengths = np.fromiter(map(len, listed), np.int64, len(listed))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(listed))
    starts, stops = (ends - lengths)[: len(listed) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 50_000):
        octets = hashes[part : part + 50_000].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text, shingle_words) for text in texts(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def ring(mask: int) -> list[tuple[int, int]]:
    """Cut the bits of ``mask`` into three segments; returns each with the next one around the ring."""
    places = [bit for bit in range(64) if mask >> bit & 1]
    cuts = [0, len(places) // 3, 2 * len(places) // 3, len(places)]
    segments = [sum(1 << bit for bit in places[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [(segment, segments[(place + 1) % 3]) for place, segment in enumerate(segments)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_tree(found: np.ndarray, ahead: int, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a group that are connected by small distances.

    Walks from fingerprint to fingerprint and links each newly reached one
    once, so a dense group of n gives fewer than n links.
    """
    links = []
    left = found
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            apart = left ^ here
            near = np.bitwise_count(apart & np.uint64(ahead)) <= 2 * most_bits // 3
            near[near] = np.bitwise_count(apart[near]) <= most_bits
            if near.any():
                new = left[near]
                links += [(int(here), int(other)) for other in new]
                reached.extend(new)
                left = left[~near]
    return links


def near_links(spark: SparkSession, nodes: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints ``bits`` that connect all within two bits.

    A group whose segment is too common for one task is cut again: its members
    agree on the segment, so the differing bits lie in the rest, which forms a
    smaller ring. Nothing is dropped at any size.
    """
    links = []
    level, masks = nodes.select("bits", F.lit(0).cast("long").alias("agreed")), [0]
    while masks:
        rings = {mask: ring(_ALL & ~mask) for mask in masks}
        segments = F.create_map(
            *[
                part
                for mask in masks
                for part in (
                    F.lit(_signed(mask)).cast("long"),
                    F.array(
                        *[
                            F.struct(F.lit(_signed(mask | segment)).cast("long").alias("mask"), F.lit(_signed(ahead)).cast("long").alias("ahead"))
                            for segment, ahead in rings[mask]
                        ]
                    ),
                )
            ]
        )
        keyed = level.select("bits", F.explode(segments[F.col("agreed")]).alias("key")).select(
            "bits", "key.mask", "key.ahead", F.col("bits").bitwiseAND(F.col("key.mask")).alias("value")
        )
        keyed = materialize(spark, keyed, "fingerprint-segments")
        sizes = keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        sizes = materialize(spark, sizes, "fingerprint-groups")
        splits = {_unsigned(row["mask"]) for row in sizes.where(F.col("members") > group_limit).select("mask").distinct().collect()}
        deepest = {mask for mask in splits if (_ALL & ~mask).bit_count() < 12}
        last = F.col("mask").isin([_signed(mask) for mask in deepest])
        grouped = keyed.join(sizes, ["mask", "value"])

        def connect(share: pd.DataFrame) -> pd.DataFrame:
            share = share.sort_values(["mask", "value", "bits"])
            bits, ahead = share["bits"].to_numpy().astype(np.int64).view(np.uint64), share["ahead"].to_numpy()
            keys = share[["mask", "value"]].to_numpy(np.int64)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            tree = []
            for start, end in zip(starts, [*starts[1:], len(bits)]):
                tree += linked_tree(bits[start:end], _unsigned(int(ahead[start])))
            return pd.DataFrame(np.array(tree, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        # Whole groups are dealt into shares of about one task's work.
        small = grouped.where((F.col("members") <= group_limit) | last)
        total = sizes.agg(F.sum("members")).first()[0] or 0
        shares = small.withColumn("share", F.pmod(F.xxhash64("mask", "value"), F.lit(1 + total // group_limit)))
        links.append(
            materialize(
                spark,
                shares.select("share", "mask", "value", "ahead", "bits").groupBy("share").applyInPandas(connect, "a long, b long"),
                "fingerprint-links",
            )
        )
        level = grouped.where((F.col("members") > group_limit) & ~last).select("bits", F.col("mask").alias("agreed"))
        masks = sorted(splits - deepest)
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.where("a != b")


def _unsigned(value: int) -> int:
    return value & _ALL


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest fingerprint connected to each linked one: ``bits`` and ``root``.

    Every round takes the smallest root among the neighbours and then the
    root's own root, until nothing moves. Each round is a written table.
    """
    both = materialize(
        spark, links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "fingerprint-edges"
    )
    roots = materialize(
        spark, both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("bits"), F.least("a", "b").alias("root")), "roots"
    )
    while True:
        offers = both.join(roots.withColumnRenamed("bits", "b"), "b").groupBy("a").agg(F.min("root").alias("offer"))
        nearer = materialize(
            spark,
            roots.join(offers.withColumnRenamed("a", "bits"), "bits").select(
                "bits", F.least("root", "offer").alias("root"), F.col("root").alias("old")
            ),
            "roots-nearer",
        )
        of_root = nearer.select(F.col("bits").alias("root"), F.col("root").alias("further"))
        moved = materialize(
            spark,
            nearer.join(of_root, "root", "left").select("bits", F.least("root", "further").alias("root"), "old"),
            "roots-moved",
        )
        roots = moved.select("bits", "root")
        if moved.where("root != old").isEmpty():
            return roots


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group. A text without words, or null, has
    fingerprint zero and is linked like any other. Repeated rows are repeated
    in the result; an empty table gives an empty one. Copies share a
    fingerprint and meet as one row, however many there are.
    """
    hashed = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(spark, hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    roots = components(spark, near_links(spark, nodes))
    rooted = nodes.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = materialize(spark, rooted.join(smallest, "root").select("bits", "component_id"), "fingerprint-components")
    return hashed.join(grouped, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
