"""Groups of documents that share most of their word n-grams, by a size-aware join.

A document's set holds its distinct n-grams, and two sets link when their
Jaccard similarity reaches a threshold. Equal sets meet as one. The join treats
small and large sets in different ways:

* **Small sets** list all their subsets of the sizes that a link needs. Sets
  that list the same subset share at least that much, so they link without any
  comparison.
* **Large sets** meet in inverted lists of their rarest n-grams. Two similar
  sets must share one of these, so only the sets of a list are compared, by
  scanning the inverted lists of all their n-grams.

The boundary between the two is the size at which both together cost least.
Most documents share too little with any other: a share of their n-grams that
no other set has proves it, and they leave before any list is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import texts, words
from reelrank.llm.near_duplicates import components
from reelrank.session import materialize

SHINGLE_WORDS = 3
PERCENT = 90
# Sets above this size are never small: their subsets are too many at any boundary.
MOST_SMALL = 40
# What one n-gram of a large set costs, in subsets of a small one.
SCAN_COST = 3
# Every so many n-grams take part in the proof that a set has no partner.
PROOF_STEP = 4
# N-grams of the sets that one task compares.
NGRAMS_PER_TASK = 1_000_000
# Texts that a task cuts into n-grams at once.
TEXTS_AT_ONCE = 500


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram as a whole."""
    listed = words(text)
    if not listed:
        return np.array([], dtype=np.int64)
    joined = b" ".join(listed)
    lengths = np.fromiter(map(len, listed), np.int64, len(listed))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(listed))
    starts, stops = (ends - lengths)[: len(listed) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, stops)], dtype=np.uint64).view(np.int64))


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.array([], np.int64)])))


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's number of n-grams, its set's identity ``a``, ``b`` and some of the n-grams.

    ``some`` holds all n-grams of a set that may count as small, and of any
    other set those that take part in the proof.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            sets = [shingles(text, shingle_words) for text in texts(batch["text"])]
            identity = np.frombuffer(b"".join(xxhash.xxh3_128_digest(found.tobytes()) for found in sets), dtype=np.int64).reshape(-1, 2)
            some = [found if len(found) <= MOST_SMALL else found[found % PROOF_STEP == 0] for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(found) for found in sets], pa.int64()), pa.array(identity[:, 0]), pa.array(identity[:, 1]), _lists(some)],
                ["doc_id", "n", "a", "b", "some"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, n long, a long, b long, some array<long>")


def subset_sizes(size: int, percent: int = PERCENT) -> list[int]:
    """How many n-grams a set of ``size`` must share with its possible partners, each number once."""
    partners = range(math.ceil(size * percent / 100), size * 100 // percent + 1)
    return sorted({-(-percent * (size + other) // (100 + percent)) for other in partners})


def small_boundary(rows_by_size: dict[int, int], percent: int = PERCENT) -> int:
    """The largest size of a small set at which subsets and scans together cost least.

    Large sets can be similar to somewhat smaller ones, so sets just below the
    boundary take part in both ways.
    """

    def cost(boundary: int) -> int:
        subsets = sum(rows * sum(math.comb(size, share) for share in subset_sizes(size, percent)) for size, rows in rows_by_size.items() if size <= boundary)
        return subsets + sum(rows * SCAN_COST * size for size, rows in rows_by_size.items() if 100 * size >= percent * (boundary + 1))

    return min(range(MOST_SMALL + 1), key=cost)


@lru_cache(maxsize=None)
def _left_out(size: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(size), count)), dtype=np.int64)


def subset_keys(found: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size of subset that a link needs, two hashes of every such subset of ``found``."""
    values = found.view(np.uint64)
    other = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    for size in subset_sizes(len(found), percent):
        if size <= len(found):
            gone = _left_out(len(found), len(found) - size)
            first = np.bitwise_xor.reduce(values) ^ np.bitwise_xor.reduce(values[gone], axis=1)
            second = other.sum(dtype=np.uint64) - other[gone].sum(axis=1, dtype=np.uint64)
            yield size, first.view(np.int64), second.view(np.int64)


def small_links(spark: SparkSession, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``-``b`` among small sets (``doc_id`` and all n-grams in ``some``).

    Whoever lists a subset links to the smallest set that lists it. Two sets of
    the subset that are similar enough to link are both similar enough to that
    one, so no other pair needs a link.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, some in zip(batch["doc_id"].to_pylist(), batch["some"].to_pylist()):
                for share, first, second in subset_keys(np.array(some, dtype=np.int64), percent):
                    same = [pa.array(np.full(len(first), value)) for value in (doc_id, len(some), share)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(first), pa.array(second)], ["doc_id", "n", "share", "x", "y"])

    keys = ["share", "x", "y"]
    subsets = materialize(spark, sets.select("doc_id", "some").mapInArrow(listed, "doc_id long, n long, share long, x long, y long"), "small-subsets")
    smallest = subsets.groupBy(*keys).agg(F.min(F.struct("n", "doc_id")).alias("least"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    smallest = materialize(spark, smallest.select(*keys, "least"), "smallest-of-subset")
    near = (100 + percent) * F.col("share") >= percent * (F.col("n") + F.col("least.n"))
    return subsets.join(smallest, keys).where(near & (F.col("doc_id") != F.col("least.doc_id"))).select(F.col("least.doc_id").alias("a"), F.col("doc_id").alias("b"))


def rare_enough(n: Column, percent: int = PERCENT) -> Column:
    """How many of its rarest n-grams a set must look up to meet every partner."""
    return n - F.ceil(n * percent / F.lit(100)) + 1


def may_have_partner(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Set identities ``a`` without the proof that too few of their n-grams occur elsewhere."""
    proof = sets.select("a", F.explode("some").alias("gram")).where(F.col("gram") % PROOF_STEP == 0)
    alone = proof.groupBy("gram").agg(F.min("a").alias("a"), F.max("a").alias("last")).where("a = last").groupBy("a").agg(F.count(F.lit(1)).alias("alone"))
    sizes = sets.groupBy("a").agg(F.max("n").alias("n"))
    return sizes.join(alone, "a", "left").where(F.coalesce("alone", F.lit(0)) < rare_enough(F.col("n"), percent)).select("a")


def similar_tree(ids: np.ndarray, starts: np.ndarray, grams: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets of a list that are connected by similar pairs.

    Set ``i`` holds ``grams[starts[i]:starts[i + 1]]``. Each newly reached set
    scans the inverted lists of its n-grams, which counts what it shares with
    every other set, and links to those not reached before.
    """
    sizes = np.diff(starts)
    local = np.unique(grams, return_inverse=True)[1]
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(local, kind="stable")]
    begin = np.searchsorted(np.sort(local), np.arange(local.max(initial=-1) + 2))
    links, left = [], np.ones(len(ids), dtype=bool)
    for first in range(len(ids)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached and left.any():
            here = reached.pop()
            own = local[starts[here] : starts[here + 1]]
            lengths = begin[own + 1] - begin[own]
            scanned = np.repeat(begin[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[scanned], minlength=len(ids))
            near = np.flatnonzero(left & ((100 + percent) * shared >= percent * (sizes + sizes[here])))
            links += [(ids[here], ids[other]) for other in near]
            left[near] = False
            reached.extend(near.tolist())
    return links


def large_links(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, ngrams_per_task: int = NGRAMS_PER_TASK
) -> DataFrame:
    """Links ``a``-``b`` that connect the similar sets of ``docs``, each set given once.

    A list too long for one task is cut into blocks, and every pair of blocks
    is compared in a task of its own, so nothing is dropped at any length.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            sets = _lists([shingles(text, shingle_words) for text in texts(batch["text"])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "grams"])

    sets = materialize(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, grams array<long>"), "large-sets")
    grams = sets.select("doc_id", F.size("grams").cast("long").alias("n"), F.explode("grams").alias("gram"))
    common = materialize(spark, grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shared-ngrams")
    of_set = Window.partitionBy("doc_id", "n")
    shared = grams.join(common, "gram").select(
        "doc_id", "n", "gram", F.row_number().over(of_set.orderBy("sets", "gram")).alias("place"), F.count(F.lit(1)).over(of_set).alias("shared")
    )
    listed = materialize(spark, shared.where(F.col("n") - F.col("shared") + F.col("place") <= rare_enough(F.col("n"), percent)).select("doc_id", "n", "gram"), "ngram-lists")

    # N-grams with the same sets make one list.
    members = [F.count(F.lit(1)).alias("sets"), F.sum("n").alias("size"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("all")]
    lists = listed.groupBy("gram").agg(*members).where("sets > 1").groupBy("sets", "size", "first", "all").agg(F.min("gram").alias("gram"))
    lists = materialize(spark, lists.select("gram", "size", F.expr(f"1 + size div {ngrams_per_task}").alias("blocks")), "distinct-lists")
    total = lists.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    blocks = listed.join(lists, "gram").select(
        "gram", "doc_id", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    pairs = blocks.select("doc_id", F.xxhash64("gram", F.least("block", "other"), F.greatest("block", "other")).alias("list"))
    shares = pairs.join(sets, "doc_id").withColumn("share", F.pmod("list", F.lit(1 + total // ngrams_per_task)))

    def connect(share: pa.Table) -> pa.Table:
        share = share.sort_by("list").combine_chunks()
        ids, of_list = share["doc_id"].to_numpy(), share["list"].to_numpy()
        held = share["grams"].combine_chunks()
        held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
        starts, values = np.append(0, np.cumsum(held.value_lengths().to_numpy())), held.flatten().to_numpy()
        cuts = np.flatnonzero(np.append(True, of_list[1:] != of_list[:-1])).tolist()
        links = []
        for low, high in zip(cuts, [*cuts[1:], len(ids)]):
            links += similar_tree(ids[low:high], starts[low : high + 1] - starts[low], values[starts[low] : starts[high]], percent)
        return pa.table(dict(zip("ab", np.array(links, dtype=np.int64).reshape(-1, 2).T)))

    return shares.select("share", "list", "doc_id", "grams").groupBy("share").applyInArrow(connect, "a long, b long")


def similar_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` per cent Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` of the group. A text without
    words, or null, has an empty set and is linked with nothing. Texts of any
    length count as a whole. Repeated rows are repeated in the result; rows
    that share an id but not their text count as one document when links are
    followed. An empty table gives an empty result, and other columns are
    ignored.
    """
    hashed = materialize(spark, shingle_sets(docs, shingle_words), "ngram-sets")
    filled = hashed.where("n > 0")
    firsts = materialize(spark, filled.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")), "distinct-sets")
    sizes = firsts.where(F.col("n") <= MOST_SMALL).groupBy("n").count().collect()
    boundary = small_boundary({row["n"]: row["count"] for row in sizes}, percent)

    small = filled.where(F.col("n") <= boundary).join(firsts.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["a", "b"])
    large = filled.where(100 * F.col("n") >= percent * (boundary + 1))
    open_sets = materialize(spark, may_have_partner(large, percent).join(firsts, "a").select("doc_id"), "open-sets")
    compared = docs.select("doc_id", "text").join(open_sets, "doc_id", "left_semi")
    links = small_links(spark, small, percent).unionByName(large_links(spark, compared, shingle_words, percent)).where("a != b")
    roots = components(spark, materialize(spark, links, "similar-links")).select(F.col("bits").alias("doc_id"), F.col("root").alias("component_id"))
    grouped = firsts.join(roots, "doc_id", "left").select("a", "b", F.coalesce("component_id", "doc_id").alias("component_id"))
    grouped = materialize(spark, grouped, "ngram-components")
    found = filled.join(grouped, ["a", "b"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.unionByName(hashed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
