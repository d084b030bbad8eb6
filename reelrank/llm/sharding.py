"""Shards of nearly equal size that keep equal texts together.

Karmarkar-Karp differencing: every group of equal texts starts as a partial
partition with its whole size in one shard. The two partial partitions with
the largest spread are combined in opposite order, largest piece to smallest,
until one is left. Spark deals the groups to tasks that each reduce their
share to one partial partition. What the tasks leave is dealt and combined the
same way, in as many levels as it takes, so no task or driver sees all of it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import bucket_bits, number_rows
from reelrank.session import materialize

# Groups of equal texts that one task combines.
GROUPS_PER_TASK = 20_000


def combine_partitions(partials: Sequence[Sequence[int]]) -> list[list[int]]:
    """Combine partial partitions and return, for each one, the final shard of each of its pieces.

    All partials have one (possibly zero) size per shard. The largest spread
    goes first and ties go to the earlier partial, so equal input gives an
    equal result.
    """
    if not partials:
        return []
    shards = len(partials[0])
    pieces: list[list[int]] = []
    made_of: list[tuple[int, int]] = []
    heap = []
    for number, sizes in enumerate(partials):
        order = sorted(range(shards), key=lambda piece: -sizes[piece])
        ordered = [sizes[piece] for piece in order]
        pieces.append(order)
        made_of.append((-1, -1))
        heap.append((ordered[-1] - ordered[0], number, ordered))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, large = heapq.heappop(heap)
        _, right, small = heapq.heappop(heap)
        sums = [a + b for a, b in zip(large, reversed(small))]
        order = sorted(range(shards), key=lambda piece: -sums[piece])
        ordered = [sums[piece] for piece in order]
        pieces.append(order)
        made_of.append((left, right))
        heapq.heappush(heap, (ordered[-1] - ordered[0], len(pieces) - 1, ordered))

    final: list[list[int]] = [[] for _ in pieces]
    final[-1] = list(range(shards))
    for number in range(len(pieces) - 1, -1, -1):
        shard_of = [0] * shards
        for place, piece in enumerate(pieces[number]):
            shard_of[piece] = final[number][place]
        left, right = made_of[number]
        if left < 0:
            final[number] = shard_of
        else:
            final[left], final[right] = shard_of, shard_of[::-1]
    return final[: len(partials)]


def place_partials(spark: SparkSession, partials: DataFrame, shards: int, per_task: int) -> DataFrame:
    """The final shard of each piece of every partial partition.

    ``partials`` has a ``key`` and its ``sizes``, one per shard; the result has
    the ``key`` and its ``places``, in the order of the sizes. A task combines
    about ``per_task`` partials.
    """
    tasks = max(1, math.ceil(partials.count() / max(2, per_task)))

    def solve(share: pd.DataFrame) -> pd.DataFrame:
        sizes = [[int(size) for size in of_one] for of_one in share["sizes"]]
        order = sorted(range(len(sizes)), key=lambda row: (max(sizes[row]) - min(sizes[row]), share["key"].iloc[row]), reverse=True)
        return share.iloc[order].assign(places=combine_partitions([sizes[row] for row in order]))

    solved = materialize(
        spark,
        partials.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(solve, "key string, sizes array<long>, task long, places array<int>"),
        "shard-groups",
    )
    if tasks == 1:
        return solved.select("key", "places")
    placed_at = [F.sum(F.element_at("sizes", F.array_position("places", piece).cast("int"))) for piece in range(shards)]
    left = materialize(spark, solved.groupBy("task").agg(F.array(*placed_at).alias("sizes")), "shard-sums")
    above = place_partials(spark, left.select(F.col("task").cast("string").alias("key"), "sizes"), shards, per_task)
    above = above.select(F.col("key").cast("long").alias("task"), F.col("places").alias("final"))
    return solved.join(above, "task").select("key", F.transform("places", lambda piece: F.get("final", piece)).alias("places"))


def balance_shards(spark: SparkSession, docs: DataFrame, shards: int = 8, groups_per_task: int = GROUPS_PER_TASK) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot`` (the document's place in its shard, from 0 without
    gaps). A null text counts as empty. Repeated rows each get their own slot.
    A group larger than an even share fills its shard alone. An empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("text_key"),
            F.xxhash64(F.lit("slot"), "doc_id").alias("spread"),
        ),
        "shard-sizes",
    )
    sizes = F.array(F.sum("size"), *[F.lit(0).cast("long")] * (shards - 1))
    groups = rows.groupBy(F.col("text_key").alias("key")).agg(sizes.alias("sizes"))
    places = place_partials(spark, groups, shards, groups_per_task)
    placed = materialize(
        spark, rows.join(places.select(F.col("key").alias("text_key"), F.get("places", F.lit(0)).alias("shard")), "text_key").drop("text_key"), "shard-rows"
    )
    bits = bucket_bits(placed.count())
    return number_rows(placed, ["shard"], "spread", bits, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
