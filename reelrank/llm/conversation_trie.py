"""The prefix trie of conversations, by collapsing whole sequences first.

Conversations that begin with the same turns share that work when a model reads
them, and the trie says how much. Equal conversations are grouped into one
weighted sequence with the list of those that end there. Sequences that are
proper prefixes of others are dropped by an anti-join, which leaves the trie's
leaves. Weights and leaves are then summed over every prefix.

A node is known by two hashes that combine the turns up to it, so texts are
read once and never sent on.

Every node belongs to the smallest conversation that passes through it. The
nodes of one conversation form the end of its path, so sums over subtrees need
one step per conversation instead of one per pair of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import word_count
from reelrank.session import materialize

# Bits of a conversation id within one block of an end list: 4096 ids a block.
BLOCK_BITS = 12

_PATHS = "first long, n long, ends string, path array<struct<a:long,b:long,words:long>>"


def hashed_turns(turns: Column) -> Column:
    """Two hashes of every turn with its place, and the words of its text."""

    def hashed(turn: Column, place: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.struct(
            F.xxhash64(F.lit(1), place, role, text).alias("a"), F.xxhash64(F.lit(2), place, role, text).alias("b"), word_count(text).alias("words")
        )

    return F.coalesce(F.transform(turns, hashed), F.array().cast("array<struct<a:long,b:long,words:long>>"))


def _combined(turns: str, name: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda all_, turn: all_.bitwiseXOR(turn[name]))


def _paths(turns: list[pa.Array]) -> pa.Array:
    """The nodes from the root to the end of each sequence of hashed turns."""
    held = pa.concat_arrays(turns)
    lengths, flat = held.value_lengths().to_numpy(), held.flatten()
    starts = np.append(0, np.cumsum(lengths + 1))
    inner = np.ones(starts[-1], dtype=bool)
    inner[starts[:-1]] = False
    columns = []
    for name in ("a", "b", "words"):
        values = np.zeros(starts[-1], dtype=np.int64)
        values[inner] = flat.field(name).to_numpy()
        if name != "words":
            values = np.bitwise_xor.accumulate(values)
            values ^= np.repeat(values[starts[:-1]], lengths + 1)
        columns.append(pa.array(values))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays(columns, ["a", "b", "words"]))


def weighted_sequences(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: its smallest conversation, how many there are, and its path.

    ``ends`` is the SHA-256 of their ids in order. A much repeated
    conversation arrives as blocks of ids, which are read one after another.
    """
    hashed = conversations.select(F.col("conv_id").cast("long"), hashed_turns(F.col("turns")).alias("turns"))
    keyed = hashed.select("conv_id", "turns", _combined("turns", "a").alias("a"), _combined("turns", "b").alias("b"))
    blocks = keyed.groupBy("a", "b", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("turns").alias("turns")
    )
    listed = blocks.select("a", "b", "block", F.col("ids")[0].alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids"), "turns")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, first, count, ends, turns = None, 0, 0, hashlib.sha256(), None
        for batch in batches:
            done = []
            rows = zip(*(batch[name].to_pylist() for name in ("a", "b", "first", "n", "ids")))
            for place, (a, b, smallest, n, ids) in enumerate(rows):
                if (a, b) == open_key:
                    count += n
                    ends.update(b"," + ids.encode())
                    continue
                if open_key is not None:
                    done.append((first, count, ends.hexdigest(), turns))
                open_key, first, count, ends, turns = (a, b), smallest, n, hashlib.sha256(ids.encode()), batch["turns"].slice(place, 1)
            if done:
                yield _sequences(done)
        if open_key is not None:
            yield _sequences([(first, count, ends.hexdigest(), turns)])

    return listed.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(collapse, _PATHS)


def _sequences(done: list[tuple[int, int, str, pa.Array]]) -> pa.RecordBatch:
    first, count, ends, turns = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array(first), pa.array(count), pa.array(ends), _paths(turns)], ["first", "n", "ends", "path"])


def prefix_nodes(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the ``conversations`` as a node of their trie.

    The table needs ``conv_id`` and ``turns``, an array of (``role``,
    ``text``) in order; one conversation with its turns' hashes must fit a
    row. Returns per node ``conv_id`` (the smallest that passes through it),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (the words that need no
    second reading, over the node's subtree) and ``ends_sha256`` (of the ids
    that end there, joined by commas).

    A null role or text counts as empty, and null or no turns as a conversation
    that ends at the root. Rows without an id take no part. A repeated row
    counts as a further conversation. An empty table has no nodes.
    """
    sequences = materialize(spark, weighted_sequences(conversations.where("conv_id IS NOT NULL")), "weighted-sequences")
    passed = sequences.select(F.explode(F.expr("slice(path, 1, size(path) - 1)")).alias("node")).select("node.a", "node.b").distinct()
    last = sequences.withColumn("a", F.element_at("path", -1)["a"]).withColumn("b", F.element_at("path", -1)["b"])
    leaves = last.join(passed, ["a", "b"], "left_anti")

    zero = F.lit(0).cast("long")
    weighted = sequences.withColumn("leaf", zero).unionByName(leaves.select("first", zero.alias("n"), "ends", "path", F.lit(1).cast("long").alias("leaf")))
    prefixes = weighted.select("first", "n", "leaf", "ends", F.size("path").alias("length"), F.posexplode("path").alias("depth", "node"))
    nodes = prefixes.groupBy("node.a", "node.b").agg(
        F.min("first").alias("conv_id"),
        F.max("depth").cast("long").alias("depth"),
        F.sum("n").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.max(F.when(F.col("depth") == F.col("length") - 1, F.col("ends"))).alias("ends"),
        ((F.sum("n") - 1) * F.max("node.words")).alias("saved"),
    )
    path = Window.partitionBy("conv_id")
    upwards = path.orderBy(F.desc("depth"))
    owned = materialize(
        spark,
        nodes.select(
            "*",
            F.sum("saved").over(upwards).alias("below"),
            F.min("depth").over(path).alias("top"),
            (F.row_number().over(upwards) > 1).cast("long").alias("goes_on"),
        ),
        "trie-nodes",
    )

    # Where a conversation leaves the path of a smaller one, all nodes above gain its part of the tree.
    tops = owned.where("depth = top AND depth > 0").select(F.col("conv_id").alias("first"), "top", "below")
    branches = materialize(
        spark, tops.join(sequences, "first").select("first", "below", F.expr("slice(path, 1, int(top))").alias("above")), "trie-branches"
    )
    gained = branches.select("below", F.size("above").alias("length"), F.posexplode("above").alias("place", "node"))
    gained = gained.groupBy("node.a", "node.b").agg(
        F.sum("below").alias("gained"), F.sum((F.col("place") == F.col("length") - 1).cast("long")).alias("branches")
    )
    above = branches.select("first", F.element_at("above", -1)["a"].alias("a"), F.element_at("above", -1)["b"].alias("b"))
    parents = above.join(owned.select("a", "b", F.col("conv_id").alias("parent")), ["a", "b"]).select(F.col("first").alias("conv_id"), "parent")

    return owned.join(gained, ["a", "b"], "left").join(parents, "conv_id", "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        (F.col("goes_on") + F.coalesce("branches", F.lit(0))).alias("n_children"),
        "n_leaves",
        (F.col("below") + F.coalesce("gained", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
