"""Short codes for vectors: k-means codebooks trained over cover trees.

Vectors become whole numbers and are cut into equal parts, and each part is
replaced by its nearest entry in the codebook of its position. The codebooks
are trained with Lloyd's algorithm. Its costly step, finding the nearest entry
of every part, runs over cover trees that each task builds once over the
vectors it holds:

* a node stands for a subtree of points, with the largest distance from the
  node to any of them;
* where the nearest entry leads the second nearest by more than twice that
  distance, it is nearest for the whole subtree by the triangle inequality, and
  the subtree's sum, the difference of two cumulative sums, moves at once;
* other nodes are compared on their own, and their children descend.

All sums are of whole numbers, so codes and codebooks don't depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Steps of the whole-number grid in a unit.
SCALE = 1024
# Larger components would overflow the distances; they count as this large.
LARGEST = 2**26
# Vectors under one tree. Building it takes as many comparisons per vector.
TREE_VECTORS = 512

_TREE = "places:binary,points:binary,weights:binary,ends:binary,parents:binary,radii:binary"
_TREES = f"vec_id array<long>, label array<long>, trees array<struct<{_TREE}>>"
_TREES_ARROW = pa.schema(
    {
        "vec_id": pa.list_(pa.int64()),
        "label": pa.list_(pa.int64()),
        "trees": pa.list_(pa.struct([(name.split(":")[0], pa.binary()) for name in _TREE.split(",")])),
    }
)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    largest = max(np.abs(points).max(initial=0), np.abs(others).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class CoverTree:
    """Distinct points in depth-first order, so that a subtree is ``points[node:ends[node]]``."""

    points: np.ndarray
    weights: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """The tree over the rows of ``vectors``, and the place of each row in it.

        Points enter farthest first. The distance at which a point enters,
        rounded up to a power of two, is its level, and its parent is the
        nearest point of a higher level.
        """
        distinct, place, weights = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
        apart = np.sqrt(squared_distances(distinct, distinct).astype(np.float64))
        count = len(distinct)
        levels, nearest = np.full(count, np.inf), apart[0].copy()
        for _ in range(count - 1):
            farthest = int(nearest.argmax())
            levels[farthest] = np.ceil(np.log2(nearest[farthest]))
            nearest = np.minimum(nearest, apart[farthest])
        parents = np.where(levels > levels[:, None], apart, np.inf).argmin(axis=1)
        parents[0] = -1

        radii, sizes = np.zeros(count), np.ones(count, dtype=np.int64)
        node, above = np.arange(1, count), parents[1:]
        while len(node):
            np.maximum.at(radii, above, apart[above, node])
            np.add.at(sizes, above, 1)
            node, above = node[parents[above] >= 0], parents[above][parents[above] >= 0]
        children = [[] for _ in range(count)]
        for child in range(1, count):
            children[parents[child]].append(child)
        order, waiting = [], [0]
        while waiting:
            order.append(waiting.pop())
            waiting += children[order[-1]]
        order = np.array(order)
        moved = np.empty(count, dtype=np.int64)
        moved[order] = np.arange(count)
        parents = np.where(parents[order] >= 0, moved[parents[order]], -1)
        return cls(distinct[order], weights[order], np.arange(count) + sizes[order], parents, radii[order]), moved[place.ravel()]

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Nodes with the index of their nearest entry, and whether it holds for their whole subtree.

        Equal distances go to the lower index. Together the results cover each
        point once.
        """
        level = np.array([0])
        while len(level):
            squares = squared_distances(self.points[level], entries)
            nearest = squares.argmin(axis=1)
            whole = self.ends[level] == level + 1
            if len(entries) > 1:
                first, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64)).T
                whole |= second - first > 2 * self.radii[level] * (1 + 1e-9) + 1e-6
            else:
                whole[:] = True
            yield level, nearest, whole
            level = self.children(level[~whole])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(self.points) + 1, dtype=bool)
        wanted[nodes] = True
        return np.flatnonzero(wanted[self.parents])

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, how many vectors are nearest to it and their sum."""
        weighted = np.column_stack([self.weights, self.points * self.weights[:, None]])
        before = np.vstack([np.zeros_like(weighted[:1]), np.cumsum(weighted, axis=0)])
        total = np.zeros((len(entries), weighted.shape[1]), dtype=np.int64)
        for nodes, nearest, whole in self.assign(entries):
            np.add.at(total, nearest, before[np.where(whole, self.ends[nodes], nodes + 1)] - before[nodes])
        return total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every point's nearest entry and its squared distance to it."""
        found = np.empty(len(self.points), dtype=np.int64)
        for nodes, nearest, whole in self.assign(entries):
            lengths = np.where(whole, self.ends[nodes] - nodes, 1)
            inside = np.repeat(nodes - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            found[inside] = np.repeat(nearest, lengths)
        return found, ((self.points - entries[found]) ** 2).sum(axis=1)


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def grow_trees(vectors: DataFrame, width: int, parts: int = PARTS) -> DataFrame:
    """Cover trees over a few hundred vectors each, one for every part position."""
    padding = -width % parts

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for start in range(0, len(whole_batch), TREE_VECTORS):
                batch = whole_batch.slice(start, TREE_VECTORS)
                held = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
                held = np.pad(on_grid(held), ((0, 0), (0, padding)))
                trees = []
                for part in np.split(held, parts, axis=1):
                    tree, places = CoverTree.build(part)
                    numbers = {"places": places, "points": tree.points, "weights": tree.weights, "ends": tree.ends, "parents": tree.parents}
                    trees.append({name: values.astype(np.int32).tobytes() for name, values in numbers.items()} | {"radii": tree.radii.tobytes()})
                rows = [{"vec_id": batch["vec_id"].to_pylist(), "label": batch["label"].to_pylist(), "trees": trees}]
                yield pa.RecordBatch.from_pylist(rows, schema=_TREES_ARROW)

    return vectors.select("vec_id", "label", "vector").mapInArrow(grow, _TREES)


def _read_trees(stored: list[dict[str, bytes]]) -> Iterator[tuple[CoverTree, np.ndarray]]:
    for tree in stored:
        weights, ends, parents, places = (np.frombuffer(tree[name], np.int32).astype(np.int64) for name in ("weights", "ends", "parents", "places"))
        points = np.frombuffer(tree["points"], np.int32).astype(np.int64).reshape(len(weights), -1)
        yield CoverTree(points, weights, ends, parents, np.frombuffer(tree["radii"])), places


def train_codebooks(trees: DataFrame, codebooks: list[np.ndarray], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Move every entry to the mean of its vectors, rounded down, ``rounds`` times; unused entries stay.

    Tasks send one sum per used entry, which Spark adds up by entry.
    """
    names = ["used", *[f"s{place}" for place in range(codebooks[0].shape[1])]]
    schema = "part int, entry int, " + ", ".join(f"{name} long" for name in names)
    for _ in range(rounds):
        total = trees.select("trees").mapInArrow(partial(_entry_sums, codebooks, names), schema)
        total = total.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names]).collect()
        codebooks = [codebook.copy() for codebook in codebooks]
        for part, entry, used, *sums in total:
            codebooks[part][entry] = np.array(sums) // used
    return codebooks


def _entry_sums(codebooks: list[np.ndarray], names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros((len(codebook), len(names)), dtype=np.int64) for codebook in codebooks]
    for batch in batches:
        for stored in batch["trees"]:
            for total, codebook, (tree, _) in zip(totals, codebooks, _read_trees(stored.as_py())):
                total += tree.sums(codebook)
    for part, total in enumerate(totals):
        entry = np.flatnonzero(total[:, 0])
        columns = [np.full(len(entry), part), entry]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(column, pa.int32()) for column in columns], *[pa.array(column) for column in total[entry].T]], ["part", "entry", *names]
        )


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Every vector's nearest entries, as two hex digits for each part, and the squared distance to them."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, error = [], 0
                for codebook, (tree, places) in zip(codebooks, _read_trees(row["trees"])):
                    entry, apart = tree.codes(codebook)
                    codes.append(entry[places].astype(np.uint8))
                    error = error + apart[places]
                digits = np.column_stack(codes).tobytes().hex()
                step = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["vec_id"], pa.int64()),
                        pa.array(row["label"], pa.int64()),
                        pa.array([digits[at : at + step] for at in range(0, len(digits), step)]),
                        pa.array(error),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return trees.mapInArrow(coded, "vec_id long, label long, code string, error long")


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors, and the codebooks that read them.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``. The result holds
    ``vec_id``, ``label``, ``code`` and ``error``, the squared distance between
    a vector on the grid and what its code stands for. A codebook starts as
    that part of the vectors with the smallest ids and has at most 256 entries.

    Vectors that are null or hold a null or non-finite component take no part,
    and neither do vectors of another length than most. A length that doesn't
    divide into parts is filled up with zeros. Repeated rows count and are
    returned as often as they occur. Without vectors there are no codebooks.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    valid = valid.where(finite(F.col("vector")) & (F.size("vector") > 0))
    most = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if most is None:
        return spark.createDataFrame([], "vec_id long, label long, code string, error long"), []
    valid = valid.where(F.size("vector") == most["width"])
    first = valid.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(min(entries, 256)).collect()
    start = np.pad(on_grid(np.array([row["vector"] for row in first])), ((0, 0), (0, -most["width"] % parts)))
    trees = materialize(spark, grow_trees(valid, most["width"], parts), "cover-trees")
    codebooks = train_codebooks(trees, np.split(start, parts, axis=1), rounds)
    return encode(trees, codebooks), codebooks
