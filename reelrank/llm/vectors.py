"""Approximate nearest vectors by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves. A query walks the tree best bin first: a priority queue holds the
branches it has passed, and the nearest one is opened next. How many leaves a
query opens is calibrated: for sample queries the true neighbours are found
among all vectors, and visits widen until the wanted share of them is met.

Vectors lie leaf after leaf on a line, which is cut into even shares. A share
holds many small leaves or a part of a large one, and a query goes once to
every share that holds leaves it opens.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

# Vectors on which the tree is fitted; more vectors only fill its leaves.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 200
BRANCHES = 12
LEAF_SAMPLE = 120
RECALL = 0.97
# The most vectors, and queries, that one task compares.
VECTORS_PER_TASK = 20_000
QUERIES_PER_TASK = 50_000
# Small tables are cut into this many shares as well.
LEAST_SHARES = 32
# Queries and pairs that a task measures at once.
QUERIES_AT_ONCE = 100
PAIRS_AT_ONCE = 50_000


@dataclass
class KMeansTree:
    """Nodes with their centre, their children and, for leaves, a leaf number."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @classmethod
    def fit(cls, vectors: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 1) -> KMeansTree:
        """Split the unit vectors into ``branches`` clusters until a cluster has at most ``leaf_sample``."""
        draw = np.random.default_rng(seed)
        centres, children, leaf, leaves = [vectors.mean(axis=0)], [[]], [-1], 0
        waiting = [(0, vectors)]
        while waiting:
            node, inside = waiting.pop()
            distinct = np.unique(inside, axis=0)
            if len(inside) <= leaf_sample or len(distinct) < branches:
                leaf[node], leaves = leaves, leaves + 1
                continue
            heads = distinct[draw.choice(len(distinct), branches, replace=False)]
            for _ in range(12):
                nearest = _nearest(inside, heads)
                sums = np.zeros_like(heads)
                np.add.at(sums, nearest, inside)
                sizes = np.bincount(nearest, minlength=len(heads))[:, None]
                heads = np.where(sizes > 0, sums / np.maximum(sizes, 1), heads)
            nearest = _nearest(inside, heads)
            parts = [part for part in range(len(heads)) if (nearest == part).any()]
            if len(parts) < 2:
                leaf[node], leaves = leaves, leaves + 1
                continue
            for part in parts:
                children[node].append(len(centres))
                waiting.append((len(centres), inside[nearest == part]))
                centres.append(heads[part])
                children.append([])
                leaf.append(-1)
        return cls(np.array(centres), children, leaf)

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each unit vector is filed."""
        found = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
                continue
            nearest = _nearest(vectors[rows], self.centres[self.children[node]])
            waiting += [(child, rows[nearest == place]) for place, child in enumerate(self.children[node]) if (nearest == place).any()]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which the query opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
                continue
            kids = self.children[node]
            for distance, child in zip(((self.centres[kids] - query) ** 2).sum(axis=1).tolist(), kids):
                heapq.heappush(queue, (distance, child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def nearest_rows(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, likeness: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and of their ``wanted`` nearest vectors, with exact cosines; ties go to the smaller id.

    ``likeness`` has a row per query and holds cosines up to rounding, or
    minus infinity for vectors that are no candidates. All vectors near the
    last place are measured again, so that equal vectors get equal scores.
    """
    likeness = np.where(ids == query_ids[:, None], -np.inf, likeness)
    last = np.partition(likeness, -wanted, axis=1)[:, [-wanted]] if len(ids) > wanted else -np.inf
    asking, near = np.nonzero((likeness >= last - 1e-9) & (likeness > -np.inf))
    exact = np.empty(len(near))
    for start in range(0, len(near), PAIRS_AT_ONCE):
        pairs = slice(start, start + PAIRS_AT_ONCE)
        a, b = queries[asking[pairs]], vectors[near[pairs]]
        exact[pairs] = (a * b).sum(axis=1) / (np.sqrt((b * b).sum(axis=1)) * np.sqrt((a * a).sum(axis=1)))
    order = np.lexsort((ids[near], -exact, asking))
    asking, near, exact = asking[order], near[order], exact[order]
    first = np.arange(len(asking)) - np.searchsorted(asking, asking) < wanted
    return asking[first], near[first], exact[first]


@dataclass
class Shares:
    """Leaves laid out on a line that is cut every ``length`` vectors."""

    start: np.ndarray
    rows: np.ndarray
    length: int

    @classmethod
    def of(cls, rows: np.ndarray, vectors_per_task: int) -> Shares:
        return cls(np.cumsum(rows) - rows, rows, max(1, min(vectors_per_task, math.ceil(rows.sum() / LEAST_SHARES))))

    def holding(self, leaves: Iterator[int]) -> dict[int, list[int]]:
        """The shares that hold some of ``leaves``, each with those leaves."""
        found = defaultdict(list)
        for leaf in leaves:
            if self.rows[leaf]:
                for share in range(self.start[leaf] // self.length, (self.start[leaf] + self.rows[leaf] - 1) // self.length + 1):
                    found[share].append(leaf)
        return found

    def share(self, leaf: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The share of vectors by their leaf and a number from 0 to 1 that spreads them over it."""
        return (self.start[leaf] + (draw * self.rows[leaf]).astype(np.int64)) // self.length


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, wanted: int = 5, recall: float = RECALL, vectors_per_task: int = VECTORS_PER_TASK
) -> DataFrame:
    """The ``wanted`` nearest vectors found for each query, by cosine in double precision.

    Both tables need ``vec_id`` and ``embedding``. A query's own ``vec_id`` is
    no candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``. Vectors that are
    null, empty, zero or hold a null or non-finite component take no part,
    and neither do vectors of another length than most. A repeated query is
    answered once, by the smallest of its vectors; a repeated candidate can
    take several ranks. Empty tables give an empty result.
    """
    schema = "query_id long, vec_id long, score double"
    doubles = F.col("embedding").cast("array<double>").alias("vector")
    valid = vectors.select(F.col("vec_id").cast("long"), doubles).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes["width"])
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    sampled = np.stack(sample["vector"].to_numpy())
    tree = KMeansTree.fit(unit(sampled))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                draw = np.random.default_rng(len(frame)).random(len(frame))
                yield frame.assign(leaf=tree.file(unit(np.stack(frame["vector"].to_numpy()))), draw=draw)

    filed = materialize(spark, valid.mapInPandas(file, "vec_id long, vector array<double>, leaf long, draw double"), "filed-vectors")

    tests = sample.head(SAMPLE_QUERIES)
    test_ids, test_vectors = tests["vec_id"].to_numpy(), sampled[: len(tests)]

    def search_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            ids, rows = frame["vec_id"].to_numpy(), np.stack(frame["vector"].to_numpy())
            asking, near, score = nearest_rows(ids, rows, test_ids, test_vectors, unit(test_vectors) @ unit(rows).T, wanted)
            yield pd.DataFrame({"query_id": test_ids[asking], "vec_id": ids[near], "score": score, "leaf": frame["leaf"].to_numpy()[near]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = filed.mapInPandas(search_all, schema + ", leaf long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).toPandas()
    turns = {query_id: {leaf: turn for turn, leaf in enumerate(tree.visits(vector))} for query_id, vector in zip(test_ids, unit(test_vectors))}
    needed = sorted(turns[query_id][leaf] + 1 for query_id, leaf in zip(truth["query_id"], truth["leaf"]))
    visits = needed[math.ceil(recall * len(needed)) - 1] if needed else tree.leaves

    leaf_rows = np.zeros(tree.leaves, dtype=np.int64)
    for row in filed.groupBy("leaf").count().collect():
        leaf_rows[row["leaf"]] = row["count"]
    shares = Shares.of(leaf_rows, vectors_per_task)
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), doubles).where(
        usable(F.col("vector")) & F.col("query_id").isNotNull() & (F.size("vector") == sizes["width"])
    )
    asked = asked.groupBy("query_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(asked.count() / QUERIES_PER_TASK))

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), QUERIES_AT_ONCE):
                some = frame.iloc[start : start + QUERIES_AT_ONCE]
                opened = [shares.holding(islice(tree.visits(query), visits)) for query in unit(np.stack(some["vector"].to_numpy()))]
                visited = some.assign(share=[list(found) for found in opened], leaves=[list(found.values()) for found in opened])
                yield visited.explode(["share", "leaves"]).dropna(subset="share")

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(share=shares.share(frame["leaf"].to_numpy(np.int64), frame["draw"].to_numpy())).drop(columns="draw")

    opened = asked.mapInPandas(walk, "query_id long, vector array<double>, share long, leaves array<long>")
    opened = opened.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    held = filed.mapInPandas(deal, "vec_id long, vector array<double>, leaf long, share long")
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(asking: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], np.float64)})]
        if not len(asking) or not len(inside):
            return found[0]
        inside = inside.sort_values("leaf")
        ids, rows, leaf = inside["vec_id"].to_numpy(), np.stack(inside["vector"].to_numpy()), inside["leaf"].to_numpy()
        directions = unit(rows)
        for start in range(0, len(asking), QUERIES_AT_ONCE):
            some = asking.iloc[start : start + QUERIES_AT_ONCE]
            query_ids, query_rows = some["query_id"].to_numpy(), np.stack(some["vector"].to_numpy())
            towards, likeness = unit(query_rows), np.full((len(some), len(ids)), -np.inf)
            visitors = defaultdict(list)
            for place, leaves in enumerate(some["leaves"]):
                for opened_leaf in leaves:
                    visitors[opened_leaf].append(place)
            for opened_leaf, places in visitors.items():
                a, b = np.searchsorted(leaf, [opened_leaf, opened_leaf + 1])
                likeness[places, a:b] = towards[places] @ directions[a:b].T
            of, near, score = nearest_rows(ids, rows, query_ids, query_rows, likeness, wanted)
            found.append(pd.DataFrame({"query_id": query_ids[of], "vec_id": ids[near], "score": score}))
        return pd.concat(found)

    compared = opened.groupBy("share", "block").cogroup(held.groupBy("share", "block")).applyInPandas(compare, schema)
    return compared.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
