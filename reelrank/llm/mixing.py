"""Mix sources to target shares of a word budget.

Each source gets a target number of words. Whole passes over a source cover
the target as far as they go; what remains is met as a subset-sum problem on
the source's counts of documents by exact length: every length first gives
its proportional share, and a bounded-knapsack dynamic programme fills the
rest. The documents of a length are chosen in the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import bucket_bits, number_rows, word_count
from reelrank.session import materialize

# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# A source is repeated at most this often.
MOST_REPEATS = 3
# The last words of a budget, which the dynamic programme fills exactly.
EXACT_WORDS = 20_000


def water_fill(sizes: Mapping[str, int], weights: Mapping[str, float], most_repeats: int = MOST_REPEATS) -> dict[str, float]:
    """Share all words by weight; a source stops at ``most_repeats`` times its size and the others take the excess."""
    targets = {source: 0.0 for source in sizes}
    rest = float(sum(sizes.values()))
    open_sources = {source for source, size in sizes.items() if size > 0}
    while open_sources:
        total_weight = sum(weights[source] for source in open_sources)
        full = {s for s in open_sources if rest * weights[s] / total_weight > most_repeats * sizes[s]}
        if not full:
            targets |= {source: rest * weights[source] / total_weight for source in open_sources}
            break
        targets |= {source: float(most_repeats * sizes[source]) for source in full}
        rest -= sum(targets[source] for source in full)
        open_sources -= full
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as possible from below.

    ``lengths`` are distinct and positive. Lengths give their proportional
    share first. The longest remaining documents then fill the gap down to
    ``exact`` words, and a bounded-knapsack dynamic programme fills those.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(count) * budget // total for count in counts], dtype=np.int64)
    rest = budget - int((taken * lengths).sum())
    for place in np.argsort(-lengths, kind="stable"):
        if rest <= exact:
            break
        more = min(int(counts[place] - taken[place]), (rest - 1) // int(lengths[place]))
        taken[place] += more
        rest -= more * int(lengths[place])
    rest = min(rest, exact) if rest > 0 else 0

    # fill[w]: copies of the current length in the first found sum of w words; -1: not reachable.
    reached = np.zeros(rest + 1, dtype=bool)
    reached[0] = True
    steps: list[tuple[int, np.ndarray]] = []
    for place in np.argsort(-lengths, kind="stable"):
        length, free = int(lengths[place]), int(counts[place] - taken[place])
        if reached[rest]:
            break
        if length > rest or free <= 0:
            continue
        used = np.full(rest + 1, -1, dtype=np.int32)
        used[reached] = 0
        for start in range(length, rest + 1, length):
            here, below = used[start : start + length], used[start - length : start][: len(used[start : start + length])]
            grow = (here < 0) & (below >= 0) & (below < free)
            here[grow] = below[grow] + 1
        steps.append((int(place), used.astype(np.int16) if free < 30_000 else used))
        reached = used >= 0
    words = int(np.flatnonzero(reached)[-1])
    for place, used in reversed(steps):
        copies = int(used[words])
        taken[place] += copies
        words -= copies * int(lengths[place])
    return taken


def source_key(source: Column) -> Column:
    """A join key for a source that may be null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def choice(docs: DataFrame, seed: int) -> Column:
    """The seeded hash that orders documents of one length."""
    return F.xxhash64(F.lit(seed), docs["doc_id"])


def plan_mix(
    spark: SparkSession, sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """What the mix takes of each source and length.

    ``sized`` is a written table of ``source_key``, ``size`` and ``choice``.
    Returns per ``source_key`` and ``size``: ``source_size``, ``target``,
    ``repeats`` (of every document) and ``last_choice`` (documents whose hash
    is at most this are taken once more; null: none). One row per source
    passes through the driver.
    """
    histogram = materialize(spark, sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-lengths")
    sizes = {
        row["source_key"]: int(row["words"])
        for row in histogram.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("words")).collect()
    }
    named = sorted(sizes, key=lambda key: (key == "", key))
    targets = water_fill(sizes, {source: weights[place % len(weights)] for place, source in enumerate(named)}, most_repeats)
    shares = spark.createDataFrame(
        [(source, sizes[source], targets[source]) for source in named], "source_key string, source_size long, target double"
    )

    def solve(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size").reset_index(drop=True)
        total, target = int(lengths["source_size"].iloc[0]), round(float(lengths["target"].iloc[0]))
        repeats = min(most_repeats, target // total) if total else 1
        extra = np.zeros(len(lengths), dtype=np.int64)
        some = (lengths["size"] > 0).to_numpy()
        if total and repeats < most_repeats and some.any():
            extra[some] = fit_budget(lengths["size"].to_numpy()[some], lengths["docs"].to_numpy()[some], target - repeats * total)
        return lengths.assign(repeats=repeats, extra=extra)

    schema = "source_key string, size long, docs long, source_size long, target double, repeats long, extra long"
    plan = materialize(spark, histogram.join(shares, "source_key").groupBy("source_key").applyInPandas(solve, schema), "mix-plan")
    partly = plan.where("extra > 0 and extra < docs").select("source_key", "size", "extra")
    ranked = number_rows(sized, ["source_key", "size"], "choice", bucket_bits(sized.count()), "place")
    last = ranked.join(partly, ["source_key", "size"]).where(F.col("place") == F.col("extra") - 1)
    last = last.select("source_key", "size", F.col("choice").alias("last_partly"))
    return plan.join(last, ["source_key", "size"], "left").select(
        "source_key",
        "size",
        "source_size",
        "target",
        (F.col("repeats") + F.when((F.col("extra") == F.col("docs")) & (F.col("extra") > 0), 1).otherwise(0)).alias("repeats"),
        F.col("last_partly").alias("last_choice"),
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Documents with the number of times the mix takes them.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; every other column
    stays. Adds ``size`` (words; null text: 0), ``source_size``, ``target``
    (words wanted from the source) and ``copies`` (0 to ``most_repeats``).
    Sources are weighted in code-point order, null last, by ``weights`` in
    turn. Rows that share a ``doc_id`` are taken or left together. Documents
    without words carry no weight and are taken with the source's whole
    passes. Reruns agree. Added names replace columns of the same name.
    """
    sized = materialize(
        spark,
        docs.select(source_key(docs["source"]).alias("source_key"), word_count(docs["text"]).alias("size"), choice(docs, seed).alias("choice")),
        "mix-sizes",
    )
    plan = materialize(spark, plan_mix(spark, sized, weights, most_repeats), "mix-choices")
    return attach_plan(
        docs.withColumns({"_source": source_key(docs["source"]), "_size": word_count(docs["text"]), "_choice": choice(docs, seed)}), plan
    )


def attach_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each document its source's figures and its number of copies."""
    names = {"source_key": "_source", "size": "_size"}
    planned = plan.select([F.col(c).alias(names.get(c, f"_{c}")) for c in plan.columns])
    joined = docs.join(planned, ["_source", "_size"])
    more = F.when(F.col("_choice") <= F.col("_last_choice"), 1).otherwise(0)
    return joined.withColumns(
        {
            "size": F.col("_size"),
            "source_size": F.col("_source_size"),
            "target": F.col("_target"),
            "copies": (F.col("_repeats") + more).cast("int"),
        }
    ).drop("_source", "_size", "_choice", "_source_size", "_target", "_repeats", "_last_choice")
