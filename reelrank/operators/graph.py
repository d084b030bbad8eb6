"""Collaboration graph of people linked through shared titles.

People are linked when qualifying credits put them on the same title. The
jobs work on the bipartite credit graph (person to title edges) and never
list the pairs of people within a title, whose number grows with the square
of a title's cast. Each round is a few joins and aggregations over the edge
list; its result is written as a table in the shared checkpoint folder,
which keeps plans short and lets a lost executor's work be recovered from the
last round instead of from the start.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.operators.filters import filter_credit_category
from reelrank.session import materialize


def credit_edges(credits: DataFrame, categories: Sequence[str] = CREDIT_CATEGORIES) -> DataFrame:
    """Distinct (``tconst``, ``nconst``) edges of qualifying credits with a person."""
    return (
        filter_credit_category(credits, categories)
        .where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
        .select("tconst", "nconst")
        .distinct()
    )


def degrees_of_separation(
    spark: SparkSession,
    credits: DataFrame,
    source: str,
    categories: Sequence[str] = CREDIT_CATEGORIES,
) -> DataFrame:
    """Fewest shared-title steps from ``source`` to every reachable person.

    A breadth-first search: each level takes the titles of the frontier's
    credits (a semi-join), then the people credited on them (a second
    semi-join) that no earlier level has reached (an anti-join). A title is
    expanded at most twice, when it is first reached and when its people form
    the frontier, so the total work stays proportional to the number of edges.
    One table is written per level. Returns ``nconst`` and ``distance`` (1
    for people sharing a title with the source); the source and unreachable
    people give no row.
    """
    edges = materialize(spark, credit_edges(credits, categories), "credit-edges")
    start = edges.where(F.col("nconst") == F.lit(source)).select("nconst").distinct()
    levels = [materialize(spark, start.withColumn("distance", F.lit(0)), "separation-level")]
    step = 0
    while not levels[-1].isEmpty():
        step += 1
        titles = edges.join(levels[-1], "nconst", "left_semi").select("tconst")
        reached = reduce(DataFrame.unionByName, levels).select("nconst")
        people = (
            edges.join(titles, "tconst", "left_semi")
            .select("nconst")
            .distinct()
            .join(reached, "nconst", "left_anti")
        )
        levels.append(materialize(spark, people.withColumn("distance", F.lit(step)), "separation-level"))
    found = reduce(DataFrame.unionByName, levels).where(F.col("distance") > 0)
    return found.select("nconst", F.col("distance").cast("int"))


def collaboration_components(
    spark: SparkSession,
    credits: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
) -> DataFrame:
    """Connected circles of collaborators.

    Each round gives every title the smallest label among its people and
    every person the smallest label among their titles (starting from their
    own id), then lets each person adopt the label of their label (pointer
    jumping), which shortens long chains. Each round's labels are written with
    a flag telling whether the label moved; rounds repeat until none moved.
    The label is then the smallest ``nconst`` in the circle. Joins on people
    and labels read written tables on both sides: one label can cover almost
    everyone, and Spark splits such a key only where nothing but a shuffle
    stands between the table and the join. Returns
    ``nconst``, ``component`` and ``component_size``.
    """
    edges = materialize(spark, credit_edges(credits, categories), "credit-edges")
    people = edges.select("nconst").distinct().withColumn("component", F.col("nconst"))
    labels = materialize(spark, people, "component-labels")
    while True:
        title_labels = edges.join(labels, "nconst").groupBy("tconst").agg(F.min("component").alias("component"))
        # Each person's new label is the smallest among their titles; their
        # previous label rides along in the same aggregation to tell whether
        # it moved.
        offers = edges.join(title_labels, "tconst").select("nconst", "component", F.lit(None).cast("string").alias("old"))
        previous = labels.select("nconst", F.lit(None).cast("string").alias("component"), F.col("component").alias("old"))
        spread = offers.unionByName(previous).groupBy("nconst").agg(
            F.min("component").alias("component"), F.max("old").alias("old")
        )
        spread = materialize(spark, spread, "component-offers")
        hop = spread.select(F.col("nconst").alias("via"), F.col("component").alias("jump"))
        jumped = spread.join(hop, F.col("component") == F.col("via"), "left").select(
            "nconst",
            F.least("component", F.coalesce("jump", "component")).alias("component"),
            "old",
        )
        written = materialize(
            spark, jumped.select("nconst", "component", (F.col("component") != F.col("old")).alias("moved")), "component-labels"
        )
        labels = written.select("nconst", "component")
        if written.where(F.col("moved")).isEmpty():
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    sizes = materialize(spark, sizes, "component-sizes")
    return labels.join(sizes, "component").select("nconst", "component", "component_size")
