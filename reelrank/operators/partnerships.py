"""People who are credited together most often.

The number of pairs grows with the square of a cast, so only people who can
still belong to a leading pair are paired. A pair shares at most as many titles
as either person has. The pairs among the most credited people therefore set a
bar: whoever has fewer titles than the last of these leading pairs shares
can't be in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.operators.filters import filter_credit_category, filter_minimum_votes, filter_title_type
from reelrank.operators.ranking import TYPED_RATINGS_SQL
from reelrank.session import materialize

# People whose pairs set the bar.
MOST_CREDITED = 1000


def count_pairs(edges: DataFrame, people: DataFrame) -> DataFrame:
    """``nconst_a``, ``nconst_b`` and the ``titles`` they share, for pairs among ``people``."""
    cast = edges.join(people.select("nconst"), "nconst")
    pairs = cast.select("tconst", F.col("nconst").alias("nconst_a")).join(cast.select("tconst", F.col("nconst").alias("nconst_b")), "tconst")
    return pairs.where("nconst_a < nconst_b").groupBy("nconst_a", "nconst_b").agg(F.count(F.lit(1)).alias("titles"))


def _most_titles_first(pairs: DataFrame, wanted: int) -> DataFrame:
    return pairs.orderBy(F.desc("titles"), "nconst_a", "nconst_b").limit(wanted)


def frequent_collaborators(
    spark: SparkSession,
    titles: DataFrame,
    typed_ratings: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    pairs: int = 100,
    minimum_votes: int = 500,
    title_type: str = "movie",
    categories: Sequence[str] = CREDIT_CATEGORIES,
    most_credited: int = MOST_CREDITED,
) -> DataFrame:
    """The ``pairs`` pairs of people who share most eligible titles; ties go to smaller ids.

    Repeated rows and several credits on one title change nothing. People
    without a row in ``names`` take no part.
    """
    eligible = filter_minimum_votes(typed_ratings, minimum_votes).select("tconst")
    movies = filter_title_type(titles, title_type).select("tconst").join(eligible, "tconst", "left_semi").distinct()
    edges = filter_credit_category(credits, categories).select("tconst", "nconst").join(movies, "tconst", "left_semi").distinct()
    edges = materialize(spark, edges, "eligible-credits")
    counted = edges.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles")).join(names.select("nconst"), "nconst", "left_semi")
    people = materialize(spark, counted, "credited-people")

    first = people.orderBy(F.desc("titles"), "nconst").limit(most_credited)
    leading = _most_titles_first(count_pairs(edges, first), pairs).agg(F.count(F.lit(1)).alias("found"), F.min("titles").alias("least")).first()
    bar = leading["least"] if leading["found"] == pairs else 1
    found = _most_titles_first(count_pairs(edges, people.where(F.col("titles") >= bar)), pairs)
    found = materialize(spark, found, "leading-pairs")
    for side in "ab":
        found = found.join(names.select(F.col("nconst").alias(f"nconst_{side}"), F.col("primaryName").alias(f"name_{side}")), f"nconst_{side}")
    return found.select("nconst_a", "nconst_b", "name_a", "name_b", "titles")


# Reference SQL (DuckDB): all pairs of all people.
FREQUENT_COLLABORATORS_SQL = f"""
WITH movies AS (
  SELECT DISTINCT b.tconst FROM title_basic b JOIN ({TYPED_RATINGS_SQL}) r USING (tconst) WHERE b.titleType = 'movie' AND r.numVotes >= 500),
cast_of AS (
  SELECT DISTINCT p.tconst, p.nconst, n.primaryName
  FROM title_principal p JOIN movies USING (tconst) JOIN name_basic n ON n.nconst = p.nconst
  WHERE p.category IN ('actor', 'actress', 'director', 'producer'))
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, a.primaryName AS name_a, b.primaryName AS name_b, count(*) AS titles
FROM cast_of a JOIN cast_of b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY ALL ORDER BY titles DESC, nconst_a, nconst_b LIMIT 100
"""
