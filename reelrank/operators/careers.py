"""Summaries of people's careers from their credits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.functions.text import digits_int
from reelrank.operators.filters import best_ratings, filter_credit_category
from reelrank.operators.ranking import TYPED_RATINGS_SQL


def people_careers(
    titles: DataFrame,
    typed_ratings: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
) -> DataFrame:
    """Per credited person: titles, first and last year, categories and mean rating.

    Every title counts once in the years and the mean, however many credits
    the person has on it. Credits are reduced to one row per person and title
    before they are summed up, and people's names are joined last, so a person
    credited everywhere meets the names as one row.
    """
    rated = typed_ratings.where(F.col("averageRating").isNotNull())
    facts = titles.groupBy("tconst").agg(F.max(digits_int("startYear")).alias("year")).join(
        best_ratings(rated).select("tconst", "averageRating"), "tconst", "left"
    )
    held = filter_credit_category(credits, categories).groupBy("tconst", "nconst").agg(F.collect_set("category").alias("held"))
    summary = held.join(facts, "tconst").groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        # Few categories exist, so few different sets of them are gathered.
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("held")))).alias("categories"),
        F.avg("averageRating").alias("mean_rating"),
    )
    return summary.join(names.select("nconst", "primaryName"), "nconst").select(
        "nconst", "primaryName", "titles", "first_year", "last_year", "categories", "mean_rating"
    )


# Reference SQL (DuckDB) for the careers.
PEOPLE_CAREERS_SQL = f"""
WITH ratings AS (
  SELECT tconst, averageRating FROM ({TYPED_RATINGS_SQL}) r WHERE averageRating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC) = 1),
facts AS (
  SELECT DISTINCT b.tconst, CASE WHEN regexp_full_match(trim(startYear), '[0-9]+') THEN TRY_CAST(trim(startYear) AS INT) END AS year, averageRating
  FROM title_basic b LEFT JOIN ratings USING (tconst)),
held AS (
  SELECT DISTINCT p.nconst, n.primaryName, p.category, f.*
  FROM title_principal p JOIN facts f USING (tconst) JOIN name_basic n ON n.nconst = p.nconst
  WHERE p.category IN ('actor', 'actress', 'director', 'producer')),
worked AS (SELECT DISTINCT nconst, tconst, year, averageRating FROM held)
SELECT w.nconst, any_value(h.primaryName), w.titles, w.first_year, w.last_year, list_sort(list(DISTINCT h.category)), w.mean_rating
FROM (SELECT nconst, count(*) AS titles, min(year) AS first_year, max(year) AS last_year, avg(averageRating) AS mean_rating
      FROM worked GROUP BY nconst) w JOIN held h ON h.nconst = w.nconst
GROUP BY w.nconst, w.titles, w.first_year, w.last_year, w.mean_rating
"""
