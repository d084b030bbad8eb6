"""Ratings of series by season, next to the season before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.filters import best_ratings
from reelrank.operators.ranking import TYPED_RATINGS_SQL


def season_ratings(episodes: DataFrame, titles: DataFrame, typed_ratings: DataFrame) -> DataFrame:
    """One row per series and season: its episodes, their mean rating and the best one.

    A season number that isn't one to nine digits counts as no season, which
    is a group of its own. ``previous_mean_rating`` is that of the nearest
    lower season, from the first on, that has a rating. Series without a row in
    ``titles`` give none. Episodes are added up before series' titles are
    joined, so a long series meets its title once a season.
    """
    number = F.trim("seasonNumber")
    season = F.when(number.rlike(r"^[0-9]{1,9}\z"), number.try_cast("int")).alias("season")
    rated = best_ratings(typed_ratings.where(F.col("averageRating").isNotNull())).select("tconst", "averageRating")
    known = episodes.dropDuplicates(["tconst"]).select("tconst", "parentTconst", season).join(rated, "tconst", "left")
    best = F.min(F.when(F.col("averageRating").isNotNull(), F.struct(-F.col("averageRating"), "tconst")))
    seasons = known.groupBy("parentTconst", "season").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("averageRating").alias("rated_episodes"),
        F.avg("averageRating").alias("mean_rating"),
        best["tconst"].alias("best_episode"),
    )
    series = titles.groupBy("tconst").agg(F.max("primaryTitle").alias("series_title")).withColumnRenamed("tconst", "parentTconst")
    before = Window.partitionBy("parentTconst").orderBy(F.asc_nulls_last("season")).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("season") >= 1, F.col("mean_rating")), ignorenulls=True).over(before)
    return seasons.join(series, "parentTconst").select(
        "parentTconst", "season", "series_title", "episodes", "rated_episodes", "mean_rating", "best_episode",
        F.when(F.col("season").isNotNull(), previous).alias("previous_mean_rating"),
    )


# Reference SQL (DuckDB) for the seasons.
SEASON_RATINGS_SQL = f"""
WITH ratings AS (
  SELECT tconst, averageRating FROM ({TYPED_RATINGS_SQL}) r WHERE averageRating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC) = 1),
series AS (SELECT tconst AS parentTconst, any_value(primaryTitle) AS series_title FROM title_basic GROUP BY tconst),
episodes AS (
  SELECT DISTINCT e.tconst, parentTconst, CASE WHEN regexp_full_match(trim(seasonNumber), '[0-9]{{1,9}}') THEN CAST(trim(seasonNumber) AS INT) END AS season
  FROM title_episode e),
seasons AS (
  SELECT parentTconst, season, series_title, count(*) AS episodes, count(averageRating) AS rated_episodes, avg(averageRating) AS mean_rating,
         first(tconst ORDER BY averageRating DESC, tconst) FILTER (WHERE averageRating IS NOT NULL) AS best_episode
  FROM episodes JOIN series USING (parentTconst) LEFT JOIN ratings USING (tconst) GROUP BY ALL)
SELECT s.*, (SELECT arg_max(p.mean_rating, p.season) FROM seasons p
             WHERE p.parentTconst = s.parentTconst AND p.season >= 1 AND p.season < s.season AND p.mean_rating IS NOT NULL) AS previous_mean_rating
FROM seasons s
"""
