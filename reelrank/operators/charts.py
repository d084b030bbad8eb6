"""The ranking as it stood at the end of every month.

A title's rating in a month is its newest revision captured by then, so it
carries over months without revisions. Only a title's revisions at the ends of
months are kept, and each of them stands for all months until the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import utc_day
from reelrank.operators.filters import filter_minimum_votes, filter_title_type
from reelrank.operators.revisions import TYPED_FEED_SQL, newest_revision, valid_revisions
from reelrank.session import materialize
from reelrank.sources.sinks import write_table


def month_end_ratings(history: DataFrame) -> DataFrame:
    """Each title's newest valid revision of every month in which it has one."""
    month = F.trunc(utc_day("captured_at"), "month").alias("month")
    best = valid_revisions(history).groupBy("tconst", month).agg(newest_revision().alias("best"))
    return best.select("tconst", "month", F.col("best.averageRating").alias("averageRating"), F.col("best.numVotes").alias("numVotes"))


def carried_over(month_ends: DataFrame) -> DataFrame:
    """One row per title and month from its first revision to the last month of all."""
    last = month_ends.select(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("tconst").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last)
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return month_ends.withColumn("until", until).select("tconst", months.alias("month"), "averageRating", "numVotes")


def monthly_charts(
    titles: DataFrame, month_ends: DataFrame, top_n: int = 10, minimum_votes: int = 500, title_type: str = "movie"
) -> DataFrame:
    """The ``top_n`` titles of every month by vote-weighted rating, with their place the month before.

    The mean of votes is that of the month over all types of titles.
    ``month_ends`` is read several times and should be a written table. Each
    partition sends on at most ``top_n`` rows a month.
    """
    eligible = filter_minimum_votes(carried_over(month_ends), minimum_votes)
    means = eligible.groupBy("month").agg(F.avg(F.col("numVotes").cast("double")).alias("mean"))
    movies = filter_title_type(titles, title_type).select("tconst", "primaryTitle")
    score = F.try_divide(F.col("numVotes").cast("double"), F.col("mean")) * F.col("averageRating")
    scored = eligible.join(movies, "tconst", "left_semi").join(means, "month").select("month", "tconst", score.alias("finalRating"))
    best = Window.partitionBy("month").orderBy(F.desc_nulls_last("finalRating"), "tconst")
    places = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)

    earlier = Window.partitionBy("tconst").orderBy("month")
    month_before = F.lag("month").over(earlier) == F.add_months("month", -1)
    charts = places.withColumn("previous_rank", F.when(month_before, F.lag("rank").over(earlier)))
    # The chart is small and meets the titles last; copies of a title row count once.
    named = charts.join(movies, "tconst").groupBy("month", "rank", "tconst", "finalRating", "previous_rank")
    return named.agg(F.max("primaryTitle").alias("primaryTitle")).select(
        "month", "rank", "tconst", "primaryTitle", "finalRating", "previous_rank"
    )


def write_monthly_charts(
    spark: SparkSession, titles: DataFrame, history: DataFrame, path: str, top_n: int = 10, minimum_votes: int = 500, title_type: str = "movie"
) -> DataFrame:
    """Save the charts to ``path``, one folder per month, and return them as saved."""
    month_ends = materialize(spark, month_end_ratings(history), "month-end-ratings")
    charts = monthly_charts(titles, month_ends, top_n, minimum_votes, title_type)
    write_table(charts, path, partition_by=["month"])
    columns = {"rank": "int", "tconst": "string", "primaryTitle": "string", "finalRating": "double", "previous_rank": "int", "month": "date"}
    saved = spark.read.schema(", ".join(f"{name} {kind}" for name, kind in columns.items())).parquet(path)
    return saved.select(*charts.columns)


# Reference SQL (DuckDB): every month's state is worked out from the whole feed.
MONTHLY_MOVIE_CHARTS_SQL = f"""
WITH valid AS (SELECT *, timezone('UTC', captured_at) AS captured FROM ({TYPED_FEED_SQL}) f WHERE votes IS NOT NULL AND rating IS NOT NULL),
months AS (
  SELECT CAST(unnest(range(date_trunc('month', min(captured)), date_trunc('month', max(captured)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM valid),
state AS (
  SELECT m.month, v.tconst, v.votes, v.rating FROM months m JOIN valid v ON v.captured < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, v.tconst ORDER BY v.captured_at DESC, v.loaded_at DESC, votes DESC, rating DESC) = 1),
eligible AS (SELECT * FROM state WHERE votes >= 500),
means AS (SELECT month, nullif(avg(CAST(votes AS DOUBLE)), 0) AS mean FROM eligible GROUP BY month),
movies AS (SELECT tconst, max(primaryTitle) AS primaryTitle FROM title_basic WHERE titleType = 'movie' GROUP BY tconst),
ranked AS (
  SELECT month, tconst, primaryTitle, CAST(votes AS DOUBLE) / mean * rating AS finalRating,
         row_number() OVER (PARTITION BY month ORDER BY CAST(votes AS DOUBLE) / mean * rating DESC NULLS LAST, tconst) AS rank
  FROM eligible JOIN means USING (month) JOIN movies USING (tconst))
SELECT r.month, CAST(r.rank AS INT) AS rank, r.tconst, r.primaryTitle, r.finalRating, CAST(b.rank AS INT) AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.tconst = r.tconst AND b.month = r.month - INTERVAL 1 MONTH AND b.rank <= 10
WHERE r.rank <= 10
"""
