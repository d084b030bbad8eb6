"""The rating revision feed: validation, current ratings and merging.

The feed holds rating captures (``captured_at``, event time) in arrival order
(``loaded_at``). Rows can arrive days late, behind newer captures of the same
title, and can be redelivered as exact copies. A title's current rating is
its latest valid capture, whatever order the rows arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import decimal_number, whole_number
from reelrank.operators.ranking import TYPED_RATINGS_SQL, top_titles
from reelrank.session import materialize
from reelrank.sources.sinks import write_table

FEED_COLUMNS = ("tconst", "averageRating", "numVotes", "captured_at", "loaded_at")


def typed_revisions(history: DataFrame) -> DataFrame:
    """The feed with its numbers read; unreadable text becomes null and numbers stay."""
    types = dict(history.dtypes)
    rating = decimal_number("averageRating") if types["averageRating"] == "string" else F.col("averageRating")
    votes = whole_number("numVotes") if types["numVotes"] == "string" else F.col("numVotes")
    return history.select("tconst", rating.alias("averageRating"), votes.alias("numVotes"), "captured_at", "loaded_at")


def valid_revisions(history: DataFrame) -> DataFrame:
    """Typed revisions whose vote count and rating are both readable."""
    return typed_revisions(history).where(
        F.col("numVotes").isNotNull() & F.col("averageRating").isNotNull()
    )


def newest_revision() -> Column:
    """The revision that wins for a key: latest capture, then latest arrival,
    then most votes, then highest rating. ``max`` over this struct is a
    mergeable aggregate, so it is pre-aggregated on every partition."""
    return F.max(F.struct("captured_at", "loaded_at", "numVotes", "averageRating"))


def rejection_reason(history: DataFrame) -> Column:
    """``bad_votes``, ``bad_rating`` or ``bad_both`` for an invalid row, else null."""
    bad_votes = whole_number("numVotes").isNull()
    bad_rating = decimal_number("averageRating").isNull()
    return (
        F.when(bad_votes & bad_rating, F.lit("bad_both"))
        .when(bad_votes, F.lit("bad_votes"))
        .when(bad_rating, F.lit("bad_rating"))
    )


def validate_rating_history(history: DataFrame) -> DataFrame:
    """Every feed row, unchanged, with ``reason`` null for a valid revision."""
    return history.select(*FEED_COLUMNS, rejection_reason(history).alias("reason"))


def split_rating_history(
    spark: SparkSession, history: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows to ``clean_path`` and rejected rows, with their reason,
    to ``quarantine_path``; return both read back as one table."""
    checked = validate_rating_history(history)
    write_table(checked.where(F.col("reason").isNull()).select(*FEED_COLUMNS), clean_path)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


def latest_ratings(history: DataFrame) -> DataFrame:
    """One row per title with a valid revision: its newest valid capture."""
    best = valid_revisions(history).groupBy("tconst").agg(newest_revision().alias("best"))
    return best.select(
        "tconst",
        F.col("best.averageRating").alias("averageRating"),
        F.col("best.numVotes").alias("numVotes"),
        F.col("best.captured_at").alias("captured_at"),
    )


def rating_timeline(history: DataFrame) -> DataFrame:
    """The periods during which each title's rating held, without gaps or overlaps.

    Revisions captured at the same moment count as one, and neighbouring ones
    with equal rating and votes form one period. ``valid_to`` is null for a
    title's last period. A title's captures are ordered in one task, which
    spills them to disk if they are many.
    """
    at_once = F.max(F.struct("loaded_at", "numVotes", "averageRating")).alias("best")
    moments = valid_revisions(history).groupBy("tconst", "captured_at").agg(at_once).select(
        "tconst", F.col("captured_at").alias("valid_from"), F.col("best.averageRating").alias("averageRating"), F.col("best.numVotes").alias("numVotes")
    )
    in_order = Window.partitionBy("tconst").orderBy("valid_from")
    same = [F.lag(name).over(in_order) == F.col(name) for name in ("averageRating", "numVotes")]
    starts = moments.withColumn("goes_on", F.coalesce(same[0] & same[1], F.lit(False))).where("NOT goes_on")
    return starts.select("tconst", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "averageRating", "numVotes")


def merge_rating_history(typed_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Upsert the feed's current ratings into typed ratings.

    A title with a valid revision ends with exactly one row holding that
    revision; other titles keep their rows, repeats included; titles only in
    the feed are inserted. The result depends only on its inputs, so
    re-merging the same feed gives the same table.
    """
    return merge_latest(typed_ratings, latest_ratings(history))


def merge_latest(typed_ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace the ratings of the titles in ``latest``, which is read twice."""
    latest = latest.select("tconst", "averageRating", "numVotes")
    kept = typed_ratings.select("tconst", "averageRating", "numVotes").join(
        latest.select("tconst"), "tconst", "left_anti"
    )
    return kept.unionByName(latest)


def write_merged_ratings(
    spark: SparkSession, typed_ratings: DataFrame, history: DataFrame, table_path: str
) -> DataFrame:
    """Write the merged ratings to ``table_path`` (replacing it) and read them back.

    The current ratings are written once first, so the feed is read once.
    """
    latest = materialize(spark, latest_ratings(history), "latest-ratings")
    write_table(merge_latest(typed_ratings, latest), table_path)
    return spark.read.parquet(table_path)


def refresh_top_titles(
    spark: SparkSession,
    titles: DataFrame,
    typed_ratings: DataFrame,
    history: DataFrame,
    merged_path: str,
    ranking_path: str,
    top_n: int = 10,
    minimum_votes: int = 500,
    title_type: str = "movie",
) -> DataFrame:
    """Merge the feed into the ratings, save them, re-rank from the saved
    table and save the ranking; return the saved ranking."""
    merged = write_merged_ratings(spark, typed_ratings, history, merged_path)
    write_table(top_titles(titles, merged, top_n, minimum_votes, title_type), ranking_path)
    return spark.read.parquet(ranking_path)


# Reference SQL (DuckDB) for the feed jobs: the feed with its numbers read,
# and each title's newest valid revision.
TYPED_FEED_SQL = """
SELECT tconst,
       CASE WHEN regexp_full_match(trim(averageRating), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(numVotes) AS BIGINT) END AS votes,
       captured_at, loaded_at, averageRating, numVotes
FROM rating_history
"""

VALIDATE_RATING_HISTORY_SQL = f"""
SELECT tconst, averageRating, numVotes, timezone('UTC', captured_at) AS captured_at,
       timezone('UTC', loaded_at) AS loaded_at,
       CASE WHEN votes IS NULL AND rating IS NULL THEN 'bad_both'
            WHEN votes IS NULL THEN 'bad_votes'
            WHEN rating IS NULL THEN 'bad_rating' END AS reason
FROM ({TYPED_FEED_SQL}) f
"""

LATEST_REVISION_SQL = f"""
SELECT tconst, rating AS averageRating, votes AS numVotes, captured_at
FROM ({TYPED_FEED_SQL}) f
WHERE votes IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst
        ORDER BY captured_at DESC, loaded_at DESC, votes DESC, rating DESC) = 1
"""

LATEST_RATINGS_SQL = f"""
SELECT tconst, averageRating, numVotes, timezone('UTC', captured_at) AS captured_at FROM ({LATEST_REVISION_SQL}) l
"""

MERGE_RATING_HISTORY_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL}), latest AS ({LATEST_REVISION_SQL})
SELECT tconst, averageRating, numVotes FROM typed
WHERE tconst NOT IN (SELECT tconst FROM latest)
UNION ALL
SELECT tconst, averageRating, numVotes FROM latest
"""

REFRESHED_TOP_TITLES_SQL = f"""
WITH merged AS ({MERGE_RATING_HISTORY_SQL}),
eligible AS (SELECT * FROM merged WHERE numVotes >= 500),
mean AS (SELECT nullif(avg(CAST(numVotes AS DOUBLE)), 0) AS m FROM eligible)
SELECT b.tconst, b.primaryTitle, b.originalTitle,
       CAST(e.numVotes AS DOUBLE) / (SELECT m FROM mean) * e.averageRating AS finalRating
FROM title_basic b JOIN eligible e ON e.tconst = b.tconst
WHERE b.titleType = 'movie'
ORDER BY finalRating DESC NULLS LAST, b.tconst
LIMIT 10
"""

RATING_TIMELINE_SQL = f"""
WITH moments AS (
  SELECT tconst, timezone('UTC', captured_at) AS valid_from, rating, votes FROM ({TYPED_FEED_SQL}) f
  WHERE votes IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst, captured_at ORDER BY loaded_at DESC, votes DESC, rating DESC) = 1),
starts AS (
  SELECT * FROM moments
  WINDOW by_time AS (PARTITION BY tconst ORDER BY valid_from)
  QUALIFY lag(rating) OVER by_time IS DISTINCT FROM rating OR lag(votes) OVER by_time IS DISTINCT FROM votes)
SELECT tconst, valid_from, lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to, rating AS averageRating, votes AS numVotes
FROM starts
"""
