"""Streaming jobs that keep feed-derived tables current.

The feed is read as a stream of Parquet files from a folder. Every job
records its progress in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating a revision. Keyed results
(current ratings, daily votes) are kept in Spark's streaming state and
emitted in update mode; each micro-batch's changed rows are written to the
table's change log under their batch id, replacing any earlier attempt of the
same batch, and readers resolve the newest row per key. Writes are therefore
idempotent and a re-run batch is applied once.

Landing the feed keeps no state at all: each micro-batch is deduplicated on
its own and anti-joined against the landed rows of the capture days it
touches. Daily votes aggregate the landed rows as a second stream.

Keyed state lives in Spark's state store; at scale run these jobs with the
RocksDB state store provider.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.text import utc_day
from reelrank.operators.ranking import top_titles
from reelrank.operators.revisions import (
    FEED_COLUMNS,
    LATEST_REVISION_SQL,
    TYPED_FEED_SQL,
    newest_revision,
    valid_revisions,
)
from reelrank.session import materialize

# The feed's schema: ratings as captured text, with event and arrival times.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.StringType()),
        T.StructField("numVotes", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
BATCH_COLUMN = "batch_id"

# Schemas of the tables the streams maintain, for reading them before any
# batch has written (an empty feed).
CURRENT_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numVotes", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)
DAILY_VOTES_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("max_votes", T.LongType()),
        T.StructField("revisions", T.LongType()),
        T.StructField("last_rating", T.DoubleType()),
    ]
)
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("originalTitle", T.StringType()),
        T.StructField("finalRating", T.DoubleType()),
    ]
)
HOURLY_VOTES_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("hour_end", T.TimestampType()),
        T.StructField("revisions", T.LongType()),
        T.StructField("votes_gained", T.LongType()),
        T.StructField("max_votes", T.LongType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's output table, or an empty one with ``schema`` if nothing was written."""
    try:
        return spark.read.parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path``, one Parquet file or a folder of them, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a folder or a pattern, not a file; a pattern that only
    # this path matches serves both.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _start(writer, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _change_log_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")

    return write_batch


def read_change_log(
    spark: SparkSession, table_path: str, keys: list[str], schema: T.StructType
) -> DataFrame:
    """The current table behind a change log: the newest batch's row per key."""
    try:
        log = spark.read.parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


# Deduplicated landing

LANDED_DAY_COLUMN = "capture_day"
LANDED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField(LANDED_DAY_COLUMN, T.DateType())])


def _land_new_rows(table_path: str) -> Callable[[DataFrame, int], None]:
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct = batch.dropDuplicates(list(FEED_COLUMNS)).withColumn(
            LANDED_DAY_COLUMN, utc_day("captured_at")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [row[0] for row in distinct.select(LANDED_DAY_COLUMN).distinct().collect()]
            if not days:
                return
            try:
                landed = spark.read.parquet(table_path)
            except AnalysisException:
                landed = None
            fresh = distinct
            if landed is not None:
                known = [d for d in days if d is not None]
                touched = F.col(LANDED_DAY_COLUMN).isin(known)
                if None in days:
                    touched = touched | F.col(LANDED_DAY_COLUMN).isNull()
                landed = landed.where(touched)
                same = [distinct[c].eqNullSafe(landed[c]) for c in (*FEED_COLUMNS, LANDED_DAY_COLUMN)]
                fresh = distinct.join(landed, same, "left_anti")
            # Rebalance so each day gets few files and an oversized day is split.
            fresh.hint("rebalance", LANDED_DAY_COLUMN).write.mode("append").partitionBy(
                LANDED_DAY_COLUMN
            ).parquet(table_path)
        finally:
            distinct.unpersist()

    return land


def start_dedup_revisions(
    feed: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct feed row once to a table partitioned by capture day.

    Each micro-batch is first deduplicated on its own, which Spark
    pre-aggregates on every partition, so a large group of redelivered copies
    collapses before any shuffle. The batch's rows are then anti-joined
    (nulls equal to nulls) against the landed rows of the capture days it
    touches only, and the new ones are appended. A copy is dropped however
    late it arrives, no streaming state grows with the feed, and replaying a
    batch after a failure lands nothing twice.
    """
    # An empty feed still leaves a table, which later streams can read.
    landed = feed.sparkSession.createDataFrame([], LANDED_SCHEMA)
    landed.write.mode("append").partitionBy(LANDED_DAY_COLUMN).parquet(table_path)
    writer = feed.writeStream.foreachBatch(_land_new_rows(table_path))
    return _start(writer, checkpoint_path, available_now)


def read_landed_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed feed rows, without the capture-day partition column."""
    return read_table(spark, table_path, FEED_SCHEMA)


# Current rating per title


def current_rating_state(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: each title's newest valid revision."""
    best = valid_revisions(feed).groupBy("tconst").agg(newest_revision().alias("best"))
    return best.select(
        "tconst",
        F.col("best.averageRating").alias("averageRating"),
        F.col("best.numVotes").alias("numVotes"),
        F.col("best.captured_at").alias("captured_at"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


def start_current_ratings(
    feed: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the current-rating table up to date as a log of changed rows.

    :func:`reelrank.operators.compaction.compact_ratings` folds the log into a
    table with one row per title, as often as readers need it.
    """
    writer = current_rating_state(feed).writeStream.outputMode("update").foreachBatch(
        _change_log_writer(table_path)
    )
    return _start(writer, checkpoint_path, available_now)


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-rating table: ``tconst, averageRating, numVotes, captured_at``."""
    return read_change_log(spark, table_path, ["tconst"], CURRENT_RATINGS_SCHEMA).select(
        *CURRENT_RATINGS_SCHEMA.fieldNames()
    )


# Daily votes per title


def read_landed_stream(
    spark: SparkSession, landed_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed, deduplicated feed (see :func:`start_dedup_revisions`) as a stream."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_path)


def daily_votes_state(landed: DataFrame) -> DataFrame:
    """Streaming aggregate per title and UTC capture day over landed valid rows.

    The landed rows are already distinct, so every valid row is one revision.
    State holds one row per title and day.
    """
    daily = (
        valid_revisions(landed)
        .groupBy("tconst", utc_day("captured_at").alias("day"))
        .agg(
            F.max("numVotes").alias("max_votes"),
            F.count(F.lit(1)).alias("revisions"),
            newest_revision().alias("best"),
        )
    )
    return daily.select(
        "tconst", "day", "max_votes", "revisions", F.col("best.averageRating").alias("last_rating")
    )


def start_daily_votes(
    landed: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the per-title, per-day vote table up to date from the landed feed.

    Late rows still count: the landing keeps every distinct row however late
    it comes, and this job picks up each landed file once.
    """
    writer = daily_votes_state(landed).writeStream.outputMode("update").foreachBatch(
        _change_log_writer(table_path)
    )
    return _start(writer, checkpoint_path, available_now)


def read_daily_votes(spark: SparkSession, table_path: str) -> DataFrame:
    return read_change_log(spark, table_path, ["tconst", "day"], DAILY_VOTES_SCHEMA).select(
        *DAILY_VOTES_SCHEMA.fieldNames()
    )


# Live ranking


def start_top_titles(
    feed: DataFrame,
    titles: DataFrame,
    ranking_path: str,
    checkpoint_path: str,
    top_n: int = 10,
    minimum_votes: int = 500,
    title_type: str = "movie",
    available_now: bool = True,
) -> StreamingQuery:
    """Re-rank after every micro-batch from the full current-rating state.

    The score's mean spans every eligible title, so each batch ranks the
    whole current state (complete mode) against the titles. Each batch's
    ranking is written under its batch id, so readers always see a complete
    ranking (:func:`read_ranking` takes the newest) and a replayed batch
    rewrites only its own folder.
    """

    def rank_batch(current: DataFrame, batch_id: int) -> None:
        # The ranking reads the ratings twice; a written table updates the state once.
        current = materialize(current.sparkSession, current, "ranked-batch")
        ranked = top_titles(titles, current, top_n, minimum_votes, title_type)
        ranked.write.mode("overwrite").parquet(f"{ranking_path}/{BATCH_COLUMN}={batch_id}")

    writer = current_rating_state(feed).writeStream.outputMode("complete").foreachBatch(rank_batch)
    return _start(writer, checkpoint_path, available_now)


def read_ranking(spark: SparkSession, ranking_path: str) -> DataFrame:
    """The newest complete ranking written by :func:`start_top_titles`."""
    try:
        batches = spark.read.parquet(ranking_path)
    except AnalysisException:
        return spark.createDataFrame([], RANKING_SCHEMA)
    # Take the newest batch from the file listing, so an empty newest ranking
    # is not mistaken for an older one.
    ids = [int(m.group(1)) for f in batches.inputFiles() if (m := re.search(rf"/{BATCH_COLUMN}=(\d+)/", f))]
    if not ids:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return batches.where(F.col(BATCH_COLUMN) == F.lit(max(ids))).select(*RANKING_SCHEMA.fieldNames())


# Hourly votes with a watermark


def hourly_votes(feed: DataFrame, allowed_lateness: str = "1 hour") -> DataFrame:
    """Per title and hour of capture: distinct revisions, votes gained within the hour and the largest count.

    A revision's ``numVotes`` is a running total, so totals are not added up.
    Redelivered copies count once.

    Rows whose capture time is more than ``allowed_lateness`` behind the
    latest capture seen are dropped, and an hour is emitted once the
    watermark passes its end, so state stays bounded.
    """
    valid = valid_revisions(feed).withWatermark("captured_at", allowed_lateness)
    hourly = valid.groupBy(F.window("captured_at", "1 hour"), "tconst").agg(
        F.size(F.collect_set(F.xxhash64("captured_at", "averageRating", "numVotes"))).cast("long").alias("revisions"),
        (F.max("numVotes") - F.min("numVotes")).alias("votes_gained"),
        F.max("numVotes").alias("max_votes"),
    )
    return hourly.select(
        "tconst",
        F.col("window.start").alias("hour_start"),
        F.col("window.end").alias("hour_end"),
        "revisions",
        "votes_gained",
        "max_votes",
    )


def start_hourly_votes(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    allowed_lateness: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        hourly_votes(feed, allowed_lateness)
        .writeStream.format("parquet")
        .option("path", table_path)
        .outputMode("append")
    )
    return _start(writer, checkpoint_path, available_now)


# Reference SQL (DuckDB) for the streaming jobs once the whole feed is consumed.
STREAM_CURRENT_RATINGS_SQL = f"""
SELECT tconst, averageRating, numVotes, timezone('UTC', captured_at) AS captured_at FROM ({LATEST_REVISION_SQL}) l
"""

STREAM_DEDUP_REVISIONS_SQL = """
SELECT DISTINCT tconst, averageRating, numVotes, timezone('UTC', captured_at) AS captured_at,
       timezone('UTC', loaded_at) AS loaded_at
FROM rating_history
"""

STREAM_DAILY_VOTES_SQL = f"""
WITH valid AS (
  SELECT DISTINCT tconst, rating, votes, captured_at, loaded_at, averageRating, numVotes
  FROM ({TYPED_FEED_SQL}) f WHERE votes IS NOT NULL AND rating IS NOT NULL),
numbered AS (
  SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY tconst, CAST(timezone('UTC', captured_at) AS DATE)
                            ORDER BY captured_at DESC, loaded_at DESC, votes DESC, rating DESC) AS pick
  FROM valid)
SELECT tconst, day, max(votes) AS max_votes, count(*) AS revisions,
       max(rating) FILTER (WHERE pick = 1) AS last_rating
FROM numbered GROUP BY tconst, day
"""

STREAM_TOP_TITLES_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
eligible AS (SELECT * FROM latest WHERE numVotes >= 500),
mean AS (SELECT nullif(avg(CAST(numVotes AS DOUBLE)), 0) AS m FROM eligible)
SELECT b.tconst, b.primaryTitle, b.originalTitle,
       CAST(e.numVotes AS DOUBLE) / (SELECT m FROM mean) * e.averageRating AS finalRating
FROM title_basic b JOIN eligible e ON e.tconst = b.tconst
WHERE b.titleType = 'movie'
ORDER BY finalRating DESC NULLS LAST, b.tconst
LIMIT 10
"""
