"""A compact table of current ratings, folded from a growing log of batches.

The log is a folder with one partition per batch of rating revisions. Each run
reads only the batches that no earlier run has folded, merges them into the
stored table and publishes the result as a whole. The table keeps one row per
title with its newest revision and that revision's arrival time, so the way the
log is cut into batches and runs doesn't change the result.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.revisions import newest_revision, valid_revisions
from reelrank.sources.versions import publications, publish, published_table

TABLE = "ratings"
REVISION_COLUMNS = ("tconst", "averageRating", "numVotes", "captured_at", "loaded_at")


def batch_names(spark: SparkSession, log_path: str, batch_column: str) -> set[str]:
    """The batches that lie in the log, from the names of its folders."""
    try:
        files = spark.read.parquet(log_path).inputFiles()
    except AnalysisException:
        return set()
    return {found.group(1) for name in files if (found := re.search(rf"/{batch_column}=([^/]+)/", unquote(name)))}


def unfolded_revisions(spark: SparkSession, log_path: str, table_path: str, batch_column: str) -> tuple[DataFrame | None, set[str]]:
    """The valid revisions of all batches that the compact table lacks, and those batches' names."""
    folded = {name for row in publications(spark, table_path) for name in row["added"]}
    waiting = batch_names(spark, log_path, batch_column) - folded
    if not waiting:
        return None, waiting
    paths = [f"{log_path}/{batch_column}={name}" for name in sorted(waiting)]
    return valid_revisions(spark.read.parquet(*paths)).select(*REVISION_COLUMNS), waiting


def combined_ratings(stored: DataFrame | None, revisions: DataFrame | None) -> DataFrame | None:
    """The newest revision per title over the stored table and further revisions."""
    if stored is None or revisions is None:
        rows = revisions if stored is None else stored
    else:
        rows = stored.select(*REVISION_COLUMNS).unionByName(revisions)
    if rows is None or revisions is None:
        return rows
    best = rows.groupBy("tconst").agg(newest_revision().alias("best"))
    return best.select("tconst", *[F.col("best")[name].alias(name) for name in REVISION_COLUMNS[1:]])


def compact_ratings(spark: SparkSession, log_path: str, table_path: str, batch_column: str = "batch_id") -> set[str]:
    """Fold the log's new batches into the table at ``table_path``; returns their names.

    Without new batches nothing is written. A batch must be complete when its
    folder appears, and isn't read again later.
    """
    revisions, waiting = unfolded_revisions(spark, log_path, table_path, batch_column)
    if waiting:
        publish(spark, table_path, {TABLE: combined_ratings(published_table(spark, table_path, TABLE), revisions)}, waiting)
    return waiting


def read_compact_ratings(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The stored table, one row per title, or None if nothing was folded yet."""
    return published_table(spark, table_path, TABLE)


def read_ratings(spark: SparkSession, log_path: str, table_path: str, batch_column: str = "batch_id") -> DataFrame | None:
    """Current ratings including batches that still wait in the log, or None if there is neither."""
    revisions, _ = unfolded_revisions(spark, log_path, table_path, batch_column)
    return combined_ratings(read_compact_ratings(spark, table_path), revisions)
