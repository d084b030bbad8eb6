"""Staging tab-separated catalogue drops into typed Parquet tables.

A drop is read once by header name, each cell is typed by explicit rules
(``\\N`` and empty cells are missing; numbers must be plain decimal text),
and the typed table is written as Parquet, where later jobs get column
pruning, pushed-down filters and vectorized reads. Ratings with a present
but unreadable number go to a quarantine folder, unchanged, instead of the
table, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import decimal_number, whole_number
from reelrank.functions.text import comma_list, digits_int, flag, missing_to_null
from reelrank.sources.catalogue import CATALOGUE_COLUMNS
from reelrank.sources.sinks import write_table
from reelrank.sources.tsv import read_tsv


def _cells(spark: SparkSession, source: str, table: str) -> DataFrame:
    raw = read_tsv(spark, source, CATALOGUE_COLUMNS[table])
    return raw.select(*[missing_to_null(c).alias(c) for c in raw.columns])


def _write_typed(spark: SparkSession, typed: DataFrame, table_path: str) -> DataFrame:
    write_table(typed, table_path)
    return spark.read.parquet(table_path)


def stage_title_rating(
    spark: SparkSession, source: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Stage ratings: good rows to ``table_path`` typed, bad rows to ``quarantine_path``.

    A row is good when each present number reads: votes as a sign and digits
    that fit 64 bits, the rating as a sign, digits and an optional fraction.
    The parsed rows are kept for both writes, so the text is decompressed and
    parsed once. Returns the typed table as written.
    """
    raw = read_tsv(spark, source, CATALOGUE_COLUMNS["title_rating"])
    cells = raw.select(
        "*",
        missing_to_null("averageRating").alias("_rating"),
        missing_to_null("numVotes").alias("_votes"),
    )
    good = (F.col("_rating").isNull() | F.col("_rating_value").isNotNull()) & (
        F.col("_votes").isNull() | F.col("_votes_value").isNotNull()
    )
    typed = cells.select(
        "*",
        decimal_number("_rating").alias("_rating_value"),
        whole_number("_votes").alias("_votes_value"),
    ).withColumn("_good", good).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(typed.where(~F.col("_good")).select(*raw.columns), quarantine_path)
        return _write_typed(
            spark,
            typed.where(F.col("_good")).select(
                "tconst",
                F.col("_rating_value").alias("averageRating"),
                F.col("_votes_value").alias("numVotes"),
            ),
            table_path,
        )
    finally:
        typed.unpersist()


def stage_title_basic(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Stage titles: flags as booleans, years and minutes as ints, genres as a list."""
    cells = _cells(spark, source, "title_basic")
    typed = cells.select(
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        flag("isAdult").alias("isAdult"),
        digits_int("startYear").alias("startYear"),
        digits_int("endYear").alias("endYear"),
        digits_int("runtimeMinutes").alias("runtimeMinutes"),
        comma_list("genres").alias("genres"),
    )
    return _write_typed(spark, typed, table_path)


def stage_title_akas(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Stage alternate titles: ordering as int, the original-title flag as boolean."""
    cells = _cells(spark, source, "title_akas")
    typed = cells.select(
        "titleId",
        digits_int("ordering").alias("ordering"),
        "title",
        "region",
        "language",
        "types",
        "attributes",
        flag("isOriginalTitle").alias("isOriginalTitle"),
    )
    return _write_typed(spark, typed, table_path)


def stage_title_principal(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Stage credits: ordering as int, all text kept as stored."""
    cells = _cells(spark, source, "title_principal")
    typed = cells.select(
        "tconst",
        digits_int("ordering").alias("ordering"),
        "nconst",
        "category",
        "job",
        "characters",
    )
    return _write_typed(spark, typed, table_path)


def stage_name_basic(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Stage people: years as ints, professions and known titles as lists."""
    cells = _cells(spark, source, "name_basic")
    typed = cells.select(
        "nconst",
        "primaryName",
        digits_int("birthYear").alias("birthYear"),
        digits_int("deathYear").alias("deathYear"),
        comma_list("primaryProfession").alias("primaryProfession"),
        comma_list("knownForTitles").alias("knownForTitles"),
    )
    return _write_typed(spark, typed, table_path)


def stage_catalogue(
    spark: SparkSession, drops: dict[str, str], folder: str
) -> dict[str, DataFrame]:
    """Stage the five drops into ``<folder>/<table>.parquet`` (ratings' rejects
    into ``<folder>/title_rating_quarantine``), a folder the catalogue jobs
    read like any other."""
    target = folder.rstrip("/")
    return {
        "title_basic": stage_title_basic(spark, drops["title_basic"], f"{target}/title_basic.parquet"),
        "title_rating": stage_title_rating(
            spark,
            drops["title_rating"],
            f"{target}/title_rating.parquet",
            f"{target}/title_rating_quarantine",
        ),
        "title_akas": stage_title_akas(spark, drops["title_akas"], f"{target}/title_akas.parquet"),
        "title_principal": stage_title_principal(spark, drops["title_principal"], f"{target}/title_principal.parquet"),
        "name_basic": stage_name_basic(spark, drops["name_basic"], f"{target}/name_basic.parquet"),
    }
