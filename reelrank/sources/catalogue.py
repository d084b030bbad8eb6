"""Loading the catalogue's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files).
Tables are returned lazily, so later projections and filters reach the
Parquet scan as a pruned read schema and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The catalogue's tables and the columns each holds, all stored as text.
CATALOGUE_COLUMNS = {
    "title_basic": (
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ),
    "title_rating": ("tconst", "averageRating", "numVotes"),
    "title_akas": (
        "titleId", "ordering", "title", "region", "language", "types",
        "attributes", "isOriginalTitle",
    ),
    "title_principal": ("tconst", "ordering", "nconst", "category", "job", "characters"),
    "name_basic": (
        "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
        "knownForTitles",
    ),
    "title_crew": ("tconst", "directors", "writers"),
    "title_episode": ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    "rating_history": ("tconst", "averageRating", "numVotes", "captured_at", "loaded_at"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One catalogue table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several catalogue tables from ``folder``, in the order named."""
    return [load_table(spark, folder, name) for name in names]
