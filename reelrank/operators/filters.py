"""Row filters and typing of the rating table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.functions.numbers import decimal_number, whole_number


def cast_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ``averageRating`` as double and ``numVotes`` as bigint.

    Text columns are read by the catalogue's number rules, so unreadable text
    becomes null; columns that are already numeric (a staged table) are only
    widened. ``tconst`` is kept as stored.
    """
    types = dict(ratings.dtypes)
    rating = (
        decimal_number("averageRating")
        if types["averageRating"] == "string"
        else F.col("averageRating").cast("double")
    )
    votes = whole_number("numVotes") if types["numVotes"] == "string" else F.col("numVotes").cast("bigint")
    return ratings.select("tconst", rating.alias("averageRating"), votes.alias("numVotes"))


def best_ratings(typed_ratings: DataFrame) -> DataFrame:
    """One rating per title: of repeated ones that with most votes, then the highest; nulls lose."""
    best = typed_ratings.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("best"))
    return best.select("tconst", F.col("best.averageRating").alias("averageRating"), F.col("best.numVotes").alias("numVotes"))


def filter_title_type(titles: DataFrame, title_type: str = "movie") -> DataFrame:
    """Titles whose ``titleType`` equals ``title_type`` exactly (case and spaces count)."""
    return titles.where(F.col("titleType") == F.lit(title_type))


def filter_minimum_votes(typed_ratings: DataFrame, minimum_votes: int = 500) -> DataFrame:
    """Typed ratings with at least ``minimum_votes`` votes; null votes fail."""
    return typed_ratings.where(F.col("numVotes") >= F.lit(minimum_votes))


def filter_credit_category(
    credits: DataFrame, categories: Sequence[str] = CREDIT_CATEGORIES
) -> DataFrame:
    """Credits whose ``category`` is one of ``categories`` exactly; null is dropped."""
    return credits.where(F.col("category").isin(list(categories)))


# Reference SQL (DuckDB) for the filters at their default parameters.
FILTER_TITLE_TYPE_SQL = "SELECT * FROM title_basic WHERE titleType = 'movie'"

FILTER_CREDIT_CATEGORY_SQL = """
SELECT * FROM title_principal
WHERE category IN ('actor', 'actress', 'director', 'producer')
"""
