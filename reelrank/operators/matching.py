"""Finding the catalogue title behind a film name as people write it.

Names are alike when they agree after lower-casing, composing their Unicode
characters and dropping spare spaces. Accents, punctuation and quotes count.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.text import MISSING_MARKER
from reelrank.session import materialize
from reelrank.sources.sinks import write_table


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """The text with accents and letters joined to single characters where they exist."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def name_key(name: Column) -> Column:
    """What alike names have in common; null for names that match nothing."""
    plain = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.when((name != MISSING_MARKER) & (plain != ""), plain)


def _keyed(names: DataFrame, *columns: str) -> DataFrame:
    """``names`` with their ``key``. Spark has no function that composes characters, so only
    names beyond ASCII leave it for one."""
    keyed = names.select(*columns, name_key(F.col("name")).alias("key"))
    plain = F.coalesce(F.col("key").rlike(r"^[\x00-\x7F]*\z"), F.lit(True))
    return keyed.where(plain).unionByName(keyed.where(~plain).withColumn("key", composed("key")))


def titles_by_key(titles: DataFrame) -> DataFrame:
    """For each key of a primary or original title: how many titles have it, and one of them."""
    names = titles.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    keys = _keyed(names, "tconst").where("key IS NOT NULL").distinct()
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("matches"), F.min("tconst").alias("tconst"))


def match_titles(names: DataFrame, titles: DataFrame) -> DataFrame:
    """``name``, ``matches`` and ``tconst`` (where exactly one title matches) for each listed name."""
    found = _keyed(names, "name").join(titles_by_key(titles), "key", "left")
    return found.select("name", F.coalesce("matches", F.lit(0)).alias("matches"), F.when(F.col("matches") == 1, F.col("tconst")).alias("tconst"))


def write_matches(spark: SparkSession, names: DataFrame, titles: DataFrame, matched_path: str, review_path: str) -> DataFrame:
    """Save clear matches and, apart from them, names for review; return both."""
    found = materialize(spark, match_titles(names, titles), "title-matches")
    write_table(found.where("matches = 1"), matched_path)
    write_table(found.where("matches <> 1"), review_path)
    return spark.read.parquet(matched_path).unionByName(spark.read.parquet(review_path))
