"""Data-quality reports on the catalogue.

The catalogue is a text drop with known defects: repeated rows, ids that
occur twice with different values, references to titles or people that have
no row, and category spellings that the exact credit filter drops. These
reports find them. Each one aggregates before it shuffles, so an id or
category holding a large share of all rows is pre-counted on every partition
rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids of ``key`` that occur in more than one row of ``df``.

    ``row_count`` counts the rows with the id and ``distinct_rows`` the
    distinct rows among them over all columns, nulls equal to nulls. Ids are
    counted first, so whole rows are compared for repeated ids only. Exact
    copies are collapsed with their multiplicity, then counted per id.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(key)
    df = df.join(repeated, key, "left_semi")
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = (
        copies.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    return per_id.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), "id", "row_count", "distinct_rows"
    )


def duplicate_keys_report(titles: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Repeated ids in the tables meant to hold one row per id."""
    return (
        duplicate_keys(titles, "tconst", "title_basic")
        .unionByName(duplicate_keys(ratings, "tconst", "title_rating"))
        .unionByName(duplicate_keys(names, "nconst", "name_basic"))
    )


def _reference_counts(df: DataFrame, column: str, table_name: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "id",
            "row_count",
        )
    )


def orphan_references(
    titles: DataFrame,
    ratings: DataFrame,
    akas: DataFrame,
    credits: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """References to titles or people with no row of their own.

    The three title references are counted per id, unioned and checked
    against the title ids in one anti-join, so the title table is shuffled
    once; person references are checked against the people table.
    """
    title_refs = (
        _reference_counts(ratings, "tconst", "title_rating")
        .unionByName(_reference_counts(akas, "titleId", "title_akas"))
        .unionByName(_reference_counts(credits, "tconst", "title_principal"))
    )
    known_titles = titles.select(F.col("tconst").alias("id"))
    person_refs = _reference_counts(credits, "nconst", "title_principal")
    known_people = names.select(F.col("nconst").alias("id"))
    return title_refs.join(known_titles, "id", "left_anti").unionByName(
        person_refs.join(known_people, "id", "left_anti")
    ).select("table_name", "column_name", "id", "row_count")


def credit_category_profile(
    credits: DataFrame, categories: Sequence[str] = CREDIT_CATEGORIES
) -> DataFrame:
    """Credits per stored category value, with whether the exact filter keeps it."""
    return credits.groupBy("category").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.count_distinct("tconst").alias("distinct_titles"),
        F.count_distinct("nconst").alias("distinct_people"),
    ).select(
        "category",
        "credit_rows",
        "distinct_titles",
        "distinct_people",
        F.coalesce(F.col("category").isin(list(categories)), F.lit(False)).alias("kept"),
    )


def known_for_consistency(titles: DataFrame, credits: DataFrame, names: DataFrame) -> DataFrame:
    """Titles a person is known for but holds no credit on.

    ``knownForTitles`` is split on commas (exact text; the missing marker,
    nulls and empty pieces name nothing; a title listed twice counts once; a
    staged table's list is used as it is).
    One row per (``nconst``, ``tconst``) pair with no ``title_principal`` row
    for that person on that title, in any category; ``title_exists`` tells
    whether the title has a row of its own. The pairs are checked with an
    anti-join on both ids, so no single person or title concentrates the work.
    """
    staged = dict(names.dtypes)["knownForTitles"].startswith("array")
    listed = F.col("knownForTitles") if staged else F.split("knownForTitles", ",", -1)
    present = F.col("knownForTitles").isNotNull()
    if not staged:
        present = present & (F.col("knownForTitles") != F.lit("\\N"))
    known = (
        names.where(present)
        .select("nconst", F.explode(F.array_distinct(listed)).alias("tconst"))
        .where((F.col("tconst") != F.lit("")) & F.col("nconst").isNotNull())
    )
    credited = credits.select("tconst", "nconst")
    missing = known.join(credited, ["tconst", "nconst"], "left_anti")
    existing = titles.select("tconst").distinct().withColumn("title_exists", F.lit(True))
    return missing.join(existing, "tconst", "left").select(
        "nconst", "tconst", F.coalesce("title_exists", F.lit(False)).alias("title_exists")
    )


# Reference SQL (DuckDB) for the quality reports.
DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'title_basic' AS table_name, tconst AS id, count(*) AS row_count,
       count(DISTINCT (tconst, titleType, primaryTitle, originalTitle, isAdult,
                       startYear, endYear, runtimeMinutes, genres)) AS distinct_rows
FROM title_basic WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'title_rating', tconst, count(*),
       count(DISTINCT (tconst, averageRating, numVotes))
FROM title_rating WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'name_basic', nconst, count(*),
       count(DISTINCT (nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles))
FROM name_basic WHERE nconst IS NOT NULL GROUP BY nconst HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'title_rating' AS table_name, 'tconst' AS column_name, tconst AS id, count(*) AS row_count
FROM title_rating r WHERE tconst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM title_basic b WHERE b.tconst = r.tconst) GROUP BY tconst
UNION ALL
SELECT 'title_akas', 'titleId', titleId, count(*)
FROM title_akas a WHERE titleId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM title_basic b WHERE b.tconst = a.titleId) GROUP BY titleId
UNION ALL
SELECT 'title_principal', 'tconst', tconst, count(*)
FROM title_principal p WHERE tconst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM title_basic b WHERE b.tconst = p.tconst) GROUP BY tconst
UNION ALL
SELECT 'title_principal', 'nconst', nconst, count(*)
FROM title_principal p WHERE nconst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM name_basic n WHERE n.nconst = p.nconst) GROUP BY nconst
"""

CREDIT_CATEGORY_PROFILE_SQL = """
SELECT category, count(*) AS credit_rows, count(DISTINCT tconst) AS distinct_titles,
       count(DISTINCT nconst) AS distinct_people,
       coalesce(category IN ('actor', 'actress', 'director', 'producer'), false) AS kept
FROM title_principal GROUP BY category
"""

KNOWN_FOR_CONSISTENCY_SQL = """
WITH known AS (
  SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
  FROM name_basic
  WHERE knownForTitles IS NOT NULL AND knownForTitles <> '\\N' AND nconst IS NOT NULL)
SELECT k.nconst, k.tconst,
       EXISTS (SELECT 1 FROM title_basic b WHERE b.tconst = k.tconst) AS title_exists
FROM known k
WHERE k.tconst <> ''
  AND NOT EXISTS (SELECT 1 FROM title_principal p WHERE p.tconst = k.tconst AND p.nconst = k.nconst)
"""
