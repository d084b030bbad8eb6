"""One nested document per title, for loading into a search service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.functions.text import comma_list, digits_int, missing_to_null
from reelrank.operators.filters import best_ratings, filter_credit_category
from reelrank.operators.ranking import TYPED_RATINGS_SQL

_PEOPLE = "array<struct<nconst:string,primaryName:string,category:string>>"


def title_documents(
    titles: DataFrame,
    typed_ratings: DataFrame,
    akas: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
) -> DataFrame:
    """Every title with its rating, genres, alternate titles and credited people.

    Texts that are empty or the missing marker become null; lists are sorted
    and never null. Repeated rows change nothing. People are joined to the
    credits first; each list is then gathered by title, pre-aggregated on
    every partition.
    """
    wanted = [missing_to_null(name).alias(name) for name in ("titleType", "primaryTitle", "originalTitle")]
    genres = F.coalesce(comma_list(missing_to_null("genres")), F.array().cast("array<string>"))
    basics = titles.dropDuplicates(["tconst"]).select("tconst", *wanted, digits_int("startYear").alias("startYear"), genres.alias("genres"))

    other_titles = akas.select(F.col("titleId").alias("tconst"), missing_to_null("title").alias("title"))
    other_titles = other_titles.groupBy("tconst").agg(F.sort_array(F.collect_set("title")).alias("alternateTitles"))
    people = filter_credit_category(credits, categories).select("tconst", "nconst", "category").distinct()
    people = people.join(names.select("nconst", missing_to_null("primaryName").alias("primaryName")), "nconst")
    people = people.groupBy("tconst").agg(F.sort_array(F.collect_set(F.struct("nconst", "primaryName", "category"))).alias("people"))

    rated = basics.join(best_ratings(typed_ratings), "tconst", "left")
    return rated.join(other_titles, "tconst", "left").join(people, "tconst", "left").select(
        *basics.columns,
        "averageRating",
        "numVotes",
        F.coalesce("alternateTitles", F.array().cast("array<string>")).alias("alternateTitles"),
        F.coalesce("people", F.array().cast(_PEOPLE)).alias("people"),
    )


def write_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write one line of JSON per title, nulls included, and return the documents as saved.

    An existing ``path`` is an error, so a half-finished run is never taken for a whole one.
    """
    documents.write.option("ignoreNullFields", False).mode("errorifexists").json(path)
    return spark.read.schema(documents.schema).json(path)


# Reference SQL (DuckDB) for the documents.
TITLE_DOCUMENTS_SQL = f"""
WITH ratings AS (
  SELECT * FROM ({TYPED_RATINGS_SQL}) r
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) = 1),
other_titles AS (
  SELECT titleId AS tconst, list_sort(list(DISTINCT title)) AS alternateTitles
  FROM title_akas WHERE title NOT IN ('', '\\N') GROUP BY titleId),
cast_of AS (
  SELECT DISTINCT p.tconst, p.nconst, CASE WHEN n.primaryName NOT IN ('', '\\N') THEN n.primaryName END AS primaryName, p.category
  FROM title_principal p JOIN name_basic n ON n.nconst = p.nconst
  WHERE p.category IN ('actor', 'actress', 'director', 'producer')),
people AS (
  SELECT tconst, list({{'nconst': nconst, 'primaryName': primaryName, 'category': category}} ORDER BY nconst, category) AS people
  FROM cast_of GROUP BY tconst),
basics AS (SELECT * FROM title_basic QUALIFY row_number() OVER (PARTITION BY tconst) = 1)
SELECT b.tconst,
       CASE WHEN titleType NOT IN ('', '\\N') THEN titleType END AS titleType,
       CASE WHEN primaryTitle NOT IN ('', '\\N') THEN primaryTitle END AS primaryTitle,
       CASE WHEN originalTitle NOT IN ('', '\\N') THEN originalTitle END AS originalTitle,
       CASE WHEN regexp_full_match(trim(startYear), '[0-9]+') THEN TRY_CAST(trim(startYear) AS INT) END AS startYear,
       CASE WHEN genres NOT IN ('', '\\N') THEN string_split(genres, ',') ELSE [] END AS genres,
       r.averageRating, r.numVotes, coalesce(o.alternateTitles, []) AS alternateTitles, coalesce(p.people, []) AS people
FROM basics b LEFT JOIN ratings r USING (tconst) LEFT JOIN other_titles o USING (tconst) LEFT JOIN people p USING (tconst)
"""
