"""One complete list of who directed and who wrote each title.

Crew lists and credits each lack some people, so both are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import missing_to_null

# Each role with the column that lists it; credits name roles by category.
ROLES = {"director": "directors", "writer": "writers"}


def _person(value: Column) -> Column:
    """A person's id without the spaces around it; null where it names nobody."""
    return missing_to_null(F.trim(value)).alias("nconst")


def complete_credits(crew: DataFrame, credits: DataFrame, names: DataFrame) -> DataFrame:
    """One row per title, person and role that ``crew`` or ``credits`` names.

    ``in_crew`` and ``in_credits`` tell which of them does. ``primaryName`` is
    null for people without a row in ``names``. Repeated rows, and ids repeated
    in a list, change nothing.
    """
    listed = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("people")) for role, column in ROLES.items()]))
    in_crew = crew.select("tconst", listed.alias("list")).select("tconst", F.col("list.role").alias("role"), F.explode(F.split("list.people", ",")).alias("nconst"))
    in_credits = credits.where(F.col("category").isin(*ROLES)).select("tconst", F.col("category").alias("role"), "nconst")
    sources = [
        source.select("tconst", _person(F.col("nconst")), "role", F.lit(crew_row).alias("in_crew"), F.lit(not crew_row).alias("in_credits"))
        for source, crew_row in ((in_crew, True), (in_credits, False))
    ]
    people = sources[0].unionByName(sources[1]).where("nconst IS NOT NULL")
    combined = people.groupBy("tconst", "nconst", "role").agg(F.max("in_crew").alias("in_crew"), F.max("in_credits").alias("in_credits"))
    return combined.join(names.select("nconst", "primaryName"), "nconst", "left").select(
        "tconst", "nconst", "role", "primaryName", "in_crew", "in_credits"
    )


# Reference SQL (DuckDB) for the combined credits.
COMPLETE_CREDITS_SQL = """
WITH named AS (
  SELECT tconst, trim(unnest(string_split(directors, ','))) AS nconst, 'director' AS role, true AS in_crew FROM title_crew
  UNION ALL SELECT tconst, trim(unnest(string_split(writers, ','))), 'writer', true FROM title_crew
  UNION ALL SELECT tconst, trim(nconst), category, false FROM title_principal WHERE category IN ('director', 'writer'))
SELECT c.tconst, c.nconst, c.role, any_value(n.primaryName) AS primaryName, bool_or(c.in_crew) AS in_crew, bool_or(NOT c.in_crew) AS in_credits
FROM named c LEFT JOIN name_basic n ON n.nconst = c.nconst
WHERE c.nconst NOT IN ('', '\\N')
GROUP BY c.tconst, c.nconst, c.role
"""
