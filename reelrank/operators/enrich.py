"""Enriching a ranking with alternate titles and credited people.

A ranking here is any DataFrame with ``tconst`` and ``primaryTitle``: the
top-N of :mod:`reelrank.operators.ranking` or every scored title. Where the
planner knows that a ranking is small (a limit bounds its rows), it broadcasts
it and streams the large alternate-title and credit tables past it without a
shuffle; otherwise both sides shuffle on the title id.
Sets are built with a map-side partial ``collect_set``, so repeats collapse
before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.operators.filters import filter_credit_category
from reelrank.operators.ranking import TOP_TITLES_SQL, SCORE_TITLES_SQL
from reelrank.session import materialize


def join_ranked_akas(ranking: DataFrame, akas: DataFrame) -> DataFrame:
    """Each ranked row paired with each alternate-title row of its title.

    Columns ``titleId``, the ranked ``primaryTitle`` and ``title``; repeats
    and null titles are kept.
    """
    ranked = ranking.select(F.col("tconst").alias("rankedId"), "primaryTitle")
    pairs = akas.select("titleId", "title").join(ranked, F.col("titleId") == F.col("rankedId"))
    return pairs.select("titleId", "primaryTitle", "title")


def alternate_titles(ranking: DataFrame, akas: DataFrame) -> DataFrame:
    """One row per ranked (``titleId``, ``primaryTitle``) with its alternate titles.

    ``titleList`` holds the distinct non-null titles sorted by code point;
    a group of only null titles gets an empty list, and a ranked title with no
    alternate title gives no row.
    """
    pairs = join_ranked_akas(ranking, akas)
    return pairs.groupBy("titleId", "primaryTitle").agg(
        F.sort_array(F.collect_set("title")).alias("titleList")
    )


def join_ranked_credits(
    ranking: DataFrame,
    credits: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
) -> DataFrame:
    """``tconst, nconst`` of every credit in ``categories`` on each ranked row.

    One output row per pair of a ranked row and a credit, repeats kept.
    """
    kept = filter_credit_category(credits, categories).select("tconst", "nconst")
    return kept.join(ranking.select("tconst"), "tconst").select("tconst", "nconst")


def join_credit_names(ranked_credits: DataFrame, names: DataFrame) -> DataFrame:
    """Ranked credits resolved to ``primaryName``; unknown or null people drop out."""
    return ranked_credits.join(names.select("nconst", "primaryName"), "nconst").select(
        "tconst", "nconst", "primaryName"
    )


def named_ranked_credits(
    ranking: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
    write_credits: bool = False,
) -> DataFrame:
    """``tconst, nconst, primaryName`` of every qualifying credit of the ranking.

    With ``write_credits`` the ranked credits are written once as a table
    under the checkpoint folder before names are attached. The planner then
    knows their real size and, if they are few, broadcasts them past the
    people table instead of shuffling every person. It pays for rankings
    that keep few titles; the result is the same either way.
    """
    ranked = join_ranked_credits(ranking, credits, categories)
    if write_credits:
        ranked = materialize(ranking.sparkSession, ranked, "ranked-credits")
    return join_credit_names(ranked, names)


def people_lists(named: DataFrame) -> DataFrame:
    """``tconst, personList`` from named credits: distinct non-null names by code point."""
    return named.groupBy("tconst").agg(F.sort_array(F.collect_set("primaryName")).alias("personList"))


def credit_counts(named: DataFrame, people: int = 10) -> DataFrame:
    """The ``people`` most credited (``nconst``, ``primaryName``) groups of named credits.

    ``titleCount`` counts distinct titles and ``creditCount`` rows; ordered
    by both descending, then ``nconst``. The distinct count is planned as two
    partial aggregations, so a person credited everywhere is pre-counted on
    every partition before the final merge.
    """
    counts = named.groupBy("nconst", "primaryName").agg(
        F.count_distinct("tconst").alias("titleCount"),
        F.count(F.lit(1)).alias("creditCount"),
    )
    return most_first(counts, people)


def most_first(counts: DataFrame, people: int) -> DataFrame:
    return counts.orderBy(
        F.col("titleCount").desc(), F.col("creditCount").desc(), F.col("nconst").asc()
    ).limit(people)


def credited_people(
    ranking: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    categories: Sequence[str] = CREDIT_CATEGORIES,
    write_credits: bool = False,
) -> DataFrame:
    """One row per ranked title with a named credit: ``tconst, personList``.

    Namesakes appear once; a title whose matched names are all null gets an
    empty list; ranked titles without a match give no row.
    """
    return people_lists(named_ranked_credits(ranking, credits, names, categories, write_credits))


def most_credited(
    ranking: DataFrame,
    credits: DataFrame,
    names: DataFrame,
    people: int = 10,
    categories: Sequence[str] = CREDIT_CATEGORIES,
    write_credits: bool = False,
) -> DataFrame:
    """The ``people`` people credited on the most ranked titles.

    Every ranked row, credit and name combination counts, so a title ranked
    twice counts its credits twice; people sharing a name stay apart. Credits
    are counted per person before names are joined, so a person credited
    everywhere meets their name as one row.
    """
    ranked = join_ranked_credits(ranking, credits, categories)
    counts = ranked.groupBy("nconst").agg(
        F.count_distinct("tconst").alias("titleCount"), F.count(F.lit(1)).alias("creditCount")
    )
    if write_credits:
        counts = materialize(ranking.sparkSession, counts, "credit-counts")
    # Few counted people are broadcast past the people table; many meet it by person.
    named = counts.join(names.select("nconst", "primaryName"), "nconst").groupBy("nconst", "primaryName")
    return most_first(
        named.agg(F.max("titleCount").alias("titleCount"), F.sum("creditCount").alias("creditCount")), people
    )


# Reference SQL (DuckDB) for the enrichment jobs at their default parameters.
# A list of distinct non-null values sorted by code point, as the jobs build it.
_RANKED_AKAS = f"""
SELECT a.titleId, t.primaryTitle, a.title
FROM ({TOP_TITLES_SQL}) t JOIN title_akas a ON a.titleId = t.tconst
"""

JOIN_RANKED_AKAS_SQL = _RANKED_AKAS

ALTERNATE_TITLES_SQL = f"""
SELECT titleId, primaryTitle, list_sort(list_distinct(list(title))) AS titleList
FROM ({_RANKED_AKAS}) p GROUP BY titleId, primaryTitle
"""

JOIN_RANKED_CREDITS_SQL = f"""
SELECT t.tconst, p.nconst
FROM ({TOP_TITLES_SQL}) t JOIN title_principal p ON p.tconst = t.tconst
WHERE p.category IN ('actor', 'actress', 'director', 'producer')
"""

JOIN_CREDIT_NAMES_SQL = f"""
SELECT c.tconst, c.nconst, n.primaryName
FROM ({JOIN_RANKED_CREDITS_SQL}) c JOIN name_basic n ON n.nconst = c.nconst
"""

CREDITED_PEOPLE_SQL = f"""
SELECT tconst, list_sort(list_distinct(list(primaryName))) AS personList
FROM ({JOIN_CREDIT_NAMES_SQL}) m GROUP BY tconst
"""

MOST_CREDITED_SQL = f"""
SELECT nconst, primaryName, count(DISTINCT tconst) AS titleCount, count(*) AS creditCount
FROM ({JOIN_CREDIT_NAMES_SQL}) m
GROUP BY nconst, primaryName
ORDER BY titleCount DESC, creditCount DESC, nconst
LIMIT 10
"""

_SCORED_NAMES = f"""
SELECT s.tconst, n.nconst, n.primaryName
FROM ({SCORE_TITLES_SQL}) s
JOIN title_principal p ON p.tconst = s.tconst
JOIN name_basic n ON n.nconst = p.nconst
WHERE p.category IN ('actor', 'actress', 'director', 'producer')
"""

ALL_ALTERNATE_TITLES_SQL = f"""
SELECT a.titleId, s.primaryTitle, list_sort(list_distinct(list(a.title))) AS titleList
FROM ({SCORE_TITLES_SQL}) s JOIN title_akas a ON a.titleId = s.tconst
GROUP BY a.titleId, s.primaryTitle
"""

ALL_CREDITED_PEOPLE_SQL = f"""
SELECT tconst, list_sort(list_distinct(list(primaryName))) AS personList
FROM ({_SCORED_NAMES}) m GROUP BY tconst
"""

MOST_CREDITED_ALL_SQL = f"""
SELECT nconst, primaryName, count(DISTINCT tconst) AS titleCount, count(*) AS creditCount
FROM ({_SCORED_NAMES}) m
GROUP BY nconst, primaryName
ORDER BY titleCount DESC, creditCount DESC, nconst
LIMIT 100
"""
