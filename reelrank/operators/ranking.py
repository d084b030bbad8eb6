"""Vote-weighted ranking of titles.

A title's score is ``numVotes / M * averageRating``, where ``M`` is the mean
vote count over every rating that reaches the vote threshold, whatever the
title type and whether or not the title has a row of its own. The division
comes first and nothing is rounded, so the score is reproducible bit for bit.

``M`` is planned as an uncorrelated scalar subquery: Spark computes it once
with a partial-then-final aggregate, and the ranking never collects it to
the Python side. The top-N cut is a sort followed by a limit, which Spark runs
as a per-partition top-k merged in one small final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.filters import filter_minimum_votes, filter_title_type


def rank_order() -> list[Column]:
    """Best score first, null scores last, ties broken by ``tconst``."""
    return [F.col("finalRating").desc_nulls_last(), F.col("tconst").asc()]


def mean_votes(typed_ratings: DataFrame, minimum_votes: int = 500) -> DataFrame:
    """One row: ``mean_votes`` over the eligible ratings and ``eligible_rows``."""
    eligible = filter_minimum_votes(typed_ratings, minimum_votes)
    return eligible.agg(
        F.avg(F.col("numVotes").cast("double")).alias("mean_votes"),
        F.count(F.lit(1)).alias("eligible_rows"),
    )


def _mean_votes_value(eligible: DataFrame) -> Column:
    return eligible.select(F.avg(F.col("numVotes").cast("double"))).scalar()


def _score(mean: Column) -> Column:
    return (F.try_divide(F.col("numVotes").cast("double"), mean) * F.col("averageRating")).alias(
        "finalRating"
    )


def join_title_ratings(
    titles: DataFrame, typed_ratings: DataFrame, title_type: str = "movie"
) -> DataFrame:
    """Every rating row attached to each title row of ``title_type`` with its tconst."""
    movies = filter_title_type(titles, title_type).select("tconst", "primaryTitle", "originalTitle")
    return movies.join(typed_ratings.select("tconst", "averageRating", "numVotes"), "tconst")


def score_titles(
    titles: DataFrame,
    typed_ratings: DataFrame,
    minimum_votes: int = 500,
    title_type: str = "movie",
) -> DataFrame:
    """Every title of ``title_type`` paired with each eligible rating, scored.

    Repeated rows on either side give repeated pairs. ``finalRating`` is null
    when the mean is zero or the rating is null.
    """
    eligible = filter_minimum_votes(typed_ratings, minimum_votes).select(
        "tconst", "averageRating", "numVotes"
    )
    pairs = join_title_ratings(titles, eligible, title_type)
    return pairs.select("tconst", "primaryTitle", "originalTitle", _score(_mean_votes_value(eligible)))


def top_titles(
    titles: DataFrame,
    typed_ratings: DataFrame,
    top_n: int = 10,
    minimum_votes: int = 500,
    title_type: str = "movie",
) -> DataFrame:
    """The ``top_n`` best scored pairs of :func:`score_titles`."""
    scored = score_titles(titles, typed_ratings, minimum_votes, title_type)
    return scored.orderBy(*rank_order()).limit(top_n)


def ranked_titles(
    titles: DataFrame,
    typed_ratings: DataFrame,
    top_n: int = 10_000,
    minimum_votes: int = 500,
    title_type: str = "movie",
) -> DataFrame:
    """:func:`top_titles` with a ``rank`` column numbering the rows from 1.

    The numbering sees only the ``top_n`` rows left after the top-k cut.
    """
    top = top_titles(titles, typed_ratings, top_n, minimum_votes, title_type)
    rank = F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank")
    return top.select(rank, "tconst", "primaryTitle", "originalTitle", "finalRating")


def top_titles_by_type(
    titles: DataFrame,
    typed_ratings: DataFrame,
    top_n: int = 10,
    minimum_votes: int = 500,
) -> DataFrame:
    """The ``top_n`` best pairs of every title type, with one global mean.

    Types are exact text. The per-type cut is a ``row_number`` window filter,
    which Spark turns into a partial per-partition limit before the shuffle,
    so a type holding most titles ships at most ``top_n`` rows per partition.
    """
    eligible = filter_minimum_votes(typed_ratings, minimum_votes).select(
        "tconst", "averageRating", "numVotes"
    )
    typed_titles = titles.where(F.col("titleType").isNotNull()).select(
        "tconst", "titleType", "primaryTitle", "originalTitle"
    )
    scored = typed_titles.join(eligible, "tconst").select(
        "titleType", "tconst", "primaryTitle", "originalTitle", _score(_mean_votes_value(eligible))
    )
    window = Window.partitionBy("titleType").orderBy(*rank_order())
    return (
        scored.withColumn("rank", F.row_number().over(window).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("titleType", "rank", "tconst", "primaryTitle", "originalTitle", "finalRating")
    )


def top_titles_by_genre(
    titles: DataFrame,
    typed_ratings: DataFrame,
    top_n: int = 10,
    minimum_votes: int = 500,
    title_type: str = "movie",
) -> DataFrame:
    """The ``top_n`` best titles of ``title_type`` in every genre, with one global mean.

    A title counts in each genre of its comma-separated ``genres`` (exact
    text, empty pieces and the missing marker ignored, a genre listed twice
    counted once; a staged table's genre list is used as it is). As in
    :func:`top_titles_by_type`, the per-genre cut is a
    window limit applied before the shuffle, so a genre holding most titles
    ships at most ``top_n`` rows per partition.
    """
    eligible = filter_minimum_votes(typed_ratings, minimum_votes).select(
        "tconst", "averageRating", "numVotes"
    )
    staged = dict(titles.dtypes)["genres"].startswith("array")
    genres = F.array_distinct(F.col("genres") if staged else F.split(F.col("genres"), ",", -1))
    present = F.col("genres").isNotNull()
    if not staged:
        present = present & (F.col("genres") != F.lit("\\N"))
    movies = (
        filter_title_type(titles, title_type)
        .where(present)
        .select("tconst", "primaryTitle", "originalTitle", F.explode(genres).alias("genre"))
        .where(F.col("genre") != F.lit(""))
    )
    scored = movies.join(eligible, "tconst").select(
        "genre", "tconst", "primaryTitle", "originalTitle", _score(_mean_votes_value(eligible))
    )
    window = Window.partitionBy("genre").orderBy(*rank_order())
    return (
        scored.withColumn("rank", F.row_number().over(window).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("genre", "rank", "tconst", "primaryTitle", "originalTitle", "finalRating")
    )


# Reference SQL (DuckDB) for the ranking jobs at their default parameters,
# over the catalogue tables as stored (all text).
TYPED_RATINGS_SQL = """
SELECT tconst,
       CASE WHEN regexp_full_match(trim(averageRating), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating,
       CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(numVotes) AS BIGINT) END AS numVotes
FROM title_rating
"""

FILTER_MINIMUM_VOTES_SQL = f"""
SELECT * FROM ({TYPED_RATINGS_SQL}) t WHERE numVotes >= 500
"""

MEAN_VOTES_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL})
SELECT avg(CAST(numVotes AS DOUBLE)) AS mean_votes, count(*) AS eligible_rows
FROM typed WHERE numVotes >= 500
"""

SCORE_TITLES_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL}),
eligible AS (SELECT * FROM typed WHERE numVotes >= 500),
mean AS (SELECT nullif(avg(CAST(numVotes AS DOUBLE)), 0) AS m FROM eligible)
SELECT b.tconst, b.primaryTitle, b.originalTitle,
       CAST(e.numVotes AS DOUBLE) / (SELECT m FROM mean) * e.averageRating AS finalRating
FROM title_basic b JOIN eligible e ON e.tconst = b.tconst
WHERE b.titleType = 'movie'
"""

TOP_TITLES_SQL = f"""
SELECT * FROM ({SCORE_TITLES_SQL}) s
ORDER BY finalRating DESC NULLS LAST, tconst
LIMIT 10
"""

TOP_TITLES_LARGE_N_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY finalRating DESC NULLS LAST, tconst) AS INTEGER) AS rank,
       tconst, primaryTitle, originalTitle, finalRating
FROM ({SCORE_TITLES_SQL}) s
ORDER BY finalRating DESC NULLS LAST, tconst
LIMIT 10000
"""

JOIN_TITLE_RATINGS_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL})
SELECT b.tconst, b.primaryTitle, b.originalTitle, r.averageRating, r.numVotes
FROM title_basic b JOIN typed r ON r.tconst = b.tconst
WHERE b.titleType = 'movie'
"""

TOP_TITLES_BY_TYPE_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL}),
eligible AS (SELECT * FROM typed WHERE numVotes >= 500),
mean AS (SELECT nullif(avg(CAST(numVotes AS DOUBLE)), 0) AS m FROM eligible),
scored AS (
  SELECT b.titleType, b.tconst, b.primaryTitle, b.originalTitle,
         CAST(e.numVotes AS DOUBLE) / (SELECT m FROM mean) * e.averageRating AS finalRating
  FROM title_basic b JOIN eligible e ON e.tconst = b.tconst
  WHERE b.titleType IS NOT NULL),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY titleType
                 ORDER BY finalRating DESC NULLS LAST, tconst) AS INTEGER) AS rank
  FROM scored)
SELECT titleType, rank, tconst, primaryTitle, originalTitle, finalRating
FROM numbered WHERE rank <= 10
"""

TOP_TITLES_BY_GENRE_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL}),
eligible AS (SELECT * FROM typed WHERE numVotes >= 500),
mean AS (SELECT nullif(avg(CAST(numVotes AS DOUBLE)), 0) AS m FROM eligible),
tagged AS (
  SELECT tconst, primaryTitle, originalTitle, unnest(list_distinct(string_split(genres, ','))) AS genre
  FROM title_basic
  WHERE titleType = 'movie' AND genres IS NOT NULL AND genres <> '\\N'),
scored AS (
  SELECT t.genre, t.tconst, t.primaryTitle, t.originalTitle,
         CAST(e.numVotes AS DOUBLE) / (SELECT m FROM mean) * e.averageRating AS finalRating
  FROM tagged t JOIN eligible e ON e.tconst = t.tconst
  WHERE t.genre <> ''),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre
                 ORDER BY finalRating DESC NULLS LAST, tconst) AS INTEGER) AS rank
  FROM scored)
SELECT genre, rank, tconst, primaryTitle, originalTitle, finalRating
FROM numbered WHERE rank <= 10
"""
