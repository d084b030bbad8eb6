"""Profiles that help choose parameters and watch the revision feed.

Approximate statistics use mergeable sketches (HyperLogLog for distinct
people, a quantile summary for vote counts), so each partition builds a small
summary and only summaries cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import digits_int, utc_day
from reelrank.operators.filters import filter_title_type
from reelrank.operators.ranking import TYPED_RATINGS_SQL

# Sketch size for distinct counts: 2^14 registers, about 0.8% standard error.
HLL_LOG2_REGISTERS = 14
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DEFAULT_THRESHOLDS = (100, 500, 1000, 5000, 10000)


def approx_people_per_category(credits: DataFrame) -> DataFrame:
    """Per non-null category, an HLL estimate of distinct people and the exact row count.

    The sketch counts exactly while it holds few distinct values, so small
    categories get exact counts.
    """
    return (
        credits.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("nconst", HLL_LOG2_REGISTERS)).alias("people_estimate"),
            F.count(F.lit(1)).alias("credit_rows"),
        )
    )


def approx_vote_quantiles(
    typed_ratings: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Approximate quantiles of non-null vote counts, one row per quantile.

    Each returned value is one of the vote counts; its rank is off by at most
    n / ``QUANTILE_ACCURACY``.
    """
    qs = [float(q) for q in quantiles]
    summary = typed_ratings.where(F.col("numVotes").isNotNull()).agg(
        F.percentile_approx("numVotes", qs, QUANTILE_ACCURACY).alias("votes")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("votes").alias("votes"))
    return summary.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("votes").cast("bigint")
    )


def ratings_by_decade(titles: DataFrame, typed_ratings: DataFrame) -> DataFrame:
    """Ratings, their mean and their votes per decade of ``startYear`` and ``titleType``.

    Every pair of a title row and a rating row counts, repeats included. A
    year that is not all digits gives the null decade; unreadable ratings and
    votes are left out of the mean and the total, each for itself.
    """
    decade = (F.floor(digits_int("startYear") / 10) * 10).cast("int")
    pairs = titles.select("tconst", decade.alias("decade"), "titleType").join(typed_ratings, "tconst")
    return pairs.groupBy("decade", "titleType").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("averageRating").alias("mean_rating"),
        F.sum("numVotes").alias("total_votes"),
    )


def vote_threshold_sweep(
    titles: DataFrame,
    typed_ratings: DataFrame,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    title_type: str = "movie",
) -> DataFrame:
    """For each threshold: eligible rating rows, their mean votes, and movie pairs.

    The titles are counted per id first, every rating row above the lowest
    threshold is joined to its movie-row count once, and a single aggregation
    evaluates all thresholds together.
    """
    levels = sorted({int(t) for t in thresholds})
    movie_rows = filter_title_type(titles, title_type).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("movie_rows")
    )
    rated = (
        typed_ratings.where(F.col("numVotes") >= levels[0])
        .select("tconst", "numVotes")
        .join(movie_rows, "tconst", "left")
        .select("numVotes", F.coalesce("movie_rows", F.lit(0)).alias("movie_rows"))
    )
    aggregates = []
    for i, level in enumerate(levels):
        passes = F.col("numVotes") >= level
        aggregates += [
            F.count(F.when(passes, F.lit(1))).alias(f"rows_{i}"),
            F.avg(F.when(passes, F.col("numVotes").cast("double"))).alias(f"mean_{i}"),
            F.coalesce(F.sum(F.when(passes, F.col("movie_rows"))), F.lit(0)).cast("bigint").alias(f"pairs_{i}"),
        ]
    totals = rated.agg(*aggregates)
    rows = F.array(
        *[
            F.struct(
                F.lit(level).cast("bigint").alias("threshold"),
                F.col(f"rows_{i}").alias("eligible_rows"),
                F.col(f"mean_{i}").alias("mean_votes"),
                F.col(f"pairs_{i}").alias("movie_pairs"),
            )
            for i, level in enumerate(levels)
        ]
    )
    return totals.select(F.inline(rows))


def late_arrivals_by_day(history: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC capture day: rows, late rows, worst delay and redelivered copies.

    A row is late when it arrived more than ``late_after_seconds`` after its
    capture. Exact copies are collapsed with their multiplicity first, which
    also yields the redelivery count (a row seen k times adds k - 1).
    """
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("captured_at")
    per_row = copies.select(
        utc_day("captured_at").alias("day"),
        "copies",
        (delay_us > late_after_seconds * 1_000_000).alias("late"),
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )
    return per_row.groupBy("day").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("copies"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
    )


# Reference SQL (DuckDB) for the exactly defined profiles.
VOTE_THRESHOLD_SWEEP_SQL = """
WITH typed AS (
  SELECT tconst,
         CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(numVotes) AS BIGINT) END AS numVotes
  FROM title_rating),
levels(threshold) AS (VALUES (100), (500), (1000), (5000), (10000)),
movies AS (SELECT tconst, count(*) AS n FROM title_basic WHERE titleType = 'movie' GROUP BY tconst)
SELECT CAST(l.threshold AS BIGINT) AS threshold,
       (SELECT count(*) FROM typed r WHERE r.numVotes >= l.threshold) AS eligible_rows,
       (SELECT avg(CAST(numVotes AS DOUBLE)) FROM typed r WHERE r.numVotes >= l.threshold) AS mean_votes,
       (SELECT coalesce(sum(m.n), 0) FROM typed r JOIN movies m ON m.tconst = r.tconst
         WHERE r.numVotes >= l.threshold) AS movie_pairs
FROM levels l
"""

LATE_ARRIVALS_BY_DAY_SQL = """
WITH copies AS (
  SELECT captured_at, loaded_at, count(*) AS k
  FROM rating_history GROUP BY tconst, averageRating, numVotes, captured_at, loaded_at)
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day,
       sum(k) AS rows,
       coalesce(sum(k) FILTER (WHERE epoch_us(loaded_at) - epoch_us(captured_at) > 3600000000), 0) AS late_rows,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(captured_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds,
       sum(k - 1) AS redelivered
FROM copies GROUP BY 1
"""

APPROX_PEOPLE_PER_CATEGORY_EXACT_SQL = """
SELECT category, count(DISTINCT nconst) AS people, count(*) AS credit_rows
FROM title_principal WHERE category IS NOT NULL GROUP BY category
"""

RATINGS_BY_DECADE_SQL = f"""
WITH rated AS ({TYPED_RATINGS_SQL})
SELECT CAST(CASE WHEN regexp_full_match(trim(b.startYear), '[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INT) // 10 * 10 END AS INT) AS decade,
       b.titleType, count(*) AS ratings, avg(r.averageRating) AS mean_rating, CAST(sum(r.numVotes) AS BIGINT) AS total_votes
FROM title_basic b JOIN rated r ON r.tconst = b.tconst
GROUP BY 1, 2
"""
