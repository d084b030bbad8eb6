"""Catalogue jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the catalogue's
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame at the job's default parameters. Most return lazy plans; jobs that
write as they go (feed validation and merging, streams, graph rounds, the
credits of the top ten) write under ``spark.checkpoint.dir`` when called and
return a DataFrame over what they wrote. They are the entry points a
scheduler or notebook calls; the operators they compose live in
:mod:`reelrank.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.operators import (
    careers,
    charts,
    compaction,
    crew,
    documents,
    enrich,
    filters,
    graph,
    partnerships,
    prediction,
    profile,
    quality,
    ranking,
    revisions,
    seasons,
)
from reelrank.session import materialize, scratch_path
from reelrank.sources.catalogue import load_table, load_tables
from reelrank.sources.sinks import preview_rows
from reelrank.streaming import feed

# The report's default parameters: rank the 10 best titles of type movie
# among ratings with at least 500 votes.
TOP_N = 10
MINIMUM_VOTES = 500
TITLE_TYPE = "movie"
# The person whose collaboration distances the separation job measures.
SEPARATION_SOURCE = "nm0000000001"
FEED_FILE = "rating_history.parquet"


def _ranking_inputs(spark: SparkSession, folder: str):
    titles = load_table(spark, folder, "title_basic")
    ratings = filters.cast_ratings(load_table(spark, folder, "title_rating"))
    return titles, ratings


def _top(spark: SparkSession, folder: str, top_n: int = TOP_N, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.top_titles(titles, ratings, top_n, minimum_votes, TITLE_TYPE)


def _scored(spark: SparkSession, folder: str, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.score_titles(titles, ratings, minimum_votes, TITLE_TYPE)


# Filters and typing


def filter_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose type is exactly ``movie``, all columns, repeats kept."""
    return filters.filter_title_type(load_table(spark, folder, "title_basic"), TITLE_TYPE)


def filter_minimum_votes(spark: SparkSession, folder: str, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    """Typed ratings with at least ``minimum_votes`` (500) votes."""
    typed = filters.cast_ratings(load_table(spark, folder, "title_rating"))
    return filters.filter_minimum_votes(typed, minimum_votes)


def filter_credit_category(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of actors, actresses, directors and producers, all columns."""
    return filters.filter_credit_category(load_table(spark, folder, "title_principal"), CREDIT_CATEGORIES)


def cast_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its numbers read, unreadable text as null."""
    return filters.cast_ratings(load_table(spark, folder, "title_rating"))


# Ranking


def mean_votes(spark: SparkSession, folder: str, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    """The mean votes of the eligible ratings and how many there are."""
    return ranking.mean_votes(cast_ratings(spark, folder), minimum_votes)


def join_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row attached to each movie row it rates, no threshold."""
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.join_title_ratings(titles, ratings, TITLE_TYPE)


def score_titles(spark: SparkSession, folder: str, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    """Every movie paired with an eligible rating and its score, unranked."""
    return _scored(spark, folder, minimum_votes)


def top_titles(
    spark: SparkSession, folder: str, top_n: int = TOP_N, minimum_votes: int = MINIMUM_VOTES
) -> DataFrame:
    """The ``top_n`` (10) best movies by vote-weighted rating."""
    return _top(spark, folder, top_n, minimum_votes)


def top_titles_large_n(spark: SparkSession, folder: str, top_n: int = 10_000) -> DataFrame:
    """The ``top_n`` (10,000) best movies, numbered by rank."""
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.ranked_titles(titles, ratings, top_n, MINIMUM_VOTES, TITLE_TYPE)


def top_titles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best titles of every title type, with one global mean."""
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.top_titles_by_type(titles, ratings, TOP_N, MINIMUM_VOTES)


def top_titles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best movies of every genre, with one global mean."""
    titles, ratings = _ranking_inputs(spark, folder)
    return ranking.top_titles_by_genre(titles, ratings, TOP_N, MINIMUM_VOTES, TITLE_TYPE)


# Enrichment of the top ten


def join_ranked_akas(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the top ten movies paired with each of its alternate-title rows."""
    return enrich.join_ranked_akas(_top(spark, folder), load_table(spark, folder, "title_akas"))


def alternate_titles(
    spark: SparkSession, folder: str, top_n: int = TOP_N, minimum_votes: int = MINIMUM_VOTES
) -> DataFrame:
    """Distinct alternate titles of each of the top ten movies."""
    top = _top(spark, folder, top_n, minimum_votes)
    return enrich.alternate_titles(top, load_table(spark, folder, "title_akas"))


def join_ranked_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying credits of the top ten movies."""
    credits = load_table(spark, folder, "title_principal")
    return enrich.join_ranked_credits(_top(spark, folder), credits, CREDIT_CATEGORIES)


def join_credit_names(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying credits of the top ten movies resolved to names."""
    credits = load_table(spark, folder, "title_principal")
    names = load_table(spark, folder, "name_basic")
    return enrich.named_ranked_credits(_top(spark, folder), credits, names, CREDIT_CATEGORIES, write_credits=True)


def credited_people(
    spark: SparkSession, folder: str, top_n: int = TOP_N, minimum_votes: int = MINIMUM_VOTES
) -> DataFrame:
    """Distinct names credited on each of the top ten movies."""
    credits = load_table(spark, folder, "title_principal")
    names = load_table(spark, folder, "name_basic")
    top = _top(spark, folder, top_n, minimum_votes)
    return enrich.credited_people(top, credits, names, CREDIT_CATEGORIES, write_credits=True)


def most_credited(
    spark: SparkSession,
    folder: str,
    top_n: int = TOP_N,
    minimum_votes: int = MINIMUM_VOTES,
    people: int = 10,
) -> DataFrame:
    """The ten people credited on the most of the top ten movies."""
    credits = load_table(spark, folder, "title_principal")
    names = load_table(spark, folder, "name_basic")
    top = _top(spark, folder, top_n, minimum_votes)
    return enrich.most_credited(top, credits, names, people, CREDIT_CATEGORIES, write_credits=True)


# Enrichment of every eligible movie


def all_alternate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alternate titles of every movie with an eligible rating."""
    return enrich.alternate_titles(_scored(spark, folder), load_table(spark, folder, "title_akas"))


def all_credited_people(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct credited names of every movie with an eligible rating."""
    credits = load_table(spark, folder, "title_principal")
    names = load_table(spark, folder, "name_basic")
    return enrich.credited_people(_scored(spark, folder), credits, names, CREDIT_CATEGORIES)


def most_credited_all(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred people credited on the most eligible movies."""
    credits = load_table(spark, folder, "title_principal")
    names = load_table(spark, folder, "name_basic")
    return enrich.most_credited(_scored(spark, folder), credits, names, 100, CREDIT_CATEGORIES)


def preview_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The console preview of the top-25 ranking: 20 rows, cells cut to 20 characters."""
    return preview_rows(_top(spark, folder, 25), ranking.rank_order(), n=20, width=20)


# Data quality and profiles


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids repeated in the tables meant to hold one row per id."""
    titles, ratings, names = (load_table(spark, folder, t) for t in ("title_basic", "title_rating", "name_basic"))
    return quality.duplicate_keys_report(titles, ratings, names)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References to titles or people with no row of their own."""
    tables = [
        load_table(spark, folder, t)
        for t in ("title_basic", "title_rating", "title_akas", "title_principal", "name_basic")
    ]
    return quality.orphan_references(*tables)


def known_for_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Titles people are known for but hold no credit on."""
    titles, credits, names = (load_table(spark, folder, t) for t in ("title_basic", "title_principal", "name_basic"))
    return quality.known_for_consistency(titles, credits, names)


def credit_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per stored category spelling, and whether the exact filter keeps it."""
    return quality.credit_category_profile(load_table(spark, folder, "title_principal"), CREDIT_CATEGORIES)


def approx_people_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per credit category."""
    return profile.approx_people_per_category(load_table(spark, folder, "title_principal"))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate vote-count quantiles, to choose a vote threshold."""
    return profile.approx_vote_quantiles(cast_ratings(spark, folder))


def vote_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, movies and mean votes that several vote thresholds would keep."""
    titles, ratings = _ranking_inputs(spark, folder)
    return profile.vote_threshold_sweep(titles, ratings)


def ratings_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and vote totals per decade and title type."""
    return profile.ratings_by_decade(load_table(spark, folder, "title_basic"), cast_ratings(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture day of the revision feed: late rows, worst delay, redeliveries."""
    return profile.late_arrivals_by_day(load_table(spark, folder, "rating_history"))


# The revision feed as batch jobs


def validate_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a rejection reason; valid and rejected rows are saved apart."""
    out = scratch_path(spark, "validated-feed")
    history = load_table(spark, folder, "rating_history")
    return revisions.split_rating_history(spark, history, f"{out}/clean", f"{out}/quarantine")


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's newest valid revision from the feed."""
    return revisions.latest_ratings(load_table(spark, folder, "rating_history"))


def merge_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table with the feed's current ratings upserted, as saved."""
    history = load_table(spark, folder, "rating_history")
    return revisions.write_merged_ratings(
        spark, cast_ratings(spark, folder), history, scratch_path(spark, "merged-ratings")
    )


def refreshed_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten re-ranked after merging the feed into the ratings."""
    titles, ratings = _ranking_inputs(spark, folder)
    history = load_table(spark, folder, "rating_history")
    out = scratch_path(spark, "refreshed-ranking")
    return revisions.refresh_top_titles(
        spark, titles, ratings, history, f"{out}/ratings", f"{out}/top_titles",
        TOP_N, MINIMUM_VOTES, TITLE_TYPE,
    )


def compact_current_ratings(spark: SparkSession, log: str, table: str, batch_column: str = "batch_id") -> DataFrame:
    """Fold a log's new rating batches into the table of current ratings and return it as stored."""
    compaction.compact_ratings(spark, log, table, batch_column)
    stored = compaction.read_compact_ratings(spark, table)
    if stored is None:
        return spark.createDataFrame([], feed.CURRENT_RATINGS_SCHEMA)
    return stored.select(*feed.CURRENT_RATINGS_SCHEMA.fieldNames())


def monthly_movie_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten movies at the end of every month, saved by month."""
    titles, history = load_tables(spark, folder, "title_basic", "rating_history")
    return charts.write_monthly_charts(
        spark, titles, history, scratch_path(spark, "monthly-charts"), TOP_N, MINIMUM_VOTES, TITLE_TYPE
    )


def rating_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The periods during which each title's rating held, as saved."""
    return materialize(spark, revisions.rating_timeline(load_table(spark, folder, "rating_history")), "rating-timeline")


# Titles and people as a whole


def complete_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and writers from crew lists and credits together, as saved."""
    combined = crew.complete_credits(*load_tables(spark, folder, "title_crew", "title_principal", "name_basic"))
    return materialize(spark, combined, "complete-credits")


def season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' ratings by season, next to the season before."""
    episodes, titles, ratings = load_tables(spark, folder, "title_episode", "title_basic", "title_rating")
    return seasons.season_ratings(episodes, titles, filters.cast_ratings(ratings))


def title_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per title, saved as lines of JSON."""
    titles, ratings, *rest = load_tables(spark, folder, "title_basic", "title_rating", "title_akas", "title_principal", "name_basic")
    built = documents.title_documents(titles, filters.cast_ratings(ratings), *rest)
    return documents.write_documents(spark, built, scratch_path(spark, "title-documents"))


def people_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Every credited person's titles, years, categories and mean rating."""
    titles, ratings, credits, names = load_tables(spark, folder, "title_basic", "title_rating", "title_principal", "name_basic")
    return careers.people_careers(titles, filters.cast_ratings(ratings), credits, names)


def predict_missing_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """A rating for every movie without one, and for a tenth of the rated ones as a test.

    The model and its errors on that tenth are saved.
    """
    titles, ratings, credits = load_tables(spark, folder, "title_basic", "title_rating", "title_principal")
    out = scratch_path(spark, "rating-model")
    answers, errors = prediction.predict_missing_ratings(
        spark, titles, filters.cast_ratings(ratings), credits, F.col("tconst").endswith("7"), f"{out}/model", TITLE_TYPE
    )
    report = spark.createDataFrame(sorted(errors.items()), "answer string, mean_squared_error double")
    report.coalesce(1).write.json(f"{out}/errors")
    return answers


# Collaboration graph


def frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred pairs of people credited together on the most eligible movies."""
    titles, ratings, credits, names = load_tables(spark, folder, "title_basic", "title_rating", "title_principal", "name_basic")
    return partnerships.frequent_collaborators(spark, titles, filters.cast_ratings(ratings), credits, names)


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-title distance from one person to everyone reachable."""
    credits = load_table(spark, folder, "title_principal")
    return graph.degrees_of_separation(spark, credits, SEPARATION_SOURCE, CREDIT_CATEGORIES)


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected circles of collaborators and their sizes."""
    return graph.collaboration_components(spark, load_table(spark, folder, "title_principal"), CREDIT_CATEGORIES)


# The revision feed as streams; each run consumes the whole feed and stops.


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    out = scratch_path(spark, name)
    return f"{out}/table", f"{out}/checkpoint"


def stream_dedup_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as a stream with every redelivered copy dropped."""
    table, checkpoint = _stream_folders(spark, "deduplicated-feed")
    feed.start_dedup_revisions(feed.read_feed(spark, f"{folder}/{FEED_FILE}"), table, checkpoint).awaitTermination()
    return feed.read_landed_revisions(spark, table)


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """A table of each title's current rating, kept up to date from the feed as a stream.

    The stream logs what each micro-batch changed, and the log is folded into
    the table that is returned.
    """
    log, checkpoint = _stream_folders(spark, "current-ratings")
    feed.start_current_ratings(feed.read_feed(spark, f"{folder}/{FEED_FILE}"), log, checkpoint).awaitTermination()
    return compact_current_ratings(spark, log, scratch_path(spark, "compact-ratings"))


def stream_daily_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and capture day: largest votes, revisions and the day's last rating.

    The feed is landed without copies first; a second stream aggregates the
    landed rows.
    """
    landed, landing_checkpoint = _stream_folders(spark, "deduplicated-feed")
    feed.start_dedup_revisions(feed.read_feed(spark, f"{folder}/{FEED_FILE}"), landed, landing_checkpoint).awaitTermination()
    table, checkpoint = _stream_folders(spark, "daily-votes")
    feed.start_daily_votes(feed.read_landed_stream(spark, landed), table, checkpoint).awaitTermination()
    return feed.read_daily_votes(spark, table)


def stream_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten re-ranked as revisions stream in, after the whole feed."""
    table, checkpoint = _stream_folders(spark, "live-ranking")
    titles = load_table(spark, folder, "title_basic")
    feed.start_top_titles(
        feed.read_feed(spark, f"{folder}/{FEED_FILE}"), titles, table, checkpoint, TOP_N, MINIMUM_VOTES, TITLE_TYPE
    ).awaitTermination()
    return feed.read_ranking(spark, table)


def stream_hourly_votes(spark: SparkSession, arrivals: str, out: str | None = None) -> DataFrame:
    """Hourly votes per title from a folder of feed files.

    All files that arrived since the last run on ``out`` are one micro-batch,
    because the parts of one delivery are written in any order. Rows that
    arrive too late behind the event time of earlier runs are dropped.
    """
    out = out or scratch_path(spark, "hourly-votes")
    table = f"{out}/table"
    feed.start_hourly_votes(feed.read_feed(spark, arrivals), table, f"{out}/checkpoint").awaitTermination()
    return feed.read_table(spark, table, feed.HOURLY_VOTES_SCHEMA)
