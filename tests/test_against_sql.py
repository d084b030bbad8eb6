"""Every job with reference SQL agrees with DuckDB on the small and odd catalogues."""

import pytest

from reelrank import jobs
from reelrank.operators import careers, charts, crew, documents, enrich, filters, partnerships, profile, quality, ranking, revisions, seasons
from reelrank.streaming import feed

from tests.conftest import as_bag, duck

CASES = [
    (jobs.filter_title_type, filters.FILTER_TITLE_TYPE_SQL),
    (jobs.filter_credit_category, filters.FILTER_CREDIT_CATEGORY_SQL),
    (jobs.filter_minimum_votes, ranking.FILTER_MINIMUM_VOTES_SQL),
    (jobs.cast_ratings, ranking.TYPED_RATINGS_SQL),
    (jobs.mean_votes, ranking.MEAN_VOTES_SQL),
    (jobs.join_title_ratings, ranking.JOIN_TITLE_RATINGS_SQL),
    (jobs.score_titles, ranking.SCORE_TITLES_SQL),
    (jobs.top_titles, ranking.TOP_TITLES_SQL),
    (jobs.top_titles_large_n, ranking.TOP_TITLES_LARGE_N_SQL),
    (jobs.top_titles_by_type, ranking.TOP_TITLES_BY_TYPE_SQL),
    (jobs.top_titles_by_genre, ranking.TOP_TITLES_BY_GENRE_SQL),
    (jobs.join_ranked_akas, enrich.JOIN_RANKED_AKAS_SQL),
    (jobs.alternate_titles, enrich.ALTERNATE_TITLES_SQL),
    (jobs.join_ranked_credits, enrich.JOIN_RANKED_CREDITS_SQL),
    (jobs.join_credit_names, enrich.JOIN_CREDIT_NAMES_SQL),
    (jobs.credited_people, enrich.CREDITED_PEOPLE_SQL),
    (jobs.most_credited, enrich.MOST_CREDITED_SQL),
    (jobs.all_alternate_titles, enrich.ALL_ALTERNATE_TITLES_SQL),
    (jobs.all_credited_people, enrich.ALL_CREDITED_PEOPLE_SQL),
    (jobs.most_credited_all, enrich.MOST_CREDITED_ALL_SQL),
    (jobs.duplicate_keys_report, quality.DUPLICATE_KEYS_REPORT_SQL),
    (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (jobs.credit_category_profile, quality.CREDIT_CATEGORY_PROFILE_SQL),
    (jobs.known_for_consistency, quality.KNOWN_FOR_CONSISTENCY_SQL),
    (jobs.vote_threshold_sweep, profile.VOTE_THRESHOLD_SWEEP_SQL),
    (jobs.late_arrivals_by_day, profile.LATE_ARRIVALS_BY_DAY_SQL),
    (jobs.rating_timeline, revisions.RATING_TIMELINE_SQL),
    (jobs.complete_credits, crew.COMPLETE_CREDITS_SQL),
    (jobs.title_documents, documents.TITLE_DOCUMENTS_SQL),
    (jobs.monthly_movie_charts, charts.MONTHLY_MOVIE_CHARTS_SQL),
    (jobs.frequent_collaborators, partnerships.FREQUENT_COLLABORATORS_SQL),
    (jobs.validate_rating_history, revisions.VALIDATE_RATING_HISTORY_SQL),
    (jobs.latest_ratings, revisions.LATEST_RATINGS_SQL),
    (jobs.merge_rating_history, revisions.MERGE_RATING_HISTORY_SQL),
    (jobs.refreshed_top_titles, revisions.REFRESHED_TOP_TITLES_SQL),
    (jobs.stream_current_ratings, feed.STREAM_CURRENT_RATINGS_SQL),
    (jobs.stream_dedup_revisions, feed.STREAM_DEDUP_REVISIONS_SQL),
    (jobs.stream_daily_votes, feed.STREAM_DAILY_VOTES_SQL),
    (jobs.stream_top_titles, feed.STREAM_TOP_TITLES_SQL),
]

MEANS = [
    (jobs.ratings_by_decade, profile.RATINGS_BY_DECADE_SQL),
    (jobs.people_careers, careers.PEOPLE_CAREERS_SQL),
    (jobs.season_ratings, seasons.SEASON_RATINGS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = job(spark, folder).collect()
    want = duck(folder).sql(sql).fetchall()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MEANS, ids=[job.__name__ for job, _ in MEANS])
def test_means_match_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert as_bag(job(spark, folder).collect(), places=9) == as_bag(duck(folder).sql(sql).fetchall(), places=9)
