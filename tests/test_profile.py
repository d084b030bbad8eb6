"""Profiles: approximate counts within bounds, exact sweeps and feed lateness."""

import math

import pytest

from reelrank import jobs
from reelrank.operators import filters, profile

from tests.conftest import duck, make_df
from tests.feed_rows import feed_df


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_people_estimates_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r.category: (r.people_estimate, r.credit_rows) for r in jobs.approx_people_per_category(spark, folder).collect()}
    exact = duck(folder).sql(profile.APPROX_PEOPLE_PER_CATEGORY_EXACT_SQL).fetchall()
    assert set(got) == {category for category, _, _ in exact}
    for category, people, rows in exact:
        estimate, credit_rows = got[category]
        assert credit_rows == rows
        if people < 100:
            assert estimate == people
        else:
            assert abs(estimate - people) <= 0.05 * people


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_vote_quantiles_within_rank_slack(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    votes = sorted(r.numVotes for r in jobs.cast_ratings(spark, folder).collect() if r.numVotes is not None)
    n = len(votes)
    rows = jobs.approx_vote_quantiles(spark, folder).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for row in rows:
        target = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, v in enumerate(votes) if v == row.votes]
        assert ranks, "the value must be one of the votes"
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_late_arrivals_on_made_up_feed(spark):
    rows = {str(r.day): tuple(r)[1:] for r in profile.late_arrivals_by_day(feed_df(spark)).collect()}
    # Day 1: 11 rows, one of them captured at minute 30 and loaded at minute
    # 1800 (late by 29.5 hours); two redelivered copies.
    assert rows["2026-01-01"] == (11, 1, 1770 * 60, 2)
    assert rows["2026-01-02"] == (1, 0, 60, 0)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_capture_days_are_utc_in_any_session_zone(spark, small_dir, zone):
    want = duck(small_dir).sql(profile.LATE_ARRIVALS_BY_DAY_SQL).fetchall()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = jobs.late_arrivals_by_day(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_decades_of_odd_numbers(spark):
    # Made-up rows: a huge rating, many decimals, a year with a line break.
    titles = make_df(spark, [("a", "movie", "1994"), ("b", "movie", " 1999 "), ("c", "movie", "1999\n"), ("d", None, None)], ["tconst", "titleType", "startYear"])
    ratings = make_df(
        spark,
        [("a", "9999999999999", "5"), ("b", "7.1234567", None), ("c", "7.1234567", "2"), ("d", "7,3", "1,204"), ("d", None, "3")],
        ["tconst", "averageRating", "numVotes"],
    )
    found = {(r.decade, r.titleType): tuple(r)[2:] for r in profile.ratings_by_decade(titles, filters.cast_ratings(ratings)).collect()}
    assert found == {
        (1990, "movie"): (2, (9999999999999 + 7.1234567) / 2, 5),
        (None, "movie"): (1, 7.1234567, 2),
        (None, None): (2, None, 3),
    }
