"""The vote-weighted ranking on the hand-made catalogue."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import filters, ranking

from tests import fixture
from tests.conftest import make_df


@pytest.fixture(scope="module")
def cat(spark):
    return fixture.catalogue(spark)


def _typed(cat):
    return filters.cast_ratings(cat["title_rating"])


def test_top_titles(cat):
    got = ranking.top_titles(cat["title_basic"], _typed(cat)).collect()
    assert [tuple(r) for r in got] == fixture.EXPECTED_TOP


def test_top_n_cuts_and_breaks_ties_by_id(cat):
    got = ranking.top_titles(cat["title_basic"], _typed(cat), top_n=2).collect()
    assert [r.tconst for r in got] == ["t1", "t2"]
    assert ranking.top_titles(cat["title_basic"], _typed(cat), top_n=0).collect() == []


def test_mean_covers_every_eligible_rating(cat):
    row = ranking.mean_votes(_typed(cat)).collect()[0]
    assert (row.mean_votes, row.eligible_rows) == (2000.0, 7)


def test_repeated_rating_rows_repeat_pairs(spark, cat):
    ratings = cat["title_rating"].unionByName(make_df(spark, [("t2", "9.0", "1000")], cat["title_rating"].columns))
    got = ranking.top_titles(cat["title_basic"], filters.cast_ratings(ratings)).collect()
    # The repeat moves the mean to 15000 / 8 = 1875 and t2 now takes two places.
    assert [r.tconst for r in got] == ["t1", "t2", "t2", "t8", "t3"]
    assert got[1].finalRating == 1000 / 1875 * 9.0


def test_no_eligible_rating_gives_no_rows(spark, cat):
    ratings = make_df(spark, [("t1", "8.0", "10"), ("t2", "NaN", "1,204")], ["tconst", "averageRating", "numVotes"])
    assert ranking.top_titles(cat["title_basic"], filters.cast_ratings(ratings)).collect() == []


def test_zero_mean_gives_null_scores(spark, cat):
    ratings = make_df(spark, [("t1", "8.0", "0"), ("t2", "9.0", "0")], ["tconst", "averageRating", "numVotes"])
    got = ranking.top_titles(cat["title_basic"], filters.cast_ratings(ratings), minimum_votes=0).collect()
    assert [(r.tconst, r.finalRating) for r in got] == [("t1", None), ("t2", None)]


def test_unreadable_rating_ranks_last(spark, cat):
    ratings = make_df(spark, [("t1", "NaN", "900"), ("t2", "5.0", "900")], ["tconst", "averageRating", "numVotes"])
    got = ranking.top_titles(cat["title_basic"], filters.cast_ratings(ratings)).collect()
    assert [(r.tconst, r.finalRating) for r in got] == [("t2", 5.0), ("t1", None)]


def test_score_titles_unlimited(cat):
    got = ranking.score_titles(cat["title_basic"], _typed(cat)).collect()
    assert sorted(tuple(r) for r in got) == sorted(fixture.EXPECTED_TOP)


def test_ranked_titles_numbers_rows(cat):
    got = ranking.ranked_titles(cat["title_basic"], _typed(cat), top_n=3).collect()
    assert [(r.rank, r.tconst) for r in got] == [(1, "t1"), (2, "t2"), (3, "t8")]


def test_top_titles_by_type(cat):
    got = ranking.top_titles_by_type(cat["title_basic"], _typed(cat), top_n=2).collect()
    assert sorted((r.titleType, r.rank, r.tconst, r.finalRating) for r in got) == [
        ("Movie", 1, "t7", 3.5),
        ("movie", 1, "t1", 8.0),
        ("movie", 2, "t2", 4.5),
        ("series", 1, "t4", 38.0),
    ]


def test_plan_is_a_top_k_with_one_scalar_subquery(cat):
    plan = ranking.top_titles(cat["title_basic"], _typed(cat))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Subquery" in plan
    assert "Python" not in plan and "BatchEval" not in plan


def test_per_type_cut_is_limited_before_the_shuffle(cat):
    df = ranking.top_titles_by_type(cat["title_basic"], _typed(cat))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_vote_threshold_is_numeric(spark, cat):
    ratings = make_df(spark, [("t1", "8.0", "60"), ("t2", "9.0", "1000")], ["tconst", "averageRating", "numVotes"])
    kept = filters.filter_minimum_votes(filters.cast_ratings(ratings), 500)
    assert [r.tconst for r in kept.collect()] == ["t2"]
    assert dict(kept.dtypes) == {"tconst": "string", "averageRating": "double", "numVotes": "bigint"}


def test_title_type_filter_is_exact(spark):
    titles = make_df(spark, [("a", "movie"), ("b", "Movie"), ("c", " movie"), ("d", "MOVIE"), ("e", None)], ["tconst", "titleType"])
    assert [r.tconst for r in filters.filter_title_type(titles).collect()] == ["a"]
    assert filters.filter_title_type(titles).where(F.col("tconst") == "b").count() == 0


def test_top_titles_by_genre(spark, cat):
    # Made-up genre lists: repeats, empty pieces and the missing marker.
    genres = {"t1": "Drama,Comedy,Drama", "t2": "Drama", "t3": "\\N", "t8": "Comedy,,", "t7": "Drama"}
    rows = [(t, ty, p, o, genres.get(t)) for t, ty, p, o in fixture.TITLES]
    titles = make_df(spark, rows, ["tconst", "titleType", "primaryTitle", "originalTitle", "genres"])
    got = ranking.top_titles_by_genre(titles, _typed(cat), top_n=2).collect()
    assert sorted((r.genre, r.rank, r.tconst) for r in got) == [
        ("Comedy", 1, "t1"), ("Comedy", 2, "t8"), ("Drama", 1, "t1"), ("Drama", 2, "t2"),
    ]
    plan = ranking.top_titles_by_genre(titles, _typed(cat))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_empty_inputs_give_empty_results(spark, cat):
    empty_titles = cat["title_basic"].limit(0)
    empty_ratings = filters.cast_ratings(cat["title_rating"].limit(0))
    assert ranking.top_titles(empty_titles, _typed(cat)).collect() == []
    assert ranking.top_titles(cat["title_basic"], empty_ratings).collect() == []
    assert ranking.mean_votes(empty_ratings).collect()[0].asDict() == {"mean_votes": None, "eligible_rows": 0}
    assert ranking.top_titles_by_type(empty_titles, empty_ratings).collect() == []
