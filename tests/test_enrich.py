"""Alternate titles, credited people and most credited on the hand-made catalogue."""

import pytest

from reelrank.operators import enrich, filters, ranking

from tests import fixture


@pytest.fixture(scope="module")
def cat(spark):
    return fixture.catalogue(spark)


@pytest.fixture(scope="module")
def top(cat):
    return ranking.top_titles(cat["title_basic"], filters.cast_ratings(cat["title_rating"]))


def test_alternate_titles(cat, top):
    got = enrich.alternate_titles(top, cat["title_akas"]).collect()
    assert sorted(tuple(r) for r in got) == [
        ("t1", "Alpha", ["Alfa", "Alpha", "alpha"]),
        ("t2", "Beta", []),
        ("t3", "Gamma", ["Gamma"]),
    ]


def test_credited_people_merge_namesakes(cat, top):
    got = enrich.credited_people(top, cat["title_principal"], cat["name_basic"]).collect()
    assert sorted(tuple(r) for r in got) == [("t1", ["Ari", "Bo"]), ("t2", ["Ari"]), ("t8", [])]


def test_most_credited_keeps_namesakes_apart(cat, top):
    got = enrich.most_credited(top, cat["title_principal"], cat["name_basic"]).collect()
    assert [tuple(r) for r in got] == [
        ("n1", "Ari", 2, 3),
        ("n2", "Bo", 1, 1),
        ("n3", "Bo", 1, 1),
        ("n5", None, 1, 1),
    ]


def test_join_steps_keep_repeats(cat, top):
    pairs = enrich.join_ranked_akas(top, cat["title_akas"]).collect()
    assert len(pairs) == 7  # five rows of t1 (a null title included), one of t2, one of t3
    credits = enrich.join_ranked_credits(top, cat["title_principal"]).collect()
    assert sorted(tuple(r) for r in credits) == [
        ("t1", "n1"), ("t1", "n1"), ("t1", "n2"), ("t1", "n3"), ("t2", "n1"), ("t2", "n9"), ("t8", "n5"),
    ]
    named = enrich.join_credit_names(enrich.join_ranked_credits(top, cat["title_principal"]), cat["name_basic"])
    assert sorted(tuple(r) for r in named.collect()) == [
        ("t1", "n1", "Ari"), ("t1", "n1", "Ari"), ("t1", "n2", "Bo"), ("t1", "n3", "Bo"),
        ("t2", "n1", "Ari"), ("t8", "n5", None),
    ]


def test_bounded_ranking_is_broadcast(cat, top):
    plan = enrich.alternate_titles(top, cat["title_akas"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ids_are_a_subset_of_the_ranking(cat, top):
    ranked = {r.tconst for r in top.collect()}
    alt = {r.titleId for r in enrich.alternate_titles(top, cat["title_akas"]).collect()}
    people = {r.tconst for r in enrich.credited_people(top, cat["title_principal"], cat["name_basic"]).collect()}
    assert alt <= ranked and people <= ranked
