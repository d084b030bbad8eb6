"""Properties of the ranking and its enrichment on the catalogue tables."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import enrich, filters, ranking
from reelrank.sources.catalogue import load_table

from tests.conftest import as_bag


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    return {t: load_table(spark, folder, t) for t in ("title_basic", "title_rating", "title_akas", "title_principal", "name_basic")}


def _shuffled(df, partitions):
    return df.withColumn("_k", F.rand(7)).repartition(partitions).sortWithinPartitions("_k").drop("_k")


def test_input_order_and_partitioning_change_nothing(tables):
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    base = ranking.top_titles(titles, ratings).collect()
    for partitions in (1, 3, 13):
        again = ranking.top_titles(_shuffled(titles, partitions), filters.cast_ratings(_shuffled(tables["title_rating"], partitions))).collect()
        assert [tuple(r) for r in again] == [tuple(r) for r in base]


def test_top_n_is_a_prefix_of_top_n_plus_one(tables):
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    longer = [tuple(r) for r in ranking.top_titles(titles, ratings, top_n=21).collect()]
    for n in (0, 1, 5, 10, 20):
        assert [tuple(r) for r in ranking.top_titles(titles, ratings, top_n=n).collect()] == longer[:n]


def test_large_ranking_starts_with_the_top_ten(tables):
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    top = [tuple(r) for r in ranking.top_titles(titles, ratings).collect()]
    large = ranking.ranked_titles(titles, ratings, 10_000).collect()
    assert [r.rank for r in large] == list(range(1, len(large) + 1))
    assert [tuple(r)[1:] for r in large[:10]] == top


def test_enrichment_ids_come_from_the_ranking(tables):
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    top = ranking.top_titles(titles, ratings)
    ids = {r.tconst for r in top.collect()}
    alt = enrich.alternate_titles(top, tables["title_akas"]).collect()
    people = enrich.credited_people(top, tables["title_principal"], tables["name_basic"]).collect()
    assert {r.titleId for r in alt} <= ids and {r.tconst for r in people} <= ids
    assert all(r.titleList == sorted(set(r.titleList)) for r in alt)
    assert all(r.personList == sorted(set(r.personList)) for r in people)


def test_unbounded_and_bounded_enrichment_agree(tables):
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    top = ranking.top_titles(titles, ratings)
    bounded = enrich.credited_people(top, tables["title_principal"], tables["name_basic"], write_credits=True)
    unbounded = enrich.credited_people(top, tables["title_principal"], tables["name_basic"])
    assert as_bag(bounded.collect()) == as_bag(unbounded.collect())


def test_building_the_ranking_starts_no_job(spark, tables):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    titles, ratings = tables["title_basic"], filters.cast_ratings(tables["title_rating"])
    top = ranking.top_titles(titles, ratings)
    enrich.alternate_titles(top, tables["title_akas"])
    ranking.top_titles_by_type(titles, ratings)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_jobs_take_their_parameters(spark, data_root):
    from reelrank import jobs

    folder = f"{data_root}/sf0.001"
    assert len(jobs.top_titles(spark, folder, top_n=3).collect()) == 3
    wide = [tuple(r) for r in jobs.top_titles(spark, folder, top_n=20, minimum_votes=100).collect()]
    assert len(wide) == 20 and wide != [tuple(r) for r in jobs.top_titles(spark, folder, top_n=20).collect()]
    ids = {r.tconst for r in jobs.top_titles(spark, folder, top_n=3).collect()}
    assert {r.tconst for r in jobs.credited_people(spark, folder, top_n=3).collect()} <= ids
