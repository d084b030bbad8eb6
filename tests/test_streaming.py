"""Streaming the revision feed in several batches, with a restart in between."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators import revisions
from reelrank.streaming import feed

from tests import fixture
from tests.conftest import as_bag
from tests.feed_rows import FEED, at, feed_df


def _land(spark, folder, rows, name):
    feed_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    part = [f for f in os.listdir(os.path.join(folder, "staging", name)) if f.endswith(".parquet")][0]
    target = os.path.join(folder, "feed", f"{name}.parquet")
    os.rename(os.path.join(folder, "staging", name, part), target)
    # The file source takes files in modification-time order; space them apart.
    landed = len(os.listdir(os.path.join(folder, "feed")))
    os.utime(target, (1_700_000_000 + 60 * landed, 1_700_000_000 + 60 * landed))


@pytest.fixture
def feed_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "feed"))
    return scratch


def _run(start, spark, folder, *args):
    stream = feed.read_feed(spark, os.path.join(folder, "feed"), max_files_per_trigger=1)
    start(stream, *args).awaitTermination()


def test_current_ratings_survive_restart(spark, feed_folder):
    table, checkpoint = f"{feed_folder}/table", f"{feed_folder}/cp"
    _land(spark, feed_folder, FEED[:4], "part-1")
    _land(spark, feed_folder, FEED[4:8], "part-2")
    _run(feed.start_current_ratings, spark, feed_folder, table, checkpoint)
    _land(spark, feed_folder, FEED[8:], "part-3")
    _run(feed.start_current_ratings, spark, feed_folder, table, checkpoint)
    got = feed.read_current_ratings(spark, table).collect()
    assert as_bag(got) == as_bag(revisions.latest_ratings(feed_df(spark)).collect())
    assert len(os.listdir(table)) == 3  # one change-log folder per batch


def test_dedup_lands_each_row_once(spark, feed_folder):
    table, checkpoint = f"{feed_folder}/table", f"{feed_folder}/cp"
    _land(spark, feed_folder, FEED[:6], "part-1")
    _run(feed.start_dedup_revisions, spark, feed_folder, table, checkpoint)
    _land(spark, feed_folder, FEED[6:], "part-2")
    _run(feed.start_dedup_revisions, spark, feed_folder, table, checkpoint)
    _run(feed.start_dedup_revisions, spark, feed_folder, table, checkpoint)
    got = feed.read_landed_revisions(spark, table).collect()
    assert as_bag(got) == as_bag(feed_df(spark).distinct().collect())


def test_daily_votes(spark, feed_folder):
    landed, table = f"{feed_folder}/landed", f"{feed_folder}/table"
    _land(spark, feed_folder, FEED[:5], "part-1")
    _run(feed.start_dedup_revisions, spark, feed_folder, landed, f"{feed_folder}/cp-landing")
    feed.start_daily_votes(feed.read_landed_stream(spark, landed, 1), table, f"{feed_folder}/cp").awaitTermination()
    _land(spark, feed_folder, FEED[5:], "part-2")
    _run(feed.start_dedup_revisions, spark, feed_folder, landed, f"{feed_folder}/cp-landing")
    feed.start_daily_votes(feed.read_landed_stream(spark, landed, 1), table, f"{feed_folder}/cp").awaitTermination()
    got = {(r.tconst, str(r.day)): (r.max_votes, r.revisions, r.last_rating) for r in feed.read_daily_votes(spark, table).collect()}
    assert got == {
        ("a", "2026-01-01"): (700, 3, 7.5),
        ("b", "2026-01-01"): (510, 1, 6.0),
        ("c", "2026-01-01"): (90, 2, 8.0),
        ("e", "2026-01-02"): (600, 1, 5.0),
    }


def test_live_ranking_matches_batch_ranking(spark, feed_folder):
    titles = fixture.catalogue(spark)["title_basic"].union(
        spark.createDataFrame([("a", "movie", "A", "A"), ("b", "movie", "B", "B"), ("e", "movie", "E", "E")], fixture.catalogue(spark)["title_basic"].schema)
    )
    _land(spark, feed_folder, FEED[:6], "part-1")
    _land(spark, feed_folder, FEED[6:], "part-2")
    ranking_path, checkpoint = f"{feed_folder}/ranking", f"{feed_folder}/cp"
    _run(feed.start_top_titles, spark, feed_folder, titles, ranking_path, checkpoint)
    got = [(r.tconst, r.finalRating) for r in feed.read_ranking(spark, ranking_path).orderBy(F.desc("finalRating")).collect()]
    # Eligible current ratings: a 700, b 510, e 600; mean 1810 / 3.
    mean = 1810 / 3
    assert got == [("a", 700 / mean * 7.5), ("b", 510 / mean * 6.0), ("e", 600 / mean * 5.0)]


def test_hourly_votes_drop_rows_behind_the_watermark(spark, feed_folder):
    table, checkpoint = f"{feed_folder}/table", f"{feed_folder}/cp"
    # Made-up revisions of one title, one of them far behind event time.
    _land(spark, feed_folder, [("a", "7.0", "500", at(10), at(11)), ("a", "7.1", "520", at(200), at(201))], "part-1")
    _land(spark, feed_folder, [("a", "7.3", "530", at(210), at(211))], "part-2")
    # Captured at minute 30, arriving when the watermark is past 03:10: hour 0
    # is closed, so the row is dropped. (Spark judges lateness against the
    # watermark of the batch before, hence the batch in between.)
    _land(spark, feed_folder, [("a", "7.2", "650", at(30), at(230))], "part-3")
    _land(spark, feed_folder, [("a", "7.4", "540", at(400), at(401))], "part-4")
    _run(feed.start_hourly_votes, spark, feed_folder, table, checkpoint, "10 minutes")
    hours = {(r.tconst, r.hour_start.hour): (r.revisions, r.votes_gained, r.max_votes) for r in spark.read.parquet(table).collect()}
    assert hours[("a", 0)] == (1, 0, 500)
    assert hours[("a", 3)] == (2, 10, 530)


def test_parts_of_one_delivery_are_not_late(spark, feed_folder):
    from reelrank import jobs

    # Made-up revisions of one title; the parts of a delivery are written latest hour first.
    for hour in (9, 7, 5, 3, 1):
        _land(spark, feed_folder, [("a", "7.0", str(500 + hour), at(60 * hour), at(600))], f"part-{hour}")
    first = jobs.stream_hourly_votes(spark, f"{feed_folder}/feed", f"{feed_folder}/votes")
    assert sorted(row.hour_start.hour for row in first.collect()) == [1, 3, 5, 7]
    # The next delivery closes hour 9; what it brings for hour 2 is late.
    for hour in (12, 2):
        _land(spark, feed_folder, [("a", "7.0", str(500 + hour), at(60 * hour), at(800))], f"part-{hour}")
    second = jobs.stream_hourly_votes(spark, f"{feed_folder}/feed", f"{feed_folder}/votes")
    assert sorted(row.hour_start.hour for row in second.collect()) == [1, 3, 5, 7, 9]


def test_dedup_replay_lands_nothing_twice(spark, feed_folder):
    table = f"{feed_folder}/table"
    _land(spark, feed_folder, FEED[:6], "part-1")
    _land(spark, feed_folder, FEED[6:], "part-2")
    _run(feed.start_dedup_revisions, spark, feed_folder, table, f"{feed_folder}/cp-first")
    # A fresh checkpoint replays every batch against the landed table.
    _run(feed.start_dedup_revisions, spark, feed_folder, table, f"{feed_folder}/cp-replay")
    got = feed.read_landed_revisions(spark, table).collect()
    assert as_bag(got) == as_bag(feed_df(spark).distinct().collect())
    assert len(got) == len(FEED) - 2


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_hourly_votes_against_brute_force(spark, data_root, folder_name):
    from collections import defaultdict
    from datetime import timedelta

    from reelrank import jobs
    from reelrank.functions.numbers import decimal_number, whole_number

    folder = f"{data_root}/{folder_name}"
    got = {(r.tconst, r.hour_start): (r.revisions, r.votes_gained, r.max_votes) for r in jobs.stream_hourly_votes(spark, f"{folder}/rating_history.parquet").collect()}
    feed_rows = (
        spark.read.parquet(f"{folder}/rating_history.parquet")
        .select("tconst", whole_number("numVotes").alias("votes"), decimal_number("averageRating").alias("rating"), "captured_at")
        .collect()
    )
    # One batch holds the whole feed, so nothing is late; the final watermark
    # (latest capture minus one hour) closes every hour that ends before it.
    watermark = max(r.captured_at for r in feed_rows) - timedelta(hours=1)
    want = defaultdict(list)
    for r in set(feed_rows):
        if r.votes is None or r.rating is None:
            continue
        hour = r.captured_at.replace(minute=0, second=0, microsecond=0)
        if hour + timedelta(hours=1) > watermark:
            continue
        want[(r.tconst, hour)].append(r.votes)
    assert got == {k: (len(v), max(v) - min(v), max(v)) for k, v in want.items()}


def test_landing_releases_its_cached_batches(spark, feed_folder):
    _land(spark, feed_folder, FEED[:6], "part-1")
    _land(spark, feed_folder, FEED[6:], "part-2")
    _run(feed.start_dedup_revisions, spark, feed_folder, f"{feed_folder}/table", f"{feed_folder}/cp")
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_empty_feed_gives_empty_tables(spark, feed_folder):
    _land(spark, feed_folder, [], "part-1")
    _run(feed.start_current_ratings, spark, feed_folder, f"{feed_folder}/current", f"{feed_folder}/cp1")
    _run(feed.start_dedup_revisions, spark, feed_folder, f"{feed_folder}/landed", f"{feed_folder}/cp2")
    current = feed.read_current_ratings(spark, f"{feed_folder}/current")
    landed = feed.read_landed_revisions(spark, f"{feed_folder}/landed")
    daily = feed.read_daily_votes(spark, f"{feed_folder}/daily")
    assert current.collect() == [] and landed.collect() == [] and daily.collect() == []
    assert current.columns == ["tconst", "averageRating", "numVotes", "captured_at"]
    assert dict(daily.dtypes)["day"] == "date"


def test_live_ranking_survives_a_restart(spark, feed_folder):
    from reelrank.operators.ranking import top_titles

    # Made-up titles for the made-up feed's ids.
    titles = spark.createDataFrame(
        [("a", "movie", "A", "A"), ("b", "movie", "B", "B"), ("c", "movie", "C", "C"), ("e", "movie", "E", "E")],
        "tconst string, titleType string, primaryTitle string, originalTitle string",
    )
    ranking_path, checkpoint = f"{feed_folder}/ranking", f"{feed_folder}/cp"
    _land(spark, feed_folder, FEED[:4], "part-1")
    _run(feed.start_top_titles, spark, feed_folder, titles, ranking_path, checkpoint)
    _land(spark, feed_folder, FEED[4:], "part-2")
    _run(feed.start_top_titles, spark, feed_folder, titles, ranking_path, checkpoint)
    want = top_titles(titles, revisions.latest_ratings(feed_df(spark)).select("tconst", "averageRating", "numVotes"))
    assert sorted(map(tuple, feed.read_ranking(spark, ranking_path).collect())) == sorted(map(tuple, want.collect()))


def test_newest_ranking_wins_even_when_empty(spark, scratch):
    path = os.path.join(scratch, "ranking")
    rows = spark.createDataFrame([("a", "A", "A", 1.0)], feed.RANKING_SCHEMA)
    rows.write.parquet(f"{path}/batch_id=3")
    rows.limit(0).write.parquet(f"{path}/batch_id=12")
    assert feed.read_ranking(spark, path).collect() == []
    rows.write.parquet(f"{path}/batch_id=20")
    assert [r.tconst for r in feed.read_ranking(spark, path).collect()] == ["a"]


def test_crash_after_write_replays_the_batch_once(spark, feed_folder, monkeypatch):
    table, checkpoint = f"{feed_folder}/table", f"{feed_folder}/cp"
    _land(spark, feed_folder, FEED[:4], "part-1")
    _land(spark, feed_folder, FEED[4:8], "part-2")
    _land(spark, feed_folder, FEED[8:], "part-3")
    real = feed._change_log_writer
    crashed = []

    def crashing(path):
        write = real(path)

        def write_then_crash(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                raise RuntimeError("simulated crash after the batch was written")

        return write_then_crash

    monkeypatch.setattr(feed, "_change_log_writer", crashing)
    with pytest.raises(Exception):
        _run(feed.start_current_ratings, spark, feed_folder, table, checkpoint)
    assert crashed == [1]
    _run(feed.start_current_ratings, spark, feed_folder, table, checkpoint)
    got = feed.read_current_ratings(spark, table).collect()
    assert as_bag(got) == as_bag(revisions.latest_ratings(feed_df(spark)).collect())


def test_feed_in_a_folder_gives_what_one_file_gives(spark, data_root, scratch):
    from reelrank import jobs

    one = spark.read.parquet(f"{data_root}/sf0.001/rating_history.parquet")
    one.repartition(3).write.parquet(f"{scratch}/rating_history.parquet")
    one.limit(0).write.parquet(f"{scratch}/empty/rating_history.parquet")
    for job in (jobs.stream_current_ratings, jobs.stream_daily_votes):
        want = as_bag(job(spark, f"{data_root}/sf0.001").collect())
        assert want and as_bag(job(spark, scratch).collect()) == want
        assert job(spark, f"{scratch}/empty").count() == 0
