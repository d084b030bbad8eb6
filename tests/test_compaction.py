"""Folding a log of rating batches, in any number of runs, gives the newest revision per title."""

import random

import pytest
from pyspark.sql import functions as F

from reelrank.operators import compaction, revisions
from reelrank.sources import versions

from tests.conftest import as_bag
from tests.feed_rows import at, feed_df

COLUMNS = ["tconst", "averageRating", "numVotes", "captured_at"]


def some_revisions(seed, count=120):
    # Made-up revisions with many ties, bad cells and repeated rows.
    draw = random.Random(seed)
    rows = [
        (draw.choice("abcdefgh"), draw.choice(["7.0", "7.5", "NaN", None]), draw.choice(["500", "510", "1,204", "90"]), at(draw.randint(0, 9)), at(draw.randint(10, 19)))
        for _ in range(count)
    ]
    return rows + rows[:20]


def add_batches(spark, log, rows, names):
    draw = random.Random(len(rows))
    parts = {name: [] for name in names}
    for row in rows:
        parts[draw.choice(names)].append(row)
    for name, part in parts.items():
        feed_df(spark, part).write.parquet(f"{log}/day={name}")


@pytest.mark.parametrize("runs", [1, 3])
def test_table_equals_latest_ratings_however_the_log_is_cut(spark, scratch, runs):
    log, table, rows = f"{scratch}/log", f"{scratch}/table", some_revisions(runs)
    share = len(rows) // runs
    for run in range(runs):
        part = rows[run * share :] if run == runs - 1 else rows[run * share : (run + 1) * share]
        add_batches(spark, log, part, [f"{run}-{name}" for name in range(3)])
        before = as_bag(compaction.read_ratings(spark, log, table, "day").select(*COLUMNS).collect())
        assert len(compaction.compact_ratings(spark, log, table, "day")) == 3
        stored = compaction.read_compact_ratings(spark, table)
        assert as_bag(stored.select(*COLUMNS).collect()) == before
    assert before == as_bag(revisions.latest_ratings(feed_df(spark, rows)).collect())


def test_only_new_batches_are_read_and_nothing_new_changes_nothing(spark, scratch):
    log, table = f"{scratch}/log", f"{scratch}/table"
    add_batches(spark, log, some_revisions(1), ["1", "2"])
    compaction.compact_ratings(spark, log, table, "day")
    assert compaction.compact_ratings(spark, log, table, "day") == set()
    assert len(versions.publications(spark, table)) == 1
    add_batches(spark, log, some_revisions(2), ["a b=c", "4"])
    waiting, names = compaction.unfolded_revisions(spark, log, table, "day")
    assert names == {"a b=c", "4"}
    assert not any("day=1/" in name or "day=2/" in name for name in waiting.inputFiles())


def test_a_failed_run_leaves_the_last_good_table(spark, scratch):
    log, table = f"{scratch}/log", f"{scratch}/table"
    add_batches(spark, log, some_revisions(1), ["1"])
    compaction.compact_ratings(spark, log, table, "day")
    good = as_bag(compaction.read_compact_ratings(spark, table).collect())
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("string").alias("tconst"))
    with pytest.raises(Exception, match="made to fail"):
        versions.publish(spark, table, {"first": spark.range(1), compaction.TABLE: broken}, ["2"])
    assert as_bag(compaction.read_compact_ratings(spark, table).collect()) == good
    add_batches(spark, log, some_revisions(3), ["2"])
    assert compaction.compact_ratings(spark, log, table, "day") == {"2"}


def test_nothing_to_read(spark, scratch):
    assert compaction.compact_ratings(spark, f"{scratch}/log", f"{scratch}/table") == set()
    assert compaction.read_ratings(spark, f"{scratch}/log", f"{scratch}/table") is None
