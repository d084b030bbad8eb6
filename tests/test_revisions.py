"""Validating, resolving and merging the revision feed."""

from reelrank.operators import revisions
from reelrank.operators.filters import cast_ratings

from tests.conftest import as_bag, make_df
from tests.feed_rows import at, feed_df

CURRENT = [("a", 7.5, 700, at(60)), ("b", 6.0, 510, at(20)), ("c", 8.0, 90, at(90)), ("e", 5.0, 600, at(60 * 24 + 5))]


def test_latest_ratings(spark):
    assert as_bag(revisions.latest_ratings(feed_df(spark)).collect()) == as_bag(CURRENT)


def test_reasons(spark):
    reasons = [r.reason for r in revisions.validate_rating_history(feed_df(spark)).collect()]
    assert reasons == [None, None, None, None, "bad_rating", "bad_votes", None, None, None, "bad_both", None, None]


def test_split_writes_clean_and_quarantine(spark, scratch):
    history = feed_df(spark)
    back = revisions.split_rating_history(spark, history, f"{scratch}/clean", f"{scratch}/q")
    assert back.count() == history.count()
    assert spark.read.parquet(f"{scratch}/q").count() == 3
    assert as_bag(back.collect()) == as_bag(revisions.validate_rating_history(history).collect())


def test_merge_replaces_revised_titles_once(spark, scratch):
    base = cast_ratings(make_df(spark, [("a", "1.0", "5"), ("a", "1.0", "5"), ("z", "2.0", "7"), ("z", "2.0", "7")], ["tconst", "averageRating", "numVotes"]))
    merged = revisions.merge_rating_history(base, feed_df(spark))
    want = [("a", 7.5, 700), ("b", 6.0, 510), ("c", 8.0, 90), ("e", 5.0, 600), ("z", 2.0, 7), ("z", 2.0, 7)]
    assert as_bag(merged.collect()) == as_bag(want)
    # Merging the same feed again changes nothing.
    saved = revisions.write_merged_ratings(spark, base, feed_df(spark), f"{scratch}/merged")
    again = revisions.merge_rating_history(saved, feed_df(spark))
    assert as_bag(again.collect()) == as_bag(want)
