"""Quality reports on made-up tables with known defects."""

from reelrank.operators import quality

from tests.conftest import as_bag, make_df


def test_duplicate_keys(spark):
    # Made-up tables with repeated and near-repeated ids.
    titles = make_df(spark, [("t1", "movie"), ("t1", "movie"), ("t2", None), ("t2", None), ("t2", "short"), ("T2", "short"), ("t3", "movie")], ["tconst", "titleType"])
    ratings = make_df(spark, [("t1", "7.0"), ("t1", "7.5")], ["tconst", "averageRating"])
    names = make_df(spark, [("n1", "A")], ["nconst", "primaryName"])
    got = quality.duplicate_keys_report(titles, ratings, names).collect()
    assert as_bag(got) == as_bag([("title_basic", "t1", 2, 1), ("title_basic", "t2", 3, 2), ("title_rating", "t1", 2, 2)])


def test_orphans(spark):
    # Made-up references, some to ids with no row.
    titles = make_df(spark, [("t1",), ("t2",)], ["tconst"])
    ratings = make_df(spark, [("t1",), ("t9",), ("t9",)], ["tconst"])
    akas = make_df(spark, [("t2",), ("t8",), (None,)], ["titleId"])
    credits = make_df(spark, [("t1", "n1"), ("t7", "n2"), ("t1", None)], ["tconst", "nconst"])
    names = make_df(spark, [("n1",)], ["nconst"])
    got = quality.orphan_references(titles, ratings, akas, credits, names).collect()
    assert as_bag(got) == as_bag([
        ("title_rating", "tconst", "t9", 2),
        ("title_akas", "titleId", "t8", 1),
        ("title_principal", "tconst", "t7", 1),
        ("title_principal", "nconst", "n2", 1),
    ])


def test_category_profile(spark):
    # Made-up credits with category spelling variants.
    credits = make_df(spark, [("t1", "n1", "actor"), ("t1", "n1", "actor"), ("t2", None, "actor"), ("t1", "n2", "Actor"), ("t3", "n3", None)], ["tconst", "nconst", "category"])
    got = quality.credit_category_profile(credits).collect()
    assert as_bag(got) == as_bag([("actor", 3, 2, 1, True), ("Actor", 1, 1, 1, False), (None, 1, 1, 1, False)])


def test_known_for_consistency(spark):
    # Made-up people and credits.
    names = make_df(spark, [("n1", "t1,t2,t2,"), ("n2", "\\N"), ("n3", None), ("n4", "t9")], ["nconst", "knownForTitles"])
    credits = make_df(spark, [("t1", "n1"), ("t9", "n5")], ["tconst", "nconst"])
    titles = make_df(spark, [("t1",), ("t2",)], ["tconst"])
    got = quality.known_for_consistency(titles, credits, names).collect()
    assert as_bag(got) == as_bag([("n1", "t2", True), ("n4", "t9", False)])
