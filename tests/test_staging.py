"""Staging drops into typed Parquet tables."""

import os

from reelrank.sources import staging
from reelrank.sources.tsv import write_tsv

from tests.conftest import as_bag, make_df


def test_ratings_split_into_table_and_quarantine(spark, scratch):
    # Made-up rating rows, most of them malformed on purpose.
    rows = [
        ("t1", "7.3", "1204"), ("t2", "7,3", "10"), ("t3", "8.0", "1,204"), ("t4", "\\N", "500"),
        ("t5", "6.1", None), ("t6", "NaN", "9e3"), ("t7", " 5.5 ", " 812"), ("t7", " 5.5 ", " 812"),
        ("t8", "9.0", "99999999999999999999"),
    ]
    drop = os.path.join(scratch, "drop")
    df = make_df(spark, rows, ["tconst", "averageRating", "numVotes"])
    write_tsv(df.select("numVotes", "averageRating", "tconst").repartition(2), drop)
    table = staging.stage_title_rating(spark, drop, f"{scratch}/table", f"{scratch}/quarantine")
    assert dict(table.dtypes) == {"tconst": "string", "averageRating": "double", "numVotes": "bigint"}
    assert as_bag(table.collect()) == as_bag(
        [("t1", 7.3, 1204), ("t4", None, 500), ("t5", 6.1, None), ("t7", 5.5, 812), ("t7", 5.5, 812)]
    )
    quarantine = spark.read.parquet(f"{scratch}/quarantine").select("tconst", "averageRating", "numVotes")
    assert as_bag(quarantine.collect()) == as_bag(
        [("t2", "7,3", "10"), ("t3", "8.0", "1,204"), ("t6", "NaN", "9e3"), ("t8", "9.0", "99999999999999999999")]
    )


def test_titles_typed(spark, scratch):
    # Made-up title rows with malformed flags and minutes.
    rows = [
        ("t1", "movie", '"Quoted"', "Q", "0", "1999", "\\N", "90", "Drama,Comedy"),
        ("t2", " movie", "\\N", "X", "1", "\\N", "2001", "90 min", "\\N"),
        ("t3", "short", "Y", "Y", "x", " 2000 ", "", "", ""),
    ]
    columns = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"]
    drop = os.path.join(scratch, "drop")
    write_tsv(make_df(spark, rows, columns), drop)
    got = staging.stage_title_basic(spark, drop, f"{scratch}/table").collect()
    assert as_bag(got) == as_bag([
        ("t1", "movie", '"Quoted"', "Q", False, 1999, None, 90, ["Drama", "Comedy"]),
        ("t2", " movie", None, "X", True, None, 2001, None, None),
        ("t3", "short", "Y", "Y", None, 2000, None, None, None),
    ])


def test_jobs_read_a_staged_catalogue_like_the_raw_one(spark, scratch):
    from pyspark.sql import functions as F

    from reelrank import jobs
    from reelrank.sources.catalogue import CATALOGUE_COLUMNS
    from tests import fixture

    # The made-up hand catalogue, padded to full tables with genres and
    # known-for lists; it has no malformed numbers, so staging keeps every row.
    extra = {
        "title_basic": {"genres": F.when(F.col("tconst").isin("t1", "t2"), F.lit("Drama,Comedy")).otherwise(F.lit("\\N"))},
        "name_basic": {"knownForTitles": F.when(F.col("nconst") == "n1", F.lit("t1,t3")).otherwise(F.lit(None))},
    }
    raw, drops = f"{scratch}/raw", {}
    for name, df in fixture.catalogue(spark).items():
        for column in CATALOGUE_COLUMNS[name]:
            if column not in df.columns:
                df = df.withColumn(column, extra.get(name, {}).get(column, F.lit(None).cast("string")))
        df = df.select(*CATALOGUE_COLUMNS[name])
        df.write.parquet(f"{raw}/{name}.parquet")
        drops[name] = f"{scratch}/drops/{name}"
        write_tsv(df, drops[name])
    staged = f"{scratch}/staged"
    staging.stage_catalogue(spark, drops, staged)
    for job in (
        jobs.top_titles, jobs.alternate_titles, jobs.credited_people, jobs.most_credited,
        jobs.top_titles_by_genre, jobs.known_for_consistency, jobs.orphan_references, jobs.vote_threshold_sweep,
    ):
        assert as_bag(job(spark, staged).collect()) == as_bag(job(spark, raw).collect()), job.__name__
