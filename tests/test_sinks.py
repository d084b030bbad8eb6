"""Writing results and the console preview."""

import os

import pytest

from pyspark.sql import functions as F

from reelrank.operators import filters, ranking
from reelrank.sources import sinks
from reelrank.sources.sinks import preview, preview_rows, write_table

from tests import fixture
from tests.conftest import make_df


def test_overwrite_replaces_earlier_contents(spark, scratch):
    path = os.path.join(scratch, "out")
    write_table(make_df(spark, [("old", "x")], ["a", "b"]), path)
    df = spark.range(100).select(F.col("id").cast("string").alias("a"))
    write_table(df, path)
    write_table(df, path)
    assert sorted(r.a for r in spark.read.parquet(path).collect()) == sorted(str(i) for i in range(100))


def test_csv_sink_encodes_arrays(spark, scratch):
    path = os.path.join(scratch, "csv")
    df = spark.createDataFrame([("t1", ["a", "b"])], "tconst string, titleList array<string>")
    write_table(df, path, fmt="csv")
    assert spark.read.option("header", True).csv(path).collect()[0].titleList == '["a","b"]'


def test_preview_cells(spark):
    cat = fixture.catalogue(spark)
    # A made-up title longer than twenty characters, with no original title.
    titles = cat["title_basic"].unionByName(
        make_df(spark, [("t9", "movie", "A title that is much longer than twenty", None)], ["tconst", "titleType", "primaryTitle", "originalTitle"])
    )
    top = ranking.top_titles(titles, filters.cast_ratings(cat["title_rating"]), top_n=25)
    rows = preview_rows(top, ranking.rank_order(), n=20, width=20).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [r.tconst for r in rows] == ["t1", "t2", "t8", "t3", "t9"]
    assert rows[0].finalRating == "8.0" and rows[3].finalRating == "1.5"
    assert rows[4].primaryTitle == "A title that is m..." and rows[4].originalTitle == "NULL"
    assert float(rows[4].finalRating) == 500 / 2000 * 5.0
    assert len(preview_rows(top, ranking.rank_order(), n=2).collect()) == 2


def test_plain_decimal_reads_back_exactly(spark):
    values = [14.941461764854031, 1e-7, 123456789012.5, 0.1, 1 / 3, 5e-5, 2.5e20, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    from reelrank.functions import plain_decimal

    texts = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert all("e" not in t.lower() for t in texts)
    assert [float(t) for t in texts] == values


def test_preview_prints(spark, capsys):
    preview(make_df(spark, [("a cell longer than twenty characters",)], ["x"]))
    assert "a cell longer than twenty characters" in capsys.readouterr().out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_preview_job_against_brute_force(spark, data_root, folder_name):
    from reelrank import jobs
    from reelrank.operators.ranking import SCORE_TITLES_SQL

    from tests.conftest import duck

    folder = f"{data_root}/{folder_name}"
    top = duck(folder).sql(f"SELECT * FROM ({SCORE_TITLES_SQL}) s ORDER BY finalRating DESC NULLS LAST, tconst LIMIT 20").fetchall()

    def cell(text):
        if text is None:
            return "NULL"
        return text if len(text) <= 20 else text[:17] + "..."

    rows = jobs.preview_top_titles(spark, folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(top) + 1))
    for row, (tconst, primary, original, score) in zip(rows, top):
        assert (row.tconst, row.primaryTitle, row.originalTitle) == (cell(tconst), cell(primary), cell(original))
        if score is None:
            assert row.finalRating == "NULL"
        elif not row.finalRating.endswith("..."):
            assert "e" not in row.finalRating.lower() and float(row.finalRating) == score


def test_partitioned_sink_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "by_type")
    # Made-up titles of three types.
    df = make_df(spark, [("t1", "movie"), ("t2", "short"), ("t3", "movie"), ("t4", "video")], ["tconst", "titleType"])
    write_table(df, path, partition_by=["titleType"])
    back = spark.read.parquet(path).where(F.col("titleType") == "movie")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(titleType" in plan and "(titleType" in plan
    assert sorted(r.tconst for r in back.collect()) == ["t1", "t3"]
    assert {d for d in os.listdir(path) if d.startswith("titleType=")} == {
        "titleType=movie", "titleType=short", "titleType=video",
    }


def test_a_failed_run_keeps_the_earlier_contents(spark, scratch):
    path = os.path.join(scratch, "out")
    write_table(make_df(spark, [("old",)], ["a"]), path)
    failing = spark.range(100).select(F.when(F.col("id") < 99, F.lit("new")).otherwise(F.raise_error(F.lit("made to fail"))).alias("a"))
    with pytest.raises(Exception, match="made to fail"):
        write_table(failing, path)
    assert [row.a for row in spark.read.parquet(path).collect()] == ["old"]


def test_only_an_existing_folder_costs_a_second_write(spark, scratch, monkeypatch):
    copied = []
    keep = sinks.materialize
    monkeypatch.setattr(sinks, "materialize", lambda *args: copied.append(args[2]) or keep(*args))
    for rows in (5, 3):
        sinks.write_table(spark.range(rows), f"{scratch}/table")
        assert spark.read.parquet(f"{scratch}/table").count() == rows
    assert copied == ["computed"]
