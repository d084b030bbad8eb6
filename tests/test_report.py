"""The whole report from drops, and its command line."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.config import ReportConfig
from reelrank.plans import cli
from reelrank.plans.report import RESULTS, read_report, run_report
from reelrank.sources.tsv import write_tsv

from tests import fixture


@pytest.fixture
def drops(spark, scratch):
    paths = {}
    for name, df in fixture.catalogue(spark).items():
        paths[name] = os.path.join(scratch, "drops", name)
        write_tsv(df.select(*reversed(df.columns)).repartition(2), paths[name])
    return paths


def test_report_saves_every_result(spark, scratch, drops):
    out = os.path.join(scratch, "report")
    paths = run_report(spark, ReportConfig(paths=drops, output_path=out))
    assert sorted(paths) == sorted(RESULTS)
    assert all(os.path.isdir(p) for p in paths.values())
    rows = {r.tconst: r for r in read_report(spark, out).collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t8"]
    assert rows["t1"].titleList == ["Alfa", "Alpha", "alpha"] and rows["t1"].personList == ["Ari", "Bo"]
    assert rows["t8"].titleList is None and rows["t8"].personList == []
    assert rows["t3"].personList is None
    first = sorted(map(tuple, read_report(spark, out).collect()))
    run_report(spark, ReportConfig(paths=drops, output_path=out))
    assert sorted(map(tuple, read_report(spark, out).collect())) == first


def test_ranking_released_on_failure(spark, scratch, drops, monkeypatch):
    from reelrank.plans import report

    def failing_write(df, path, fmt="parquet", partition_by=None):
        raise RuntimeError("disk full")

    monkeypatch.setattr(report, "write_table", failing_write)
    with pytest.raises(RuntimeError, match="disk full"):
        run_report(spark, ReportConfig(paths=drops, output_path=os.path.join(scratch, "out")))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_missing_column_stops_before_reading(spark, scratch, drops):
    bad = dict(drops)
    bad["name_basic"] = drops["title_akas"]
    with pytest.raises(ValueError, match="lacks required column"):
        run_report(spark, ReportConfig(paths=bad, output_path=os.path.join(scratch, "out")))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_command_line_overrides(spark, scratch, drops):
    out = os.path.join(scratch, "cli")
    args = [f"{k}={v}" for k, v in drops.items()] + [f"output_path={out}", "top_n=2", "minimum_votes=1000"]
    cli.main(args, spark=spark)
    # Threshold 1000 keeps t1, t2, t4, t7, t8: mean 13000 / 5 = 2600.
    got = [(r.tconst, r.finalRating) for r in spark.read.parquet(f"{out}/top_titles").collect()]
    assert sorted(got) == sorted([("t1", 2000 / 2600 * 8.0), ("t2", 1000 / 2600 * 9.0)])


@pytest.mark.parametrize("override", ["top_n=ten", "top_n=-1", "minimum_votes=5.5", "minimum_votes=", "top_n"])
def test_bad_overrides_stop_before_any_work(spark, scratch, drops, override):
    out = os.path.join(scratch, "never")
    args = [f"{k}={v}" for k, v in drops.items()] + [f"output_path={out}", override]
    with pytest.raises(ValueError):
        cli.main(args, spark=spark)
    assert not os.path.exists(out)


def test_top_zero_gives_no_rows(spark, scratch, drops):
    out = os.path.join(scratch, "zero")
    run_report(spark, ReportConfig(paths=drops, output_path=out, top_n=0))
    assert read_report(spark, out).count() == 0


def test_config_values_are_numbers():
    config = ReportConfig().with_overrides(["top_n=25", "minimum_votes=1000"])
    assert (config.top_n, config.minimum_votes) == (25, 1000)
    with pytest.raises(ValueError):
        ReportConfig(top_n="10")


def test_module_entry_point_runs_the_report(spark, scratch, drops):
    import json
    import subprocess
    import sys

    out = os.path.join(scratch, "module")
    config = os.path.join(scratch, "config.json")
    with open(config, "w", encoding="utf-8") as handle:
        json.dump({**drops, "output_path": out, "top_n": 10, "minimum_votes": 500}, handle)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run(
        [sys.executable, "-m", "reelrank", "--config", config, "top_n=3"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert [r.tconst for r in spark.read.parquet(f"{out}/top_titles").orderBy(F.desc("finalRating"), "tconst").collect()] == ["t1", "t2", "t8"]
    failed = subprocess.run(
        [sys.executable, "-m", "reelrank", "--config", config, "minimum_votes=lots"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert failed.returncode != 0 and "minimum_votes" in failed.stderr


def test_null_primary_title_keeps_its_lists(spark, scratch):
    cat = fixture.catalogue(spark)
    # t3's made-up primary title is missing; its alternate title must still attach.
    titles = cat["title_basic"].where("tconst <> 't3'").unionByName(
        spark.createDataFrame([("t3", "movie", None, "Gamma")], cat["title_basic"].schema)
    )
    paths = {}
    for name, df in {**cat, "title_basic": titles}.items():
        paths[name] = os.path.join(scratch, "drops", name)
        write_tsv(df, paths[name])
    out = os.path.join(scratch, "report")
    run_report(spark, ReportConfig(paths=paths, output_path=out))
    row = [r for r in read_report(spark, out).collect() if r.tconst == "t3"][0]
    assert row.primaryTitle is None and row.titleList == ["Gamma"]


def test_report_from_staged_tables_matches_the_drops(spark, scratch, drops):
    from reelrank.sources import staging
    from reelrank.sources.catalogue import CATALOGUE_COLUMNS

    # Give each drop the full set of columns staging expects.
    full = {}
    for name, df in fixture.catalogue(spark).items():
        missing = [c for c in CATALOGUE_COLUMNS[name] if c not in df.columns]
        padded = df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
        full[name] = os.path.join(scratch, "full", name)
        write_tsv(padded, full[name])
    staged = {
        "title_basic": staging.stage_title_basic(spark, full["title_basic"], f"{scratch}/staged/title_basic"),
        "title_rating": staging.stage_title_rating(spark, full["title_rating"], f"{scratch}/staged/title_rating", f"{scratch}/staged/q"),
        "title_akas": staging.stage_title_akas(spark, full["title_akas"], f"{scratch}/staged/title_akas"),
        "title_principal": staging.stage_title_principal(spark, full["title_principal"], f"{scratch}/staged/title_principal"),
        "name_basic": staging.stage_name_basic(spark, full["name_basic"], f"{scratch}/staged/name_basic"),
    }
    assert dict(staged["title_rating"].dtypes)["numVotes"] == "bigint"
    paths = {name: f"{scratch}/staged/{name}" for name in staged}
    run_report(spark, ReportConfig(paths=paths, output_path=f"{scratch}/from-staged", input_format="parquet"))
    run_report(spark, ReportConfig(paths=drops, output_path=f"{scratch}/from-drops"))
    assert sorted(map(tuple, read_report(spark, f"{scratch}/from-staged").collect())) == sorted(
        map(tuple, read_report(spark, f"{scratch}/from-drops").collect())
    )


def test_report_saved_as_csv_reads_back_the_same(spark, scratch, drops):
    run_report(spark, ReportConfig(paths=drops, output_path=f"{scratch}/csv", output_format="csv"))
    run_report(spark, ReportConfig(paths=drops, output_path=f"{scratch}/parquet"))
    from_csv = sorted(map(tuple, read_report(spark, f"{scratch}/csv", "csv").collect()))
    assert from_csv == sorted(map(tuple, read_report(spark, f"{scratch}/parquet").collect()))
