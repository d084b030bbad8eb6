"""Physical plans of the jobs: the properties that keep them fast on large catalogues."""

import re

import pytest

from reelrank import jobs

# Jobs that return a lazy plan over the catalogue tables.
LAZY_JOBS = [
    jobs.filter_title_type, jobs.filter_minimum_votes, jobs.filter_credit_category, jobs.cast_ratings,
    jobs.mean_votes, jobs.join_title_ratings, jobs.score_titles, jobs.top_titles, jobs.top_titles_large_n,
    jobs.top_titles_by_type, jobs.top_titles_by_genre, jobs.join_ranked_akas, jobs.alternate_titles,
    jobs.join_ranked_credits, jobs.all_alternate_titles, jobs.all_credited_people, jobs.most_credited_all,
    jobs.duplicate_keys_report, jobs.orphan_references, jobs.credit_category_profile,
    jobs.approx_people_per_category, jobs.approx_vote_quantiles, jobs.vote_threshold_sweep,
    jobs.late_arrivals_by_day, jobs.latest_ratings, jobs.preview_top_titles, jobs.known_for_consistency,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cross_product_and_no_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert forbidden not in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_ranking_prunes_columns_and_pushes_the_type_filter(spark, small_dir):
    plan = plan_of(jobs.top_titles(spark, small_dir))
    schemas = _read_schemas(plan)
    assert "tconst:string,titleType:string,primaryTitle:string,originalTitle:string" in schemas
    assert all("genres" not in s and "isAdult" not in s for s in schemas)
    assert "EqualTo(titleType,movie)" in plan


def test_credit_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(jobs.all_credited_people(spark, small_dir))
    assert "In(category, [actor,actress,director,producer])" in plan
    assert all("characters" not in s and "job:" not in s for s in _read_schemas(plan))


AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


@pytest.mark.parametrize("job", [jobs.most_credited_all, jobs.duplicate_keys_report, jobs.credit_category_profile, jobs.late_arrivals_by_day, jobs.latest_ratings, jobs.approx_people_per_category])
def test_counts_are_partial_before_every_shuffle(spark, small_dir, job):
    lines = plan_of(job(spark, small_dir)).splitlines()

    def aggregate_at(i: int, step: int) -> bool:
        # An aggregate next to the exchange, or behind the sort of a sort-based aggregate.
        if not 0 <= i < len(lines):
            return False
        if any(a in lines[i] for a in AGGREGATES):
            return True
        return "Sort [" in lines[i] and 0 <= i + step < len(lines) and any(a in lines[i + step] for a in AGGREGATES)

    checked = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and aggregate_at(i - 1, -1):
            assert aggregate_at(i + 1, 1), line
            checked += 1
    assert checked >= 1


@pytest.mark.parametrize("job", [jobs.credited_people, jobs.most_credited], ids=["people", "counts"])
def test_people_are_not_shuffled_for_a_bounded_ranking(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    names_scan = [line for line in plan.splitlines() if "name_basic.parquet" in line]
    assert names_scan
    # What is grouped by person has met the few ranked credits before.
    below_people = plan[: plan.index("name_basic.parquet")].splitlines()
    since_join = below_people[max(i for i, line in enumerate(below_people) if "BroadcastHashJoin" in line) :]
    assert not any("Exchange hashpartitioning(nconst" in line for line in since_join)


def test_mean_is_one_subquery_not_a_join(spark, small_dir):
    plan = plan_of(jobs.score_titles(spark, small_dir))
    assert "Subquery" in plan
    assert plan.count("Join") == 1
