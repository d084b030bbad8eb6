"""Collaboration graph jobs against plain-Python breadth-first search and union-find."""

from collections import defaultdict, deque

import pytest

from reelrank.config import CREDIT_CATEGORIES
from reelrank.operators import graph
from reelrank.sources.catalogue import load_table

from tests.conftest import make_df


def _people_by_title(rows):
    by_title, by_person = defaultdict(set), defaultdict(set)
    for tconst, nconst, category in rows:
        if category in CREDIT_CATEGORIES and nconst is not None and tconst is not None:
            by_title[tconst].add(nconst)
            by_person[nconst].add(tconst)
    return by_title, by_person


def brute_distances(rows, source):
    by_title, by_person = _people_by_title(rows)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        person = queue.popleft()
        for title in by_person[person]:
            for other in by_title[title]:
                if other not in dist:
                    dist[other] = dist[person] + 1
                    queue.append(other)
    dist.pop(source)
    return dist


def brute_components(rows):
    by_title, by_person = _people_by_title(rows)
    parent = {p: p for p in by_person}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for people in by_title.values():
        first, *rest = sorted(people)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    label = {p: find(p) for p in by_person}
    sizes = defaultdict(int)
    for root in label.values():
        sizes[root] += 1
    return {p: (root, sizes[root]) for p, root in label.items()}


# A made-up credit graph: a chain p1-p2-p3-p4, a separate pair, an excluded
# category, a null person, a repeated credit and an isolated single person.
CHAIN = [
    ("x1", "p1", "actor"), ("x1", "p2", "actress"), ("x2", "p2", "director"), ("x2", "p3", "producer"),
    ("x3", "p3", "actor"), ("x3", "p4", "actor"), ("x3", "p4", "actor"), ("x4", "q1", "actor"),
    ("x4", "q2", "actor"), ("x5", "p1", "writer"), ("x5", "q1", "writer"), ("x6", None, "actor"),
    ("x6", "p4", "Actor"), ("x7", "z9", "actor"),
]


def test_distances_on_a_chain(spark):
    credits = make_df(spark, CHAIN, ["tconst", "nconst", "category"])
    got = {r.nconst: r.distance for r in graph.degrees_of_separation(spark, credits, "p1").collect()}
    assert got == {"p2": 1, "p3": 2, "p4": 3} == brute_distances(CHAIN, "p1")


def test_unknown_source_reaches_nobody(spark):
    credits = make_df(spark, CHAIN, ["tconst", "nconst", "category"])
    assert graph.degrees_of_separation(spark, credits, "nobody").collect() == []


def test_components_on_a_chain(spark):
    credits = make_df(spark, CHAIN, ["tconst", "nconst", "category"])
    got = {r.nconst: (r.component, r.component_size) for r in graph.collaboration_components(spark, credits).collect()}
    assert got == brute_components(CHAIN)
    assert got["p4"] == ("p1", 4) and got["q2"] == ("q1", 2) and got["z9"] == ("z9", 1)


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.1", "odd"])
def test_against_brute_force_on_catalogue(spark, data_root, folder_name):
    credits = load_table(spark, f"{data_root}/{folder_name}", "title_principal").select("tconst", "nconst", "category")
    rows = [tuple(r) for r in credits.collect()]
    got = {r.nconst: r.distance for r in graph.degrees_of_separation(spark, credits, "nm0000000001").collect()}
    assert got == brute_distances(rows, "nm0000000001")
    comps = {r.nconst: (r.component, r.component_size) for r in graph.collaboration_components(spark, credits).collect()}
    assert comps == brute_components(rows)


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    # A made-up chain of 128 people, each sharing one title with the next.
    chain = [(f"x{i:03d}", f"p{j:03d}", "actor") for i in range(127) for j in (i, i + 1)]
    credits = make_df(spark, chain, ["tconst", "nconst", "category"])
    rounds = []
    real = graph.materialize

    def counting(session, df, name):
        if name == "component-labels":
            rounds.append(name)
        return real(session, df, name)

    monkeypatch.setattr(graph, "materialize", counting)
    got = {r.nconst: (r.component, r.component_size) for r in graph.collaboration_components(spark, credits).collect()}
    assert got == brute_components(chain)
    assert len(rounds) <= 12


def test_a_giant_circle_is_split_over_tasks(spark):
    # Settings that fit a small table: nothing is broadcast, tables keep their files, and a few kilobytes count as skewed.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000b",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4000b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    rows = [("t0" if n < 8000 else f"t{n}", f"p{n * 7919 % 100003}", "actor") for n in range(8200)]
    credits = make_df(spark, rows, ["tconst", "nconst", "category"])
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = graph.collaboration_components(spark, credits)
        assert sorted({row.component_size for row in found.collect()}) == [1, 8000]
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
