"""The ranking and its enrichment against plain-Python versions on random catalogues."""

import random
import re
from collections import defaultdict

import pytest

from reelrank.operators import enrich, filters, ranking

from tests.conftest import as_bag, make_df

CATEGORIES = ("actor", "actress", "director", "producer")


def _votes(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
        return None
    value = int(text.strip(" "))
    return value if -(2**63) <= value < 2**63 else None


def _rating(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    return float(text.strip(" "))


def random_catalogue(seed):
    # Made-up catalogue: a small id pool so ids repeat, with type variants,
    # malformed numbers, nulls and repeated rows.
    rng = random.Random(seed)
    ids = [f"t{i}" for i in range(25)]
    people = [f"n{i}" for i in range(12)]
    types = ["movie", "movie", "movie", "Movie", " movie", "short", None]
    vote_cells = ["500", "499", "1000", " 812", "2000", "1,204", "500.5", "9e3", None, "", "0", "-3", "750", "12000"]
    rating_cells = ["7.3", "10.0", "5", "NaN", "7,3", None, " 8.5 ", "1.0", "9.9", "6.6"]
    # Title rows that share an id are copies, as in the catalogue.
    shape = {t: (rng.choice(types), rng.choice(["Alpha", "Beta", None, "Gamma"]), rng.choice(["orig", None])) for t in ids}
    titles = [(t, *shape[t]) for t in rng.sample(ids, 20)]
    titles += titles[:3]
    ratings = [(rng.choice(ids + ["t99"]), rng.choice(rating_cells), rng.choice(vote_cells)) for _ in range(40)]
    ratings += ratings[:4]
    akas = [(rng.choice(ids), rng.choice(["A", "a", "B", " A", None, "\\N"])) for _ in range(60)]
    credits = [(rng.choice(ids), rng.choice(people + [None]), rng.choice(list(CATEGORIES) + ["writer", "Actor", None])) for _ in range(80)]
    names = [(p, rng.choice(["Ann", "Bob", "ann", None])) for p in people[:10]]
    return titles, ratings, akas, credits, names


def brute_scored(titles, ratings, minimum=500):
    typed = [(t, _rating(r), _votes(v)) for t, r, v in ratings]
    eligible = [row for row in typed if row[2] is not None and row[2] >= minimum]
    mean = sum(float(v) for _, _, v in eligible) / len(eligible) if eligible else None
    pairs = []
    for tconst, kind, primary, original in titles:
        if kind != "movie":
            continue
        for rt, rating, votes in eligible:
            if rt == tconst:
                score = None if not mean or rating is None else float(votes) / mean * rating
                pairs.append((tconst, primary, original, score))
    return pairs


def brute_top(pairs, n):
    ordered = sorted(pairs, key=lambda p: (p[3] is None, -(p[3] or 0.0), p[0]))
    return ordered[:n]


@pytest.mark.parametrize("seed", range(6))
def test_against_python(spark, seed):
    titles, ratings, akas, credits, names = random_catalogue(seed)
    t_df = make_df(spark, titles, ["tconst", "titleType", "primaryTitle", "originalTitle"])
    r_df = filters.cast_ratings(make_df(spark, ratings, ["tconst", "averageRating", "numVotes"]))
    a_df = make_df(spark, akas, ["titleId", "title"])
    c_df = make_df(spark, credits, ["tconst", "nconst", "category"])
    n_df = make_df(spark, names, ["nconst", "primaryName"])

    pairs = brute_scored(titles, ratings)
    assert as_bag(ranking.score_titles(t_df, r_df).collect()) == as_bag(pairs)
    top = brute_top(pairs, 5)
    got_top = ranking.top_titles(t_df, r_df, top_n=5).collect()
    assert [tuple(r) for r in got_top] == top

    spark_top = ranking.top_titles(t_df, r_df, top_n=5)
    alt = defaultdict(set)
    for tconst, primary, _, _ in top:
        for title_id, title in akas:
            if title_id == tconst:
                alt[(tconst, primary)]
                if title is not None:
                    alt[(tconst, primary)].add(title)
    want_alt = [(k[0], k[1], sorted(v)) for k, v in alt.items()]
    assert as_bag(enrich.alternate_titles(spark_top, a_df).collect()) == as_bag(want_alt)

    name_of = dict(names)
    matches = [
        (tconst, nconst, name_of[nconst])
        for tconst, _, _, _ in top
        for ct, nconst, category in credits
        if ct == tconst and category in CATEGORIES and nconst in name_of
    ]
    people = defaultdict(set)
    for tconst, _, name in matches:
        people[tconst]
        if name is not None:
            people[tconst].add(name)
    want_people = [(k, sorted(v)) for k, v in people.items()]
    assert as_bag(enrich.credited_people(spark_top, c_df, n_df).collect()) == as_bag(want_people)

    groups = defaultdict(lambda: [set(), 0])
    for tconst, nconst, name in matches:
        groups[(nconst, name)][0].add(tconst)
        groups[(nconst, name)][1] += 1
    counted = sorted(((k[0], k[1], len(v[0]), v[1]) for k, v in groups.items()), key=lambda g: (-g[2], -g[3], g[0]))
    got_counts = enrich.most_credited(spark_top, c_df, n_df, people=10).collect()
    assert [tuple(r) for r in got_counts] == counted[:10]
