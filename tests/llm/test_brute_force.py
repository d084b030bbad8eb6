"""Vector codes, the conversation trie and the n-gram join against brute force. All rows are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import conversation_trie, shingle_joins, vector_codes

# The n-gram join


def grouped_by_pairs(texts, percent):
    """Every document's set size and smallest reachable id, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[doc_id] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    moved = True
    pairs = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while moved:
        moved = False
        for a, b in pairs:
            if group[b] < group[a]:
                group[a], moved = group[b], True
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def edited_texts(seed):
    """Texts of many sizes, each with a chain of copies that differ by a word or two."""
    draw = random.Random(seed)
    texts = []
    for size in [2, 5, 9, 11, 12, 15, 19, 20, 21, 22, 25, 30, 31, 45, 80, 200] * 2:
        words = [f"w{draw.randint(0, 5000)}" for _ in range(size)]
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randint(0, 2)):
                place = draw.choice([0, len(words) - 1, draw.randrange(len(words))])
                words[place : place + 1] = draw.choice([[], [f"x{draw.randint(0, 9)}"], [words[place], "more"]])
            words = words or ["w"]
    draw.shuffle(texts)
    return list(enumerate(texts + [None, "", " \n", "ONE Two", "one two", "one"]))


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_equal_those_of_all_pairs(spark, percent):
    texts = edited_texts(percent)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit("taken"))
    found = shingle_joins.similar_groups(spark, docs, percent=percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == grouped_by_pairs(texts, percent)
    assert len(found) == len(texts)


def test_long_lists_are_compared_block_by_block(spark):
    base = [f"w{place}" for place in range(60)]
    texts = [(copy, " ".join([*base[:-1], f"end{copy}"])) for copy in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    links = shingle_joins.large_links(spark, docs, ngrams_per_task=500).collect()
    reached, more = {0}, True
    while more:
        new = {row[other] for row in links for side, other in ((0, 1), (1, 0)) if row[side] in reached} - reached
        reached, more = reached | new, bool(new)
    assert reached == set(range(40))


def test_join_of_repeated_rows_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    found = shingle_joins.similar_groups(spark, docs).collect()
    assert Counter(map(tuple, found)) == Counter({(1, 2, 1): 2, (2, 2, 1): 1, (None, 2, 1): 1})
    assert shingle_joins.similar_groups(spark, docs.limit(0)).count() == 0


def test_boundary_moves_with_the_sizes():
    assert shingle_joins.small_boundary({12: 1000, 300: 10}) >= 12
    assert shingle_joins.small_boundary({35: 1000}) < 35


# Vector codes


def coded_by_hand(rows, parts, entries, rounds):
    held = np.floor(np.array([vector for _, vector in sorted(rows)], dtype=np.float64) * 1024).astype(np.int64)
    codes, error = [], 0
    for part in np.split(held, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            nearest = np.array([((book - point) ** 2).sum(axis=1).argmin() for point in part])
            for entry in set(nearest.tolist()) if turn < rounds else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        error = error + ((part - book[nearest]) ** 2).sum(axis=1)
    return [("".join(f"{code[at]:02x}" for code in codes), int(error[at])) for at in range(len(held))]


@pytest.mark.parametrize("spread", [0.0005, 0.05, 1.0])
def test_codes_equal_those_of_plain_k_means(spark, spread):
    draw = np.random.default_rng(3)
    heads = draw.normal(size=(12, 8))
    vectors = (heads[draw.integers(0, 12, 1500)] + spread * draw.normal(size=(1500, 8))).astype(np.float32)
    vectors[100:400] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    table = spark.createDataFrame([(at, at % 3, vector) for at, vector in rows], "vec_id long, label int, embedding array<float>")
    codes, _ = vector_codes.compress_vectors(spark, table.repartition(5), parts=4, entries=20, rounds=3)
    assert [(row.code, row.error) for row in codes.orderBy("vec_id").collect()] == coded_by_hand(rows, 4, 20, 3)


def test_whole_subtrees_move_at_once():
    draw = np.random.default_rng(5)
    heads = 100_000 * np.arange(4)[:, None] * np.ones(6, dtype=np.int64)
    points = heads[draw.integers(0, 4, 400)] + draw.integers(-50, 50, (400, 6))
    tree, places = vector_codes.CoverTree.build(points)
    assert (tree.points[places] == points).all()
    compared = sum(len(nodes) for nodes, _, _ in tree.assign(heads))
    assert compared < 100  # of 400 points; those right below the root are compared one by one
    assert tree.sums(heads)[:, 0].sum() == 400


def test_odd_vectors_take_no_part(spark):
    rows = [(1, None, [0.5, -0.5]), (2, 7, None), (3, 7, [1.0, None]), (4, 7, [float("inf"), 0.0]), (5, None, []), (6, 1, [0.0, 0.0]), (6, 1, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("code", F.lit("taken"))
    codes, books = vector_codes.compress_vectors(spark, table)
    assert [tuple(row) for row in codes.orderBy("vec_id").collect()] == [(1, None, "00000000", 0), (6, 1, "01010000", 0), (6, 1, "01010000", 0)]
    assert len(books) == 4 and books[0].tolist() == [[512], [0], [0]]
    codes, books = vector_codes.compress_vectors(spark, table.limit(0))
    assert codes.count() == 0 and books == []


# The conversation trie


def trie_by_hand(conversations):
    turns = {conv_id: tuple((role or "", text or "") for role, text in said or ()) for conv_id, said in conversations}
    members = defaultdict(list)
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(map(str, sorted(conv_id for conv_id in inside if turns[conv_id] == node)))
        rows.append(
            (
                min(inside),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(inside),
                sum(len(other) == len(node) + 1 for other in below),
                sum(not any(longer[:-1] == other for longer in members if longer) for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    says = [("user", "hello there"), ("user", "a b  c"), ("assistant", "yes"), (None, None), ("user", None)]
    conversations = [(conv_id, draw.choices(says, k=draw.randint(0, 4))) for conv_id in draw.sample(range(100_000), 120)]
    conversations += [(200_000 + copy, says[:3]) for copy in range(5000)] + [(300_000, None), (300_001, says * 30)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>").withColumn("n", F.lit("taken"))
    found = conversation_trie.prefix_nodes(spark, table).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == trie_by_hand(conversations)


def test_trie_of_nothing(spark):
    table = spark.createDataFrame([(None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    assert conversation_trie.prefix_nodes(spark, table).count() == 0
