"""Every operator gives a defined result for odd rows, repeated rows and empty tables. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.llm import (
    articles,
    languages,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    sharding,
    shingle_joins,
    suffix_trees,
    text_trees,
    vectors,
)

LONG = "many words and then some more " * 4000
ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, "  \n\t ", "en", None),
    (4, "One short text.", "en", "a"),
    (4, "One short text.", "en", "a"),
    (5, "One short text.", None, "b"),
    (None, "A text without an id.", "en", "b"),
    (6, LONG, "en", "b"),
    (7, "\x00 <|endoftext|> ÀÉ ß 1234 😀", "xx", "c"),
    (8, "12 34 --", "en", "c"),
    (9, "7" * 60_000 + " 1" * 30_000, "en", "c"),
    (10, "someone@host" + ".a" * 30_000 + " 1.2" + ".3" * 30_000, "en", "c"),
]
# Columns whose names clash with those that operators add.
CLASHES = ["size", "score", "shard", "copies", "tokens", "bits", "tree", "rejected", "lang_pred", "_range", "features"]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return table.withColumns({name: F.lit("taken") for name in CLASHES})


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "scores": lambda spark, docs: suffix_trees.score_texts(spark, docs, F.lit(True)),
    "next": lambda spark, docs: text_trees.with_next(docs.select("doc_id", "text"), ["text"]),
    "personal data": lambda spark, docs: personal_data.find_personal_data(docs, personal_data.learn_selector(spark, docs)),
    "shards": lambda spark, docs: sharding.balance_shards(spark, docs),
    "mix": lambda spark, docs: mixing.mix_sources(spark, docs),
    "languages": lambda spark, docs: languages.identify_languages(docs, languages.learn_languages(docs)),
    "near-duplicates": lambda spark, docs: near_duplicates.near_duplicate_groups(spark, docs),
    "n-gram join": lambda spark, docs: shingle_joins.similar_groups(spark, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_odd_row_gets_one_result(spark, docs, name):
    found = OPERATORS[name](spark, docs).select("doc_id").collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(((row[0],) for row in ROWS), key=key)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, docs, name):
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


def test_packing_odd_rows(spark, docs):
    pieces = packing.pack_documents(docs, tokenizer()).collect()
    assert sum(piece.length for piece in pieces if piece.doc_id == 1) == 1
    assert {piece.doc_id for piece in pieces} == {row[0] for row in ROWS}
    assert packing.pack_documents(docs.limit(0), tokenizer()).count() == 0


def test_odd_pages(spark):
    # Made-up pages: no address, no markup, nothing at all.
    rows = [(1, None, None), (2, None, ""), (3, "not a url", "plain &amp; simple"), (3, "not a url", "plain &amp; simple"), (None, "http://h/", "<p>a<p>b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("part", F.lit("taken"))
    found = articles.article_texts(pages)
    assert found.count() == 5
    assert {row.text for row in found.where("page_id in (1, 2)").collect()} == {""}
    assert [row.text for row in found.where("page_id = 3").collect()] == ["plain & simple"] * 2
    assert articles.article_texts(pages.limit(0)).count() == 0


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [1.0]), (7, [2.0, 0.0]), (8, [0.0, 1.0]), (8, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("leaf", F.lit("taken"))
    found = vectors.nearest_vectors(spark, table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in found] == [(7, 1.0), (8, 0.0), (8, 0.0)]
    assert vectors.nearest_vectors(spark, table.limit(0), table).count() == 0
