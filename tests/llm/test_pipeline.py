"""Each stage of the corpus pipeline on rows with known outcomes. All texts, addresses and numbers are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"one": ["the", "ing", "er", "an"], "two": ["sch", "ung", "ei", "ber"]}


def sentence(draw, language, words):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=3)) for _ in range(words))


def table(spark, rows):
    """Documents from (doc_id, text, lang, source), with a further column that every stage must carry."""
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA)
    return docs.withColumn("bits", F.lit("carried"))


def ids(found):
    return sorted((row.doc_id for row in found.select("doc_id").collect()), key=lambda doc_id: (doc_id is None, doc_id))


def test_texts_in_unknown_languages_go(spark):
    draw = random.Random(1)
    rows = [(n, sentence(draw, language, draw.randint(5, 60)), language, "web") for n in range(200) for language in [["one", "two"][n % 2]]]
    rows += [(900, "Ωψξ Ωψξφ ξψΩ " * 30, None, "web"), (None, sentence(draw, "one", 30), None, None)]
    docs = table(spark, rows)
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(200), None]


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(2)
    texts = [sentence(draw, "one", 80) for _ in range(6)]
    rows = [
        (7, texts[0], "one", "a"), (3, texts[0], "one", "b"), (None, texts[0], None, None),
        (4, texts[1], "one", "a"), (4, texts[1], "one", "a"), (4, texts[2], "one", "a"),
        (None, texts[3], "one", "a"), (None, texts[3], "one", "a"),
        (9, None, None, None), (8, "", None, None), (10, texts[4], "one", "a"), (11, texts[5], "one", "a"),
    ]
    docs = table(spark, rows)
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(3, texts[0]), (4, texts[1]), (4, texts[2]), (None, texts[3]), (8, ""), (10, texts[4]), (11, texts[5])]
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter(expected)


def test_personal_data_is_replaced(spark):
    rows = [(1, "Write to some.body@mail.example.org today", "one", "a"), (2, "Nothing to hide", "one", "a"), (3, None, None, None), (3, None, None, None)]
    docs = table(spark, rows)
    found = pipeline.redact_personal_data(spark, docs, "")
    assert found.columns == docs.columns
    texts = {(row.doc_id, row.text, row.n_chars) for row in found.collect()}
    assert texts == {(1, "Write to [EMAIL] today", 22), (2, "Nothing to hide", 15), (3, None, None)}
    assert found.count() == 4


def test_sources_come_near_their_targets(spark):
    rows = [(n, "word " * 10, "one", "ab"[n % 2]) for n in range(400)]
    docs = table(spark, rows)
    mixed = pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(row.source for row in mixed.collect())
    assert taken["a"] == pytest.approx(400 * 5 / 7, abs=1)
    assert taken["b"] == pytest.approx(400 * 2 / 7, abs=1)


def test_every_stage_takes_an_empty_table(spark):
    docs = table(spark, [(1, "", "", "")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_the_whole_run_applies_every_stage(spark, scratch):
    draw = random.Random(3)
    rows = [(n, sentence(draw, language, draw.randint(20, 60)), language, "ab"[n % 2]) for n in range(120) for language in [["one", "two"][n // 2 % 2]]]
    copies = [(500 + n, rows[0][1], "one", "a") for n in range(30)]
    unknown = [(900, "Ωψξ Ωψξφ ξψΩ " * 30, None, "a")]
    table(spark, rows + copies + unknown).write.parquet(f"{scratch}/documents.parquet")
    pieces = pipeline.run(spark, scratch)
    found = {row.doc_id for row in pieces.select("doc_id").distinct().collect()}
    assert found <= set(range(120))
    assert {doc_id for doc_id in range(120) if doc_id % 2} & found
    assert all(row.length & (row.length - 1) == 0 for row in pieces.collect())
