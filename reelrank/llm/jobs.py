"""One job per operator over a folder of Parquet tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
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
    vector_codes,
    vectors,
)
from reelrank.session import materialize

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a suffix tree learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    scored = suffix_trees.score_texts(spark, docs, remainder(F.col("doc_id"), 10) != 0)
    held_out = (remainder(F.col("doc_id"), 10) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document, and compare them."""
    docs = text_trees.with_next(_table(spark, folder, "documents").select("doc_id", "text"), ["text"])
    edited = docs.select(
        "doc_id", "text", "next_text", text_trees.replace_end(F.col("text"), F.col("next_text")).alias("edited")
    )
    trees = edited.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        text_trees.text_tree(F.col("text")).alias("tree"),
        text_trees.text_tree(F.col("edited")).alias("edited_tree"),
        text_trees.text_tree(F.col("next_text")).alias("next_tree"),
    )
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text_trees.fingerprint(F.col("tree")).alias("fingerprint"),
        text_trees.fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        text_trees.likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        text_trees.likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_selector(spark, docs))
    counts = [F.size(personal_data.of_kind(F.col("rule_spans"), kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.written_spans(F.col("rule_spans")), 256).alias("base_sha256"),
        personal_data.written_spans(F.col("all_spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    shards = sharding.balance_shards(spark, _table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    table = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vectors.nearest_vectors(spark, table, table.where("vec_id % 50 = 0"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into training sequences and describe every piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mix_sources(spark, _table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with models learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    models = languages.learn_languages(docs.where(remainder(F.col("doc_id"), 3) != 1))
    predicted = languages.identify_languages(docs.select("doc_id", "text"), models)
    return predicted.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = articles.article_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by their SimHash fingerprints."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every vector, with its error and that of all vectors with its label."""
    codes, codebooks = vector_codes.compress_vectors(spark, _table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    written = hashlib.sha256(",".join(str(number) for codebook in codebooks for number in codebook.ravel().tolist()).encode()).hexdigest()
    codes = materialize(spark, codes, "vector-codes")
    errors = materialize(spark, codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = codes["label"].eqNullSafe(errors["label"])
    return codes.join(errors, same).select("vec_id", "code", "error", "label_error", F.lit(written).alias("codebooks_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their word triples."""
    return shingle_joins.similar_groups(spark, _table(spark, folder, "documents"))
