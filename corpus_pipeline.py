"""Turn raw documents into training sequences.

Five stages, each working on what the one before it kept: texts in no known
language go, one document of each near-duplicate group stays, personal data is
replaced by its kind, sources are mixed to their target shares, and what
remains is cut into token sequences. Every stage's result is written, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import languages, mixing, near_duplicates, packing, personal_data
from reelrank.llm.jobs import tokenizer_path
from reelrank.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit no language of the labelled documents."""
    judged = languages.identify_languages(docs, languages.learn_languages(docs))
    return judged.where(~F.col("rejected")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id, or any if none has an id.

    Equal rows count as one document; rows that share an id but not a text are
    documents of their own.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(spark, docs.select(key.alias("doc_id"), "text"))
    named = docs.select(key.alias("_key"), F.col("doc_id").alias("_id")).distinct()
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_key"))["_key"]
    kept = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(named, "_key").groupBy("component_id").agg(first.alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = personal_data.find_personal_data(docs, personal_data.learn_selector(spark, docs))
    redacted = found.withColumn(
        "text", F.when(F.size("all_spans") > 0, personal_data.redact(F.col("text"), F.col("all_spans"))).otherwise(F.col("text"))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words."""
    mixed = mixing.mix_sources(spark, docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into token sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus-stage")
    return docs
