"""The catalogue report: rank once, then save every result.

The report reads the five catalogue drops (tab-separated text, plain or
gzip, bound by header name; or their staged Parquet tables), ranks the
titles once, keeps that small ranking
in memory for its consumers, and saves four results, each to its own folder
under the output path, replacing earlier runs:

``top_titles``, ``alternate_titles``, ``credited_people`` and ``most_credited``.

The ranked titles' credits are written once and feed both people results.
The kept ranking is released when the report ends, also when it fails.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.config import ReportConfig
from reelrank.operators import enrich, filters, ranking
from reelrank.session import materialize
from reelrank.sources.sinks import write_table
from reelrank.sources.tsv import read_tsv, require_columns

RESULTS = ("top_titles", "alternate_titles", "credited_people", "most_credited")

# The columns and types of each saved result.
RESULT_SCHEMAS = {
    "top_titles": T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("primaryTitle", T.StringType()),
            T.StructField("originalTitle", T.StringType()),
            T.StructField("finalRating", T.DoubleType()),
        ]
    ),
    "alternate_titles": T.StructType(
        [
            T.StructField("titleId", T.StringType()),
            T.StructField("primaryTitle", T.StringType()),
            T.StructField("titleList", T.ArrayType(T.StringType())),
        ]
    ),
    "credited_people": T.StructType(
        [T.StructField("tconst", T.StringType()), T.StructField("personList", T.ArrayType(T.StringType()))]
    ),
    "most_credited": T.StructType(
        [
            T.StructField("nconst", T.StringType()),
            T.StructField("primaryName", T.StringType()),
            T.StructField("titleCount", T.LongType()),
            T.StructField("creditCount", T.LongType()),
        ]
    ),
}

# The columns the report needs from each drop.
REPORT_COLUMNS = {
    "title_basic": ("tconst", "titleType", "primaryTitle", "originalTitle"),
    "title_rating": ("tconst", "averageRating", "numVotes"),
    "title_akas": ("titleId", "title"),
    "title_principal": ("tconst", "nconst", "category"),
    "name_basic": ("nconst", "primaryName"),
}


def result_path(output_path: str, name: str) -> str:
    return f"{output_path.rstrip('/')}/{name}"


def read_drops(spark: SparkSession, config: ReportConfig) -> dict[str, DataFrame]:
    """Open the five drops, failing before any data is read if a path or a
    required column is missing."""
    missing = [key for key in REPORT_COLUMNS if key not in config.paths]
    if missing:
        raise ValueError(f"no path configured for {missing}")
    if config.input_format == "parquet":
        return {
            key: require_columns(spark.read.parquet(config.paths[key]), columns, config.paths[key])
            for key, columns in REPORT_COLUMNS.items()
        }
    return {
        key: read_tsv(spark, config.paths[key], columns)
        for key, columns in REPORT_COLUMNS.items()
    }


def run_report(spark: SparkSession, config: ReportConfig) -> dict[str, str]:
    """Compute and save the report; return the folder of each result."""
    if not config.output_path:
        raise ValueError("the report needs an output_path")
    drops = read_drops(spark, config)
    typed = filters.cast_ratings(drops["title_rating"])
    ranked = ranking.top_titles(
        drops["title_basic"], typed, config.top_n, config.minimum_votes, config.title_type
    ).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {name: result_path(config.output_path, name) for name in RESULTS}
    try:
        # Both results about people read the written table, so the people drop is parsed once.
        named = materialize(
            spark,
            enrich.named_ranked_credits(ranked, drops["title_principal"], drops["name_basic"], config.categories),
            "named-credits",
        )
        results = {
            "top_titles": ranked,
            "alternate_titles": enrich.alternate_titles(ranked, drops["title_akas"]),
            "credited_people": enrich.people_lists(named),
            "most_credited": enrich.credit_counts(named, 10),
        }
        for name in RESULTS:
            write_table(results[name], paths[name], config.output_format)
    finally:
        ranked.unpersist()
    return paths


def read_result(spark: SparkSession, output_path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One saved result; CSV results get their columns typed and lists decoded from JSON."""
    path = result_path(output_path, name)
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    schema = RESULT_SCHEMAS[name]
    text = spark.read.option("header", True).schema(
        T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    ).csv(path)
    return text.select(
        *[
            F.from_json(f.name, f.dataType).alias(f.name)
            if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_report(spark: SparkSession, output_path: str, fmt: str = "parquet") -> DataFrame:
    """The saved ranking with each title's saved alternate titles and people.

    One row per ranked row; ``titleList`` and ``personList`` are null where
    the title has no saved row. Titles match on id and primary title, a null
    primary title matching a null one. ``fmt`` is the format the report was
    saved in.
    """
    top = read_result(spark, output_path, "top_titles", fmt)
    titles = read_result(spark, output_path, "alternate_titles", fmt)
    people = read_result(spark, output_path, "credited_people", fmt).withColumnRenamed("tconst", "personsOf")
    same_title = (top["tconst"] == titles["titleId"]) & top["primaryTitle"].eqNullSafe(titles["primaryTitle"])
    return (
        top.join(titles, same_title, "left")
        .join(people, top["tconst"] == people["personsOf"], "left")
        .select(top["tconst"], top["primaryTitle"], "originalTitle", "finalRating", "titleList", "personList")
    )
