"""Tables that are replaced as a whole while others read them.

Every publication writes its tables to a folder of its own and only then adds
one row to the list of publications. Readers follow the newest row, so they see
all tables of a publication or none, and a run that fails leaves the last good
tables in place. One writer publishes to a path at a time. Older publications
stay readable until their folders are removed by whoever owns the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_PUBLICATIONS = "number long, folder string, added array<string>"


def publications(spark: SparkSession, path: str) -> list[Row]:
    """What was published to ``path`` so far, oldest first."""
    try:
        rows = spark.read.schema(_PUBLICATIONS).parquet(f"{path}/publications").collect()
    except AnalysisException:
        return []
    return sorted(rows, key=lambda row: (row["number"], row["folder"]))


def publish(spark: SparkSession, path: str, tables: Mapping[str, DataFrame], added: Iterable[str] = ()) -> None:
    """Write ``tables`` and make them the current ones of ``path``, all together.

    ``added`` names what this publication takes in, such as the batches it
    folds. The tables may be computed from the current ones.
    """
    earlier = publications(spark, path)
    folder = f"publication-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{path}/{folder}/{name}")
    number = earlier[-1]["number"] + 1 if earlier else 1
    entry = spark.createDataFrame([(number, folder, sorted(added))], _PUBLICATIONS).coalesce(1)
    entry.write.mode("append").parquet(f"{path}/publications")


def published_table(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The current table ``name`` of ``path``, or None before the first publication."""
    earlier = publications(spark, path)
    return spark.read.parquet(f"{path}/{earlier[-1]['folder']}/{name}") if earlier else None
