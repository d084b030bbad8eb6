"""Writing results and previewing them on the console."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.text import plain_decimal, preview_cell
from reelrank.session import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, without reading it."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write every row of ``df`` to ``path``, replacing what the folder held.

    Formats without nested types (CSV) get array columns as JSON text.
    A new folder is written directly. To replace an existing one, everything is
    computed into a table under the checkpoint folder first and copied from
    there, so a run whose computation fails leaves the old contents, and ``df``
    may read from ``path``. Only a failure of the copy itself can leave the
    folder incomplete; the computed table is then still there to copy again.
    Where readers must never meet a half-replaced folder, or a second write
    costs too much, use :func:`reelrank.sources.versions.publish`.
    """
    if fmt == "csv":
        df = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    if path_exists(df.sparkSession, path):
        df = materialize(df.sparkSession, df, "computed")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def preview_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    n: int = 20,
    width: int = 20,
) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order_by`` order as console text.

    Every cell becomes text as the console preview shows it: ``NULL`` for
    null, doubles in plain decimal notation that reads back exactly, and
    text longer than ``width`` characters cut to ``width - 3`` plus ``...``.
    ``position`` numbers the rows from 1. Only ``n`` rows reach the final
    numbering step, so it runs in one small task.
    """
    first = df.orderBy(*order_by).limit(n)
    cells = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = plain_decimal(value)
        cells.append(preview_cell(value, width).alias(field.name))
    position = F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position")
    return first.select(position, *cells)


def preview(df: DataFrame, n: int = 20, truncate: bool | int = False) -> None:
    """Print the first ``n`` rows; cells are cut only when ``truncate`` says so."""
    df.show(n, truncate=truncate)
