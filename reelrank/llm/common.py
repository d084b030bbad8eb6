"""Pieces shared by the training-data operators."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers, sorts or solves at once.
ROWS_PER_TASK = 50_000


def texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null counts as an empty text."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"").to_pylist()


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words: the runs between ASCII white space."""
    return text.lower().split()


def word_count(text: Column) -> Column:
    """How many runs between ASCII white space a text has; 0 for null."""
    outer = [F.substring(text, place, 1).isin(*" \t\n\x0b\f\r").cast("int") for place in (1, -1)]
    counted = F.size(F.split(text, r"[\x20\x09-\x0D]+")) - outer[0] - outer[1]
    return F.coalesce(F.when(text != "", counted), F.lit(0)).cast("long")


def bucket_bits(rows: int) -> int:
    """Bits of a hash prefix that deals ``rows`` into buckets one task can sort."""
    return max(0, math.ceil(math.log2(max(1, rows / ROWS_PER_TASK))))


def number_rows(rows: DataFrame, groups: list[str], order: str, bits: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of the hash ``order``.

    A group may hold most of the table, so no task sorts a whole group: each
    group is cut into ranges of the hash by its top ``bits`` bits, every range
    is numbered on its own, and the counts of the ranges before it are added.
    ``rows`` is read twice, so it should be a written table.
    """
    keys = [*groups, "_range"]
    ranged = rows.withColumn("_range", F.shiftright(F.col(order), 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(*keys).orderBy(order)
    numbered = ranged.withColumn("_place", F.row_number().over(within) - 1)
    return numbered.join(starts, keys).withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_start", "_place")
