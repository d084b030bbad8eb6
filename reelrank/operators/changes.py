"""What changed between two versions of a table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str = "tconst") -> DataFrame:
    """One row per key that differs: ``change`` and the ``changed_columns`` in table order.

    ``change`` is ``added``, ``removed`` or ``changed``. Values compare
    exactly, with null equal to null. Rows that share a key are copies and
    count once. Both tables need the same columns; their order may differ.
    """
    columns = [name for name in new.columns if name != key]
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the versions have different columns: {sorted(old.columns)} and {sorted(new.columns)}")

    def version(table: DataFrame, name: str) -> DataFrame:
        return table.dropDuplicates([key]).select(key, F.struct(*[F.col(column) for column in columns]).alias(name))

    both = version(old, "old").join(version(new, "new"), key, "full_outer")
    differing = [F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), F.lit(name)) for name in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed_columns = F.when(change == "changed", F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    found = both.select(key, change.alias("change"), changed_columns.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
