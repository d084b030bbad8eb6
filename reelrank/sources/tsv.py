"""Scanning tab-separated catalogue drops.

A drop is a file or a folder of files, plain or gzip-compressed (the codec
follows the file extension), each starting with a header line. Cells are read
as text and bound to columns by header name, never by position. Double quotes
are ordinary characters, so a title that starts with a quote reads unchanged;
an empty cell reads as null and the missing marker ``\\N`` stays text unless
``null_value`` says otherwise.

A gzip file cannot be split, so one task reads each file: deliver large
drops as folders of many files, and stage them to Parquet once
(``reelrank.sources.staging``) instead of re-reading the text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_tsv(
    spark: SparkSession,
    path: str | list[str],
    columns: Iterable[str] | None = None,
    quote: str = "",
    null_value: str | None = None,
) -> DataFrame:
    """Read tab-separated text with a header into nullable string columns.

    ``columns`` names the columns the caller needs; they are selected by
    header name and a missing one raises ``ValueError`` before any data is
    read. ``quote`` is the quote character ("" turns quoting off) and
    ``null_value`` an extra text that reads as null.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", quote)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    # The column names come from the first file's header. Reading again with
    # them as the schema and header checking on makes Spark compare every
    # file's header with it, so a file whose columns are in another order
    # fails the read instead of being bound by position.
    names = reader.csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    df = reader.schema(schema).option("enforceSchema", False).csv(path)
    if columns is None:
        return df
    return require_columns(df, columns, str(path))


def require_columns(df: DataFrame, columns: Iterable[str], source: str = "input") -> DataFrame:
    """Select ``columns`` by name, failing early when any is missing."""
    wanted = list(columns)
    missing = [name for name in wanted if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks required column(s) {missing}; it has {df.columns}")
    return df.select(*wanted)


def write_tsv(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write ``df`` as tab-separated text with a header, one file per partition.

    Null and empty text both become an empty cell and every other value is
    written as its literal text, unquoted, so ``read_tsv`` reads it back
    unchanged. Values must not contain tabs or line breaks.
    """
    writer = (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
