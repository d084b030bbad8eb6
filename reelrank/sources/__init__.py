"""Reading the catalogue (Parquet tables, tab-separated drops) and writing results."""

from reelrank.sources.catalogue import load_table, load_tables
from reelrank.sources.sinks import preview, preview_rows, write_table
from reelrank.sources.tsv import read_tsv, require_columns

__all__ = [
    "load_table",
    "load_tables",
    "preview",
    "preview_rows",
    "read_tsv",
    "require_columns",
    "write_table",
]
