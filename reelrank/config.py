"""Parameters of the catalogue report and their command-line overrides."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

# Credit categories whose people the report lists, matched exactly.
CREDIT_CATEGORIES = ("actor", "actress", "director", "producer")

TABLE_KEYS = ("title_basic", "title_rating", "title_akas", "title_principal", "name_basic")
INTEGER_KEYS = ("top_n", "minimum_votes")


@dataclass(frozen=True)
class ReportConfig:
    """Where the report reads and writes, and how it ranks.

    ``paths`` maps each of the five table keys to a file or folder of
    tab-separated text (plain or gzip-compressed), or, with ``input_format``
    ``parquet``, to a Parquet table such as one written by staging.
    """

    paths: dict = field(default_factory=dict)
    output_path: str | None = None
    top_n: int = 10
    minimum_votes: int = 500
    title_type: str = "movie"
    categories: tuple = CREDIT_CATEGORIES
    output_format: str = "parquet"
    input_format: str = "tsv"

    def __post_init__(self):
        for key in INTEGER_KEYS:
            check_count(key, getattr(self, key))
        if self.input_format not in ("tsv", "parquet"):
            raise ValueError(f"input_format must be tsv or parquet, got {self.input_format!r}")

    @classmethod
    def from_dict(cls, values: dict) -> "ReportConfig":
        """Build a config from a dict shaped like the JSON config file."""
        paths = {key: values[key] for key in TABLE_KEYS if key in values}
        kwargs = {
            k: values[k] for k in ("output_path", "title_type", "output_format", "input_format") if k in values
        }
        for key in INTEGER_KEYS:
            if key in values:
                kwargs[key] = parse_count(key, values[key])
        if "categories" in values:
            kwargs["categories"] = tuple(values["categories"])
        return cls(paths=paths, **kwargs)

    @classmethod
    def from_file(cls, path: str) -> "ReportConfig":
        with open(path, encoding="utf-8") as handle:
            return cls.from_dict(json.load(handle))

    def with_overrides(self, overrides: list[str]) -> "ReportConfig":
        """Apply ``key=value`` overrides given as command-line text.

        Numbers are parsed as whole numbers and checked before any data is
        read, so a threshold never compares as text.
        """
        changes: dict = {}
        paths = dict(self.paths)
        for item in overrides:
            key, sep, value = item.partition("=")
            key = key.strip()
            if not sep or not key:
                raise ValueError(f"override {item!r} is not of the form key=value")
            if key in INTEGER_KEYS:
                changes[key] = parse_count(key, value)
            elif key in TABLE_KEYS:
                paths[key] = value
            elif key in ("output_path", "title_type", "output_format", "input_format"):
                changes[key] = value
            elif key == "categories":
                changes[key] = tuple(v for v in value.split(",") if v)
            else:
                raise ValueError(f"unknown override {key!r}")
        return replace(self, paths=paths, **changes)


def parse_count(name: str, value) -> int:
    """Read a non-negative whole number from an int or its decimal text."""
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a whole number, got {value!r}")
    if isinstance(value, int):
        return check_count(name, value)
    text = str(value).strip()
    if not text.isascii() or not text.lstrip("+").isdigit():
        raise ValueError(f"{name} must be a non-negative whole number, got {value!r}")
    return check_count(name, int(text))


def check_count(name: str, value) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be a whole number, got {value!r}")
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")
    return value
