"""Command line of the catalogue report.

    spark-submit -m reelrank [--config config.json] [key=value ...]

The JSON config holds the five drop paths (``title_basic``,
``title_rating``, ``title_akas``, ``title_principal``, ``name_basic``),
``output_path``, ``top_n`` and ``minimum_votes``. Each ``key=value`` argument
overrides one entry. ``top_n`` and ``minimum_votes`` must be non-negative
whole numbers; anything else stops the job before it reads or writes data.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from reelrank.config import ReportConfig
from reelrank.plans.report import run_report

log = logging.getLogger("reelrank")


def parse_args(argv: list[str]) -> ReportConfig:
    parser = argparse.ArgumentParser(prog="reelrank", description="Rank a film catalogue and save the report.")
    parser.add_argument("--config", help="JSON file with paths and parameters")
    parser.add_argument("overrides", nargs="*", help="key=value settings that override the config")
    args = parser.parse_args(argv)
    config = ReportConfig.from_file(args.config) if args.config else ReportConfig()
    return config.with_overrides(args.overrides)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, str]:
    """Run the report; ``spark`` defaults to the active or a new session."""
    config = parse_args(sys.argv[1:] if argv is None else argv)
    session = spark or SparkSession.builder.appName("reelrank-report").getOrCreate()
    log.info("ranking top %d titles with at least %d votes", config.top_n, config.minimum_votes)
    paths = run_report(session, config)
    log.info("saved %s", ", ".join(paths.values()))
    return paths
