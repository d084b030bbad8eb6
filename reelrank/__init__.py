"""Film-catalogue analytics on Spark.

Reads a catalogue of titles, ratings, alternate titles, credits and people,
ranks titles by a vote-weighted rating, enriches the ranking with alternate
titles and credited people, and checks, stages, merges and streams the
catalogue's data. Every job is a lazy DataFrame plan built from Spark's own
functions; the caller owns the ``SparkSession``.
"""

from reelrank.config import CREDIT_CATEGORIES, ReportConfig

__all__ = ["CREDIT_CATEGORIES", "ReportConfig"]
