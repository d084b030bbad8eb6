"""A made-up revision feed with late rows, redeliveries and bad cells."""

from datetime import datetime, timedelta

from pyspark.sql import types as T

T0 = datetime(2026, 1, 1, 0, 0, 0)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.StringType()),
        T.StructField("numVotes", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# In arrival order. Expected current ratings: a -> 7.5/700 (the late row at
# minute 30 was captured before minute 60), b -> 6.0/510 (bad rows ignored),
# c -> 8.0/90 (the tie on capture time is settled by the later arrival).
FEED = [
    ("a", "7.0", "500", at(10), at(11)),
    ("b", "6.0", "510", at(20), at(21)),
    ("a", "7.5", "700", at(60), at(61)),
    ("a", "7.2", "650", at(30), at(60 * 30)),          # late, behind a newer capture
    ("b", "NaN", "900", at(70), at(71)),                # bad rating
    ("b", "6.5", "1,204", at(80), at(81)),              # bad votes
    ("c", "8.0", "80", at(90), at(91)),
    ("c", "8.0", "90", at(90), at(95)),                 # same capture, later arrival
    ("a", "7.0", "500", at(10), at(11)),                # redelivered copy
    ("d", "\\N", "", at(100), at(101)),                 # both bad
    ("b", "6.0", "510", at(20), at(21)),                # redelivered copy
    ("e", "5.0", "600", at(60 * 24 + 5), at(60 * 24 + 6)),  # next day
]


def feed_df(spark, rows=FEED):
    return spark.createDataFrame(rows, FEED_SCHEMA)
