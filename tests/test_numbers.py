"""Reading numbers and flags from catalogue text."""

import random
import re

from pyspark.sql import functions as F

from reelrank.functions import comma_list, decimal_number, digits_int, flag, missing_to_null, whole_number

from tests.conftest import make_df

# Made-up cells shaped like the catalogue drops, malformed ones included.
VOTE_CELLS = [
    ("500", 500), (" 812", 812), ("812 ", 812), ("-3", -3), ("+7", 7), ("0500", 500),
    ("1,204", None), ("500.5", None), ("9e3", None), ("12k", None), ("NaN", None),
    ("\\N", None), ("", None), (None, None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("٣", None), ("5\t", None),
]

RATING_CELLS = [
    ("7.3", 7.3), ("10.5", 10.5), (" 8 ", 8.0), ("-3", -3.0), ("+2.50", 2.5), ("7,3", None),
    ("NaN", None), ("n/a", None), ("\\N", None), ("", None), (None, None), ("7.", None),
    (".5", None), ("1e2", None), ("Infinity", None),
]


def test_whole_number(spark):
    df = make_df(spark, [(c,) for c, _ in VOTE_CELLS], ["v"])
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [want for _, want in VOTE_CELLS]


def test_decimal_number(spark):
    df = make_df(spark, [(c,) for c, _ in RATING_CELLS], ["v"])
    got = [r[0] for r in df.select(decimal_number("v")).collect()]
    assert got == [want for _, want in RATING_CELLS]


def test_text_typing(spark):
    df = make_df(
        spark,
        [("1", "1999", "Drama,Comedy"), ("0", " 42 ", "\\N"), ("x", "90 min", ""), (None, "\\N", "a,,b,")],
        ["flag", "digits", "list"],
    )
    rows = df.select(
        flag("flag"), digits_int(missing_to_null("digits")), comma_list(missing_to_null("list"))
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, 1999, ["Drama", "Comedy"]),
        (False, 42, None),
        (None, None, None),
        (None, None, ["a", "", "b", ""]),
    ]


def test_missing_marker_only_exact(spark):
    df = make_df(spark, [("\\N",), ("\\N ",), ("",), ("N",)], ["c"])
    assert [r[0] for r in df.select(missing_to_null(F.col("c"))).collect()] == [None, "\\N ", None, "N"]


def _python_whole(text):
    if text is None:
        return None
    body = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", body):
        return None
    value = int(body)
    return value if -(2**63) <= value < 2**63 else None


def _python_decimal(text):
    if text is None:
        return None
    body = text.strip(" ")
    return float(body) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", body) else None


def test_number_rules_match_a_plain_implementation(spark):
    # Random cells built from the characters that make malformed numbers.
    rng = random.Random(20260101)
    alphabet = "0123456789  +-.,eEkN\\\tx"
    cells = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    cells += ["9" * 19, "9" * 20, "-" + "9" * 19, "00000000000000000000001", None]
    df = make_df(spark, [(c,) for c in cells], ["v"])
    got = df.select(whole_number("v").alias("w"), decimal_number("v").alias("d")).collect()
    assert [r.w for r in got] == [_python_whole(c) for c in cells]
    assert [r.d for r in got] == [_python_decimal(c) for c in cells]
