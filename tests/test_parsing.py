"""Strict number parsing: what parses and what does not, checked against Python's float."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from snapclean.functions.parsing import parse_decimal, parse_number_grouped

ACCEPTED = ["12", "-3.5", "+2", ".5", "7.", "1e3", "2.5E-2", "  80 ", "\t9\n"]
REJECTED = ["", " ", "77f", "77d", "0x1p3", "Infinity", "NaN", "1,000", "80kg", "1_000", "--1", "e3", "."]


def parse_all(spark, values, fn=parse_decimal):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(df.x)).collect()]


def test_accepted(spark):
    assert parse_all(spark, ACCEPTED) == [float(v) for v in ACCEPTED]


def test_rejected(spark):
    assert parse_all(spark, REJECTED) == [None] * len(REJECTED)


def test_commas_removed(spark):
    assert parse_all(spark, ["1,358", "7,5", "1,000"], parse_number_grouped) == [1358.0, 75.0, 1000.0]


@settings(max_examples=30, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_round_trip_of_python_floats(spark, x):
    assert parse_all(spark, [repr(x)]) == [x]
