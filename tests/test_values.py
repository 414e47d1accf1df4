"""Whitespace, date, number and postal-code rules on awkward cells (made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starledger.functions.text import clean_postal_code, has_outer_whitespace, is_missing, strip_outer
from starledger.functions.values import parse_day, parse_decimal


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_unicode_whitespace(spark):
    values = ["　ab c\t", "\xa0x\x1c", " \t ", "in ner", None, " y "]
    assert _one(spark, values, strip_outer) == ["ab c", "x", "", "in ner", None, "y"]
    assert _one(spark, values, is_missing) == [False, False, True, False, True, False]
    assert _one(spark, values, has_outer_whitespace) == [True, True, True, False, False, True]


def test_days(spark):
    values = ["2021-02-28", "2021-02-28 00:00:00", "2021-02-30", "31/12/2021", "TBD", "", "2021-2-3",
              "2020-02-29", "2021-02-28 25:00:00"]
    assert _one(spark, values, parse_day) == [dt.date(2021, 2, 28), dt.date(2021, 2, 28), None, None, None,
                                              None, None, dt.date(2020, 2, 29), None]


def test_decimals(spark):
    values = ["1.5e3", "-2.5E-5", "2.00005", "inf", "NaN", "1,234.5", "abc", ".5", "5.", "+3"]
    got = _one(spark, values, parse_decimal)
    assert got[:3] == [Decimal("1500"), Decimal("-0.000025"), Decimal("2.00005")]
    assert got[3:7] == [None, None, None, None]
    assert got[7:] == [Decimal("0.5"), Decimal("5"), Decimal("3")]


def test_postal_codes(spark):
    values = ["00512", "512.0", " 01002.0 ", "12A.0", "512.00", "512"]
    assert _one(spark, values, clean_postal_code) == ["00512", "512", "01002", "12A.0", "512.00", "512"]
