"""Column expressions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from colsift.functions import (
    is_finite, parse_digits_key, parse_month_day_year, parse_plain_double, parse_yes_no)


def test_parse_plain_double(spark):
    texts = ["1.5", " 2.25 ", "-3", "+4.0", "1e3", "NaN", "x", "", "1,234.5", None, "1.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_plain_double("s")).collect()]
    assert got[:5] == [1.5, 2.25, -3.0, 4.0, 1000.0]
    assert math.isnan(got[5])
    assert got[6:] == [None] * 6


def test_parse_month_day_year(spark):
    texts = ["02-03-2019", "2-3-2019", "02-30-2019", "13-01-2019", "2019-02-03", "", None,
             " 2-3-2019", "2-3-19", "02-29-2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_month_day_year("s")).collect()]
    assert got == [dt.date(2019, 2, 3), dt.date(2019, 2, 3), None, None, None, None, None,
                   None, None, dt.date(2024, 2, 29)]


def test_parse_digits_key_and_flags(spark):
    df = spark.createDataFrame([(" 003000000123 ", " y"), ("30000x", "N "), (None, "maybe")],
                               "k string, f string")
    got = df.select(parse_digits_key("k"), parse_yes_no("f")).collect()
    assert [tuple(r) for r in got] == [(3000000123, True), (None, False), (None, None)]


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0, 1), (math.nan, None), (math.inf, 2), (-math.inf, 0), (None, 5)],
                               "x double, i int")
    got = [tuple(r) for r in df.select(is_finite("x"), is_finite("i")).collect()]
    assert got == [(True, True), (False, False), (False, True), (False, True), (False, True)]
