"""Typing rules for row-image values: booleans, epoch days and epoch milliseconds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtide.functions.temporal import date_text, timestamp_text
from rowtide.functions.typing import epoch_days_to_date, epoch_millis_to_timestamp, to_bool, to_long


@pytest.mark.parametrize("text,expected", [
    ("1", True), ("0", False), ("2", False), ("1.0", True), ("1.7", True), ("-1", False),
    ("true", True), ("TRUE", True), (" True ", False), ("false", False), ("yes", False),
    (None, None),
])
def test_boolean_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(to_bool(F.col("t")).alias("b")).first()
    assert row.b is expected


def test_integers_from_text(spark):
    rows = spark.createDataFrame([("12",), ("3000000000",), ("4.0",), ("x",), (None,)], "t string")
    got = [r.v for r in rows.select(to_long(F.col("t")).alias("v")).collect()]
    assert got == [12, 3000000000, 4, None, None]


def test_epoch_days(spark):
    df = spark.createDataFrame([("13660",), ("-13107",), (None,)], "d string")
    got = [(r.d, r.t) for r in df.select(epoch_days_to_date(F.col("d")).alias("d"),
                                         date_text(epoch_days_to_date(F.col("d"))).alias("t")).collect()]
    assert got == [(dt.date(2007, 5, 27), "2007-05-27"), (dt.date(1934, 2, 12), "1934-02-12"),
                   (None, None)]


def test_epoch_millis(spark):
    df = spark.createDataFrame([("1642562463000",), (None,)], "m string")
    got = [r.t for r in df.select(timestamp_text(epoch_millis_to_timestamp(F.col("m"))).alias("t")).collect()]
    assert got == ["2022-01-19 03:21:03", None]
