"""Rendering dates and times as readable text.

The capture sends dates as epoch days, datetimes as epoch milliseconds and
times of day as microseconds since midnight; reports want text. Timestamps
render in ``zone`` (UTC by default) whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_FORMAT = "HH:mm:ss"


def date_text(col: Column) -> Column:
    return F.date_format(col, DATE_FORMAT)


def timestamp_text(col: Column, zone: str = "UTC") -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``zone``, whatever the session zone."""
    utc_wall = F.to_utc_timestamp(col, F.current_timezone())
    shifted = utc_wall if zone == "UTC" else F.from_utc_timestamp(utc_wall, zone)
    return F.date_format(shifted, DATETIME_FORMAT)


def time_of_day_text(micros: Column) -> Column:
    """Microseconds since midnight as ``HH:mm:ss``."""
    instant = F.timestamp_micros(micros.try_cast("bigint"))
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), TIME_FORMAT)


def format_temporals(df: DataFrame, spec: dict[str, str], zone: str = "UTC",
                     suffix: str = "_text") -> DataFrame:
    """Adds a text column per entry of ``spec`` (column name to ``date``, ``timestamp`` or ``time``)."""
    out = df
    for name, kind in spec.items():
        c = F.col(name)
        if kind == "date":
            text = date_text(c)
        elif kind == "timestamp":
            text = timestamp_text(c, zone)
        elif kind == "time":
            text = time_of_day_text(c)
        else:
            raise ValueError(f"unknown temporal kind {kind!r}")
        out = out.withColumn(name + suffix, text)
    return out
