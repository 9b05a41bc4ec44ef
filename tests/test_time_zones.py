"""Jobs give UTC results whatever the session time zone."""

import pytest

from compare import diff, duck_connection
from rowtide import jobs, expected_sql


@pytest.mark.parametrize("name", ["format_temporals", "changed_since_page", "patient_flat_as_of",
                                  "snapshot_then_tail", "scan_topics"])
def test_results_do_not_follow_the_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = getattr(jobs, name)(spark, sf001)
        only_spark, only_duck = diff(df, duck_connection(sf001), expected_sql.BY_QUERY[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not only_spark and not only_duck


def test_daily_owner_days_are_utc_days(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = {r.day for r in jobs.approx_changed_patients_daily(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {r.day for r in jobs.approx_changed_patients_daily(spark, sf001).collect()}
    assert tokyo == utc
