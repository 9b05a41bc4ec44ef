"""Results do not depend on the order or partitioning of the input records."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from rowtide.operators import state
from rowtide.plans.patient_flat import patient_flat_from_raw
from rowtide.sources import change_log


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/change_records.parquet").select(*change_log.RAW_COLUMNS)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_flat_table_ignores_record_order(spark, raw, parts, seed):
    baseline = patient_flat_from_raw(raw)
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    cols = baseline.columns
    assert spark_rows(patient_flat_from_raw(shuffled), cols) == spark_rows(baseline, cols)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_latest_events_ignore_record_order(spark, raw, parts, seed):
    def latest(r):
        ev = change_log.decode_records(r)
        return state.latest_event(ev.select(*state.ROW_KEY, "op", "ts_ms", "seq", "partition"))
    baseline = latest(raw)
    shuffled = latest(raw.orderBy(F.rand(seed)).repartition(parts))
    cols = baseline.columns
    assert spark_rows(shuffled, cols) == spark_rows(baseline, cols)
