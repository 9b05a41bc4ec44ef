"""Plan properties: filters reach the scan, and batch jobs run without Python or cartesian products."""

import pytest

from rowtide import jobs
from rowtide.plans.patient_flat import current_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_filter_reaches_parquet_scan(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/change_records.parquet")
    plan = current_table(raw, "person")._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,emr_east.clinic.person)" in plan


@pytest.mark.parametrize("name", ["patient_flat_table", "current_obs", "debounce_person",
                                  "person_session_join", "propagate_keys", "patient_documents",
                                  "session_latest_events", "column_census_from_log"])
def test_batch_jobs_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_the_flat_table_is_written_with_all_it_is_made_from(spark, sf0001):
    from pathlib import Path

    from rowtide.session import checkpoint_root
    flat = jobs.patient_flat_table(spark, sf0001)
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def newest(name):
        return spark.read.parquet(str(max(root.glob(f"{name}-*"), key=lambda p: p.stat().st_mtime) / "rows"))

    assert newest("patient-flat-upserts").filter("op = 'upsert'").count() == newest("patient-flat").count() == flat.count() > 0
    assert newest("current-patient_identifier_type").count() > 0
    assert newest("quarantine").columns == ["topic", "partition", "offset", "reason", "value"]


def test_landed_log_prunes_topic_folders(spark, sf0001, tmp_path):
    from rowtide.sources.change_log import land_change_log, read_change_records
    landed = str(tmp_path / "log")
    land_change_log(spark.read.parquet(f"{sf0001}/change_records.parquet"), landed)
    raw = read_change_records(spark, landed)
    person = current_table(raw, "person")
    plan = person._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan and "emr_east.clinic.person" in plan
    assert person.count() == jobs.current_person(spark, sf0001).count()


def test_small_identifier_types_are_broadcast(spark, sf0001):
    joined = jobs.typed_identifiers(spark, sf0001)
    joined.collect()  # the join is chosen from the sizes met while running
    assert "BroadcastHashJoin" in _plan(joined)


def test_owner_sessions_partition_windows_by_time_bucket(spark, sf0001):
    plan = jobs.debounce_person(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    # The per-event windows partition by owner and time bucket, so one owner
    # spreads over many tasks; only the small per-bucket summary is windowed by owner.
    assert any("_bucket" in line.split("], [")[-1] for line in windows)
