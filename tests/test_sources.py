"""Storage round trips: landing, layer tables, run state and the report."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from fleetlake.operators import anomaly
from fleetlake.schema import BRONZE_SCHEMA, RUN_HISTORY_SCHEMA
from fleetlake.session import settings, stage_table
from fleetlake.sources import bronze, report, state
from fleetlake.sources.tables import read_table, write_table

UTC = dt.timezone.utc


@pytest.fixture()
def events(spark):
    # Made-up events, including a NULL timestamp and a trailing-space id.
    rows = [
        (1, "VH_00001", dt.datetime(2026, 3, 1, 23, 59, tzinfo=UTC), 10.0, 0.0, 37.75, -122.45, True, False, False, "rain", None),
        (2, "VH_00001 ", dt.datetime(2026, 3, 2, 0, 1, tzinfo=UTC), 20.0, 0.0, 37.75, -122.45, False, False, False, "Rain", None),
        (2, "VH_00001 ", dt.datetime(2026, 3, 2, 0, 1, tzinfo=UTC), 20.0, 0.0, 37.75, -122.45, False, False, False, "Rain", None),
        (3, "VH_00002", None, None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_land_and_read_bronze(spark, events, tmp_path):
    landed = bronze.land_bronze(events, str(tmp_path / "bronze"))
    got = sorted((r.event_id, r.date) for r in landed.collect())
    assert got == [(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 2)), (3, None)]
    assert {p.name for p in (tmp_path / "bronze").iterdir() if p.is_dir()} == {
        "date=2026-03-01",
        "date=2026-03-02",
        "date=__HIVE_DEFAULT_PARTITION__",
    }
    again = bronze.land_bronze(events.limit(1), str(tmp_path / "bronze"))
    assert again.count() == 1


def test_read_bronze_fails_without_partitions(spark, tmp_path):
    with pytest.raises(bronze.NoBronzeData):
        bronze.read_bronze(spark, str(tmp_path / "missing"))
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(bronze.NoBronzeData):
        bronze.read_bronze(spark, str(empty))


def test_write_table_replaces_its_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    assert write_table(spark.range(5), path) == 5
    grown = read_table(spark, path).union(spark.range(5, 8))
    assert write_table(grown, path, replaces_input=True) == 8
    assert read_table(spark, path).count() == 8


def test_history_appends_and_missing_reads_empty(spark, tmp_path):
    path = str(tmp_path / "history")
    assert state.load_history(spark, path).count() == 0
    row = spark.createDataFrame([(dt.datetime(2026, 3, 2, tzinfo=UTC), 5, 0.1, 0.5, 10.0, 2, 0.0, 0.0, 0.0, 0.0)], RUN_HISTORY_SCHEMA)
    state.append_history(row, path)
    state.append_history(row, path)
    assert state.load_history(spark, path).count() == 2


def test_snapshots_keep_earlier_runs(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    assert state.load_snapshots(spark, path).count() == 0
    v = spark.createDataFrame([("VH_00001",), ("VH_00002",)], "vehicle_id string")
    state.save_snapshot(v, dt.datetime(2026, 3, 1, tzinfo=UTC), path)
    state.save_snapshot(v.limit(1), dt.datetime(2026, 3, 2, tzinfo=UTC), path)
    state.save_snapshot(v.limit(1), dt.datetime(2026, 3, 2, tzinfo=UTC), path)
    snaps = state.load_snapshots(spark, path)
    assert snaps.count() == 3
    assert [r.vehicle_id for r in anomaly.latest_snapshot(snaps).collect()] == ["VH_00001"]


def test_quality_report_is_one_ordered_document(spark, events, tmp_path):
    silver_like = events.drop("date")
    summary = anomaly.run_summary(silver_like)
    checks = spark.createDataFrame(
        [(2, "null", 1, "fail", 1.0), (1, "schema", 1, "pass", 0.0)], "ordinal int, check string, tier int, status string, observed double"
    )
    path = str(tmp_path / "report")
    report.write_report(report.quality_report(summary, checks), path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(files) == 1
    doc = json.loads(open(os.path.join(path, files[0])).read())
    assert doc["overall_status"] == "fail"
    assert [c["check"] for c in doc["checks"]] == ["schema", "null"]
    assert doc["summary"]["row_count"] == 4


def test_tables_are_written_by_more_tasks_than_the_session_has_partitions(spark, tmp_path):
    """So a task's share does not grow with the table until it is moved to disk and back."""
    few = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    with settings(spark, few | {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "true"}):
        rows = spark.range(10_000).repartition("id")
        write_table(rows, f"{tmp_path}/written")
        tables = [stage_table(rows, "staged"), spark.read.parquet(f"{tmp_path}/written")]
        assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
    for table in tables:
        assert table.count() == 10_000
        assert len(table.inputFiles()) > 1
