"""Gated, quarantined and explained runs over made-up landings with known faults."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import anomaly, gates, quarantine
from fleetlake.operators.clean import silver_events
from fleetlake.plans import flows
from fleetlake.schema import BRONZE_SCHEMA, EVENT_COLUMNS, RUN_HISTORY_SCHEMA
from fleetlake.sources import state
from fleetlake.sources.tables import read_table, table_exists

NOON = dt.datetime(2026, 3, 28, 12, tzinfo=dt.timezone.utc)
AS_OF = NOON + dt.timedelta(hours=3)


def event(i, **changes):
    fields = dict(
        event_id=i, vehicle_id=f"VH_0000{i % 3}", ts=NOON + dt.timedelta(minutes=i), speed_mph=60.0, accel=0.0,
        lat=37.75, lon=-122.45, autopilot_engaged=True, disengagement=i == 4, hard_brake=False, weather="rain",
    )
    fields.update(changes)
    return tuple(fields[c] for c in EVENT_COLUMNS) + (NOON.date(),)


CLEAN = [event(i) for i in range(1, 10)]
DIRTY = [
    event(20, speed_mph=None),
    event(21, speed_mph=130.0, lat=0.0, lon=0.0),
    event(22, vehicle_id=None, ts=None, accel=-11.0),
    event(24, event_id=None),
    event(23, weather=None, accel=10.0, speed_mph=120.0),
]


@pytest.fixture()
def layout(tmp_path):
    return flows.Layout(str(tmp_path / "lake"))


def landed(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def report(layout):
    [file] = Path(layout.report).glob("*.json")
    return json.loads(file.read_text())


def record_runs(spark, layout, rows=9, count=3):
    runs = [(NOON - dt.timedelta(days=d), rows, 1 / 9, 1.0, 3600.0, 3, 0.0, 0.0, 0.0, 0.0) for d in range(count, 0, -1)]
    state.append_history(spark.createDataFrame(runs, RUN_HISTORY_SCHEMA), layout.history)
    fleet = spark.createDataFrame([("VH_00000",), ("VH_00001",), ("VH_00002",)], "vehicle_id string")
    state.save_snapshot(fleet, NOON - dt.timedelta(days=1), layout.snapshots)


def test_a_full_run_passes_and_is_recorded(spark, layout):
    record_runs(spark, layout)
    checks = flows.gated_run(landed(spark, CLEAN), layout, AS_OF).collect()
    names = ["schema", "null", "range", "uniqueness", "referential_integrity", *anomaly.TIER2_CHECKS]
    assert [tuple(r) for r in checks] == [(i + 1, name, 1 if i < 5 else 2, "pass") for i, name in enumerate(names)]
    assert all(table_exists(spark, layout.path(name)) for name in flows.GOLD_TABLES + flows.ANALYTICS_TABLES)
    assert state.load_history(spark, layout.history).count() == 4
    newest = anomaly.latest_snapshot(state.load_snapshots(spark, layout.snapshots))
    assert newest.count() == 3 and report(layout)["overall_status"] == "pass"


def test_a_run_can_leave_the_history_alone(spark, layout):
    record_runs(spark, layout)
    assert flows.gated_run(landed(spark, CLEAN), layout, AS_OF, no_append=True).count() == 13
    assert state.load_history(spark, layout.history).count() == 3


def test_a_failed_gate_halts_before_gold(spark, layout):
    checks = flows.gated_run(landed(spark, CLEAN + DIRTY), layout, AS_OF).collect()
    assert [(r.check, r.status) for r in checks] == [("schema", "pass"), ("null", "fail"), ("range", "fail"), ("uniqueness", "fail")]
    assert not any(table_exists(spark, layout.path(name)) for name in flows.GOLD_TABLES + flows.ANALYTICS_TABLES)
    assert state.load_history(spark, layout.history).count() == 0
    told = {c["check"]: {f["item"]: f for f in c["findings"]} for c in report(layout)["checks"]}
    assert told["range"]["lat"]["observed"] == 1 and told["range"]["lat"]["threshold"] == "from 37.7 to 37.83"
    assert told["null"]["ts"]["detail"] == "1 events have no ts"


def test_orphans_halt_before_analytics(spark, layout, monkeypatch):
    build = flows.build_gold

    def lose_weather(silver, layout):
        build(silver, layout)
        silver.sparkSession.createDataFrame([], "weather_key long, condition string").write.mode("overwrite").parquet(layout.path("dim_weather"))

    monkeypatch.setattr(flows, "build_gold", lose_weather)
    checks = flows.gated_run(landed(spark, CLEAN), layout, AS_OF).collect()
    assert len(checks) == 5 and (checks[-1].check, checks[-1].status) == ("referential_integrity", "fail")
    with pytest.raises(flows.PublishHalted, match="'dim_weather': 9"):
        flows.quarantine_publish(landed(spark, CLEAN), layout)
    assert not any(table_exists(spark, layout.path(name)) for name in flows.ANALYTICS_TABLES)


def test_clean_rows_of_a_dirty_landing_are_published(spark, layout, caplog):
    bronze = landed(spark, CLEAN + DIRTY)
    found = flows.quarantine_publish(bronze, layout).collect()
    assert {(r.event_id, r.field, r.problem, r.value) for r in found} == {
        (20, "speed_mph", "null", None),
        (21, "speed_mph", "range", 130.0),
        (21, "lat", "range", 0.0),
        (21, "lon", "range", 0.0),
        (22, "vehicle_id", "null", None),
        (22, "ts", "null", None),
        (22, "accel", "range", -11.0),
        (None, "event_id", "null", None),
    }
    silver = read_table(spark, layout.path("silver_events"))
    assert {r.event_id for r in silver.collect()} == {*range(1, 10), 23}
    assert {r.status for r in gates.tier1_checks(silver).collect()} == {"pass"}
    metric = read_table(spark, layout.path("metric_safety")).where("slice_dimension = 'overall'").first()
    # Each vehicle's events are 3 minutes apart, so 3 miles; the event without weather has no place in the fact.
    assert metric.event_count == 9 and metric.total_miles == pytest.approx(18)
    assert "silver has 10 rows but the fact has 9" in caplog.text


def test_quarantine_counts_are_those_of_the_gates(spark, odd_dir):
    silver = silver_events(spark.read.parquet(f"{odd_dir}/telemetry_bronze.parquet"))
    judged = quarantine.with_problems(silver)
    found = {(r.problem, r.field): r["count"] for r in quarantine.offending_fields(judged).groupBy("problem", "field").count().collect()}
    nulls, ranges = gates.null_check(silver).first().asDict(), gates.range_check(silver).first().asDict()
    expected = {("null", c[5:]): n for c, n in nulls.items() if c.startswith("null_")} | {("range", c[4:]): n for c, n in ranges.items() if c.startswith("bad_")}
    assert found == {k: n for k, n in expected.items() if n}
    assert judged.where(F.size("problems") > 0).count() + quarantine.clean_rows(judged).count() == silver.count()


def test_evidence_explains_a_volume_drop(spark, layout):
    record_runs(spark, layout, rows=30)
    flows.transform_rebuild(landed(spark, CLEAN), layout)
    rows = {(r.check, r.item): r for r in flows.explained_audit(spark, layout, AS_OF).collect()}
    assert len(rows) == 11 + 4 + 4 + 1 + 4 + 8 and all(r.threshold and r.detail for r in rows.values())
    drop = rows["volume_drop", "volume_drop"]
    assert (drop.status, drop.observed, drop.baseline_mean, drop.baseline_std, drop.baseline_q1) == ("fail", 9.0, 30.0, 0.0, None)
    drift = rows["drift_disengagement_rate", "drift_disengagement_rate"]
    assert drift.baseline_q1 == drift.baseline_q3 == pytest.approx(1 / 9) and drift.baseline_std is None
    assert rows["vehicle_dropout", "vehicle_dropout"].previous_vehicles == 3
    assert report(layout)["overall_status"] == "fail"


def test_the_schema_finding_names_the_columns(spark):
    from fleetlake.operators.evidence import silver_evidence

    silver = silver_events(landed(spark, CLEAN)).drop("weather").withColumn("accel", F.lit("x").cast("string").try_cast("float"))
    rows = {r.item: r for r in silver_evidence(silver).where("check = 'schema'").collect()}
    assert {item for item, r in rows.items() if r.observed} == {"accel", "weather"}
    assert rows["weather"].detail == "missing or mistyped columns: accel, weather" and rows["ts"].status == "fail"


def test_stored_silver_lies_in_vehicle_order(spark, layout):
    """Alike readings side by side take less space."""
    landing = spark.createDataFrame([event(i) for i in range(1, 200)], BRONZE_SCHEMA)
    stored = flows.build_silver(landing, layout)
    placed = stored.select(F.input_file_name().alias("file"), "vehicle_id", "ts").collect()
    for file in {row["file"] for row in placed}:
        rows = [(row["vehicle_id"], row["ts"]) for row in placed if row["file"] == file]
        assert rows == sorted(rows)


def test_judged_events_are_stored_without_derived_columns(spark, layout, monkeypatch):
    staged = []
    stage = flows.stage_table
    monkeypatch.setattr(flows, "stage_table", lambda df, tag: staged.append(df.columns) or stage(df, tag))
    flows.quarantine_publish(spark.createDataFrame(CLEAN + DIRTY, BRONZE_SCHEMA), layout)
    assert staged == [[*EVENT_COLUMNS, "problems"]]
    assert read_table(spark, layout.path("silver_events")).columns == silver_events(spark.createDataFrame(CLEAN, BRONZE_SCHEMA)).columns
