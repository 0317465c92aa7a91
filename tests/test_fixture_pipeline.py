"""A hand-worked eight-row landing followed from bronze to the served views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import gates, scenarios, star
from fleetlake.operators.clean import silver_events
from fleetlake.schema import BRONZE_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(h, m):
    return DAY + dt.timedelta(hours=h, minutes=m)


# Made-up events: three vehicles, one re-sent event (id 3) whose later copy
# must be dropped.
ROWS = [
    (1, "VH_00001", at(5, 58), 30.0, 0.5, 37.7501, -122.4501, True, False, False, "rain"),
    (2, "VH_00001", at(5, 59), 60.0, -4.5, 37.7502, -122.4502, True, True, True, "rain"),
    (3, "VH_00001", at(6, 1), 90.0, -6.0, 37.7504, -122.4504, True, True, True, "rain"),
    (3, "VH_00001", at(6, 2), 10.0, 0.0, 37.7504, -122.4504, False, False, False, "rain"),
    (4, "VH_00002", at(12, 0), 20.0, 0.0, 37.8001, -122.4001, False, False, False, "clear"),
    (5, "VH_00002", at(12, 6), 40.0, -5.0, 37.8011, -122.4001, False, False, True, "clear"),
    (6, "VH_00003", at(18, 0), 65.0, 1.0, 37.7101, -122.5001, True, False, False, "fog"),
    (7, "VH_00003", at(18, 5), 72.0, -4.2, 37.7101, -122.5001, True, True, True, "fog"),
]

EXPECTED_METRIC = {
    ("mode", "autopilot"): (10, 10, 3, 5, 10 / 3, 300.0),
    ("mode", "manual"): (4, 0, 0, 2, None, None),
    ("overall", "all"): (14, 10, 3, 7, 10 / 3, 300.0),
    ("time_of_day", "afternoon"): (4, 0, 0, 2, None, None),
    ("time_of_day", "evening"): (6, 6, 1, 2, 6.0, 1000 / 6),
    ("time_of_day", "morning"): (3, 3, 1, 1, 3.0, 1000 / 3),
    ("time_of_day", "night"): (1, 1, 1, 2, 1.0, 1000.0),
    ("weather", "clear"): (4, 0, 0, 2, None, None),
    ("weather", "fog"): (6, 6, 1, 2, 6.0, 1000 / 6),
    ("weather", "rain"): (4, 4, 2, 3, 2.0, 500.0),
}


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [r + (DAY.date(),) for r in ROWS]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def gold(bronze):
    return star.build_star(silver_events(bronze))


def test_silver_keeps_earliest_version(bronze):
    s = silver_events(bronze)
    assert s.count() == 7
    row = s.where("event_id = 3").first()
    assert row.speed_mph == 90.0 and row.lat_bucket == 37.75 and row.lon_bucket == -122.45


def test_gates_pass(bronze):
    statuses = [r.status for r in gates.tier1_checks(silver_events(bronze)).collect()]
    assert statuses == ["pass"] * 4


def test_miles_segment(gold):
    miles = {r.event_id: r.miles_segment for r in gold["fact_drive_events"].collect()}
    assert miles == pytest.approx({1: 0.0, 2: 1.0, 3: 3.0, 4: 0.0, 5: 4.0, 6: 0.0, 7: 6.0})


def test_dimension_keys(gold):
    assert [r.condition for r in gold["dim_weather"].orderBy("weather_key").collect()] == ["clear", "fog", "rain"]
    assert [r.hour for r in gold["dim_time"].orderBy("time_key").collect()] == [5, 6, 12, 18]
    assert [r.model for r in gold["dim_vehicle"].orderBy("vehicle_key").collect()] == ["Model 3", "Model X", "Model Y"]
    cells = [(r.lat_bucket, r.lon_bucket) for r in gold["dim_location"].orderBy("location_key").collect()]
    assert cells == [(37.71, -122.5), (37.75, -122.45), (37.8, -122.4), (37.801, -122.4)]


def test_scenarios(gold):
    f, w, loc, veh = (gold[n] for n in ["fact_drive_events", "dim_weather", "dim_location", "dim_vehicle"])
    clusters = scenarios.disengagement_clusters(f, loc).orderBy("rank").collect()
    assert [(r.lat_bucket, r.lon_bucket, r.disengagement_count) for r in clusters] == [
        (37.75, -122.45, 2),
        (37.71, -122.5, 1),
    ]
    assert [r.event_id for r in scenarios.hard_brakes_bad_weather(f, w, loc, veh).orderBy("rank").collect()] == [3, 2]
    assert [r.event_id for r in scenarios.highspeed_autopilot_poor_weather(f, w, loc, veh).orderBy("rank").collect()] == [3, 7]


def test_null_speed_fails_null_gate_only(spark):
    rows = [r + (DAY.date(),) for r in ROWS]
    rows[1] = rows[1][:3] + (None,) + rows[1][4:]
    s = silver_events(spark.createDataFrame(rows, BRONZE_SCHEMA))
    statuses = {r.check: r.status for r in gates.tier1_checks(s).collect()}
    assert statuses == {"schema": "pass", "null": "fail", "range": "pass", "uniqueness": "pass"}
    miles = {r.event_id: r.miles_segment for r in star.miles_segment(s).collect()}
    assert miles[2] == 0.0


def test_speed_bounds_are_inclusive(spark):
    for speed, expected in [(120.0, "pass"), (120.01, "fail")]:
        rows = [r + (DAY.date(),) for r in ROWS]
        rows[1] = rows[1][:3] + (speed,) + rows[1][4:]
        s = silver_events(spark.createDataFrame(rows, BRONZE_SCHEMA))
        assert gates.range_check(s).first().status == expected


def test_null_weather_drops_from_fact_and_parity_warns(spark):
    rows = [r + (DAY.date(),) for r in ROWS]
    rows[1] = rows[1][:10] + (None,) + rows[1][11:]
    s = silver_events(spark.createDataFrame(rows, BRONZE_SCHEMA))
    g = star.build_star(s)
    assert g["fact_drive_events"].count() == 6
    assert gates.row_parity_check(s, g["fact_drive_events"]).first().status == "warn"
    assert g["fact_drive_events"].where("event_id = 3").first().miles_segment == pytest.approx(3.0)


def test_orphans_fail_integrity(gold):
    dims = dict(gold)
    dims["dim_weather"] = gold["dim_weather"].where(F.col("condition") != "fog")
    row = gates.referential_integrity_check(gold["fact_drive_events"], dims).first()
    assert row.orphan_weather == 2 and row.status == "fail"
    assert gates.referential_integrity_check(gold["fact_drive_events"], gold).first().status == "pass"


def test_uniqueness_fails_without_dedup(spark, bronze):
    from fleetlake.operators.clean import add_buckets, cast_events

    raw = add_buckets(cast_events(bronze))
    row = gates.uniqueness_check(raw).first()
    assert row.duplicate_count == 1 and row.status == "fail"


def test_schema_check_rejects_timestamp_without_zone(spark, bronze):
    s = silver_events(bronze).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    assert gates.schema_check(s).first().status == "fail"
