"""Laws the queries must keep on the dirty test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import anomaly, clean, faults, gates, star
from fleetlake.operators.clean import silver_events
from fleetlake.plans.drill import fault_drill


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "telemetry_bronze.parquet"))


@pytest.fixture(scope="module")
def silver(spark, bronze, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver"))
    silver_events(bronze).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_dedup_is_idempotent_and_ignores_repeats(bronze):
    once = clean.dedup_events(bronze)
    twice = clean.dedup_events(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    doubled = clean.dedup_events(bronze.unionByName(bronze))
    assert doubled.exceptAll(once).isEmpty() and once.exceptAll(doubled).isEmpty()


def test_silver_row_count_law(bronze, silver):
    ids = bronze.agg(F.count_distinct("event_id").alias("d"), F.count_if(F.col("event_id").isNull()).alias("n")).first()
    assert silver.count() == ids.d + (1 if ids.n else 0)


def test_fact_count_law(silver):
    fact = star.build_star(silver)["fact_drive_events"]
    dropped = silver.where(
        F.col("vehicle_id").isNull() | F.col("ts").isNull() | F.col("weather").isNull()
        | F.col("lat_bucket").isNull() | F.col("lon_bucket").isNull()
    ).count()
    assert fact.count() == silver.count() - dropped
    assert gates.referential_integrity_check(fact, star.build_star(silver)).first().status == "pass"


def test_ranks_are_dense(silver):
    g = star.build_star(silver)
    for name, key in [("dim_weather", "weather_key"), ("dim_location", "location_key"), ("dim_vehicle", "vehicle_key")]:
        r = g[name].agg(F.min(key), F.max(key), F.count(F.lit(1)), F.count_distinct(key)).first()
        assert r[0] == 1 and r[1] == r[2] == r[3]


def test_results_do_not_depend_on_partitioning(spark, bronze):
    a = silver_events(bronze.repartition(1))
    b = silver_events(bronze.repartition(13, "vehicle_id"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_conform_is_idempotent_and_in_bounds(bronze):
    once = clean.conform_readings(bronze)
    twice = clean.conform_readings(once)
    assert once.exceptAll(twice).isEmpty()
    assert gates.range_check(once).first().status == "pass"


def test_volume_drop_keeps_every_vehicle(bronze):
    kept = faults.inject_volume_drop(bronze)
    before = bronze.select("vehicle_id").distinct().count()
    assert kept.select("vehicle_id").distinct().count() == before


def test_spike_never_clears_a_disengagement(bronze):
    spiked = faults.inject_spike_disengagements(bronze)
    assert spiked.where(F.col("disengagement").isNull() | ~F.col("disengagement")).count() <= bronze.where(
        F.col("disengagement").isNull() | ~F.col("disengagement")
    ).count()
    assert spiked.where(F.col("disengagement")).count() > bronze.where(F.col("disengagement")).count()


def test_every_fault_trips_its_check(spark, sf001, bronze):
    history, fleet = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("run_history", "run_vehicles"))
    rows = fault_drill(bronze, history, fleet).collect()
    assert {r.fault for r in rows} == {"drop_vehicles", "spike_disengagements", "null_field", "volume_drop"}
    assert all(r.tripped for r in rows), rows


def test_daily_summaries_cover_all_rows(silver):
    days = anomaly.daily_run_summaries(silver).agg(F.sum("row_count")).first()[0]
    assert days == silver.where(F.col("ts").isNotNull()).count()
