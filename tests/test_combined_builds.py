"""The one-pass builds equal the one-table-at-a-time operators."""

from __future__ import annotations

import os

import pytest

from fleetlake.operators import scenarios, star
from fleetlake.operators.clean import silver_events


@pytest.fixture(scope="module")
def silver(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver"))
    silver_events(spark.read.parquet(os.path.join(odd_dir, "telemetry_bronze.parquet"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_all_dimensions(silver):
    built = star.all_dimensions(silver)
    for name in ["dim_weather", "dim_time", "dim_location", "dim_vehicle"]:
        assert same(built[name], getattr(star, name)(silver)), name


def test_all_scenarios(silver):
    g = star.build_star(silver)
    f, w, loc, veh = (g[n] for n in ["fact_drive_events", "dim_weather", "dim_location", "dim_vehicle"])
    built = scenarios.all_scenarios(f, w, loc, veh)
    assert same(built["disengagement_clusters"], scenarios.disengagement_clusters(f, loc))
    assert same(built["hard_brakes_bad_weather"], scenarios.hard_brakes_bad_weather(f, w, loc, veh))
    assert same(built["highspeed_autopilot_poor_weather"], scenarios.highspeed_autopilot_poor_weather(f, w, loc, veh))
