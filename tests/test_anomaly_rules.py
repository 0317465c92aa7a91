"""Tier 2 rules on small hand-made runs, including the band boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import anomaly
from fleetlake.schema import RUN_HISTORY_SCHEMA

BASE = dt.datetime(2026, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def history(spark, row_counts=None, rates=None, lags=None):
    """Made-up recorded runs, one per day, for exercising the rules."""
    n = len(row_counts or rates or lags)
    rows = []
    for i in range(n):
        rows.append(
            (
                BASE + dt.timedelta(days=i),
                int(row_counts[i]) if row_counts else 1000,
                float(rates[i]) if rates else 0.001,
                0.6,
                float(lags[i]) if lags else 100.0,
                10,
                0.0,
                0.0,
                0.0,
                0.0,
            )
        )
    return spark.createDataFrame(rows, RUN_HISTORY_SCHEMA)


def last_volume(spark, prior, current):
    rows = anomaly.volume_drop(history(spark, row_counts=prior + [current])).collect()
    return rows[-1]


def last_drift(spark, prior, current):
    df = anomaly.drift(history(spark, rates=prior + [current])).where(F.col("metric") == "disengagement_rate")
    return df.collect()[-1]


def test_zscore(spark):
    row = spark.range(1).select(
        anomaly.zscore(F.lit(5.0), F.lit(5.0), F.lit(0.0)).alias("a"),
        anomaly.zscore(F.lit(10.0), F.lit(0.0), F.lit(5.0)).alias("b"),
    ).first()
    assert row.a == 0.0
    assert row.b == 2.0


@pytest.mark.parametrize(
    "prior,current,expected",
    [
        ([800, 800], 100, "pass"),
        ([800] * 7, 500, "fail"),
        ([800] * 7, 640, "warn"),
        ([800] * 7, 700, "pass"),
        ([800] * 7, 1100, "pass"),
        ([900, 1000, 1100], 780, "fail"),
    ],
)
def test_volume_drop(spark, prior, current, expected):
    assert last_volume(spark, prior, current).status == expected


def test_volume_short_history_has_no_scores(spark):
    row = last_volume(spark, [310, 290], 12)
    assert row.prior_runs == 2 and row.drop_frac is None and row.z is None


@pytest.mark.parametrize(
    "lag,expected", [(0.0, "pass"), (43200.0, "pass"), (50000.0, "warn"), (86400.0, "warn"), (90000.0, "fail")]
)
def test_freshness(spark, lag, expected):
    assert anomaly.freshness(history(spark, lags=[lag])).first().status == expected


STEADY = [0.010, 0.012, 0.011, 0.013, 0.009]


@pytest.mark.parametrize(
    "prior,current,expected",
    [
        (STEADY, 0.012, "pass"),
        (STEADY, 0.05, "fail"),
        ([0.0] * 3, 0.2, "fail"),
        ([0.4] * 5, 0.9, "fail"),
        ([0.4] * 5, 0.7, "warn"),
        ([0.4] * 5, 0.0, "warn"),
        ([0.4] * 5, 0.5, "pass"),
        ([0.4], 3.0, "pass"),
    ],
)
def test_drift(spark, prior, current, expected):
    assert last_drift(spark, prior, current).status == expected


def test_drift_from_zero_baseline_is_infinite(spark):
    assert last_drift(spark, [0.0] * 3, 0.2).rel == float("inf")


def fleet(spark, n):
    return spark.createDataFrame([(f"VH_{i:05d}",) for i in range(1, n + 1)], "vehicle_id string")


@pytest.mark.parametrize(
    "current,previous,expected,missing",
    [(17, 20, "fail", 3), (20, 20, "pass", 0), (18, 20, "fail", 2), (19, 20, "warn", 1), (5, 0, "pass", 0)],
)
def test_vehicle_dropout(spark, current, previous, expected, missing):
    row = anomaly.vehicle_dropout(fleet(spark, current), fleet(spark, previous)).first()
    assert row.status == expected
    assert row.missing_vehicles == missing


def test_trailing_baseline_quantiles(spark):
    rows = anomaly.trailing_baseline(history(spark, rates=STEADY + [0.001])).where(
        F.col("metric") == "disengagement_rate"
    ).collect()
    last = rows[-1]
    assert last.prior_runs == 5
    assert last.mean == pytest.approx(0.011)
    assert last.q1 == pytest.approx(0.010)
    assert last.q3 == pytest.approx(0.012)
    assert rows[0].prior_runs == 0 and rows[0].mean is None


def test_overall_status(spark):
    def status(values):
        df = spark.createDataFrame([(v,) for v in values], "status string")
        return anomaly.overall_status(df).first().overall_status

    assert status(["pass", "warn", "fail"]) == "fail"
    assert status(["pass", "warn"]) == "warn"
    assert status(["pass"]) == "pass"
    assert status([]) == "pass"


def test_tier2_checks_order_and_observed(spark):
    events = spark.createDataFrame(
        [(1, "VH_00001", BASE + dt.timedelta(days=30), 10.0, True, False)],
        "event_id long, vehicle_id string, ts timestamp, speed_mph double, autopilot_engaged boolean, disengagement boolean",
    )
    summary = anomaly.run_summary(events, BASE + dt.timedelta(days=30, hours=1))
    rows = anomaly.tier2_checks(summary, anomaly.current_vehicles(events), history(spark, row_counts=[1] * 3), None).collect()
    assert [r.check for r in rows] == anomaly.TIER2_CHECKS
    assert [r.ordinal for r in rows] == list(range(1, 9))
    assert rows[1].observed == pytest.approx(3600.0)
    assert rows[-1].observed == 1.0 and rows[-1].status == "pass"
