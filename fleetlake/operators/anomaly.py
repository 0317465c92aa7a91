"""Run profiling and Tier 2 anomaly scoring against a trailing baseline.

A run is summarised into one row of statistics.  Each scored run is compared
with the up to ten runs recorded immediately before it: a volume drop, the
age of the newest event, drift of the disengagement and NULL rates, and
vehicles of the previous run that disappeared.  Every rule is a column
expression over a table of runs, so one job scores one run, every recorded
run, or a whole backfill of daily runs with window functions instead of a
driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.expressions import count_true, epoch_seconds, is_true, next_utc_midnight, utc_date
from fleetlake.functions.ranking import global_row_number
from fleetlake.operators.gates import FAIL, PASS, WARN
from fleetlake.schema import RUN_HISTORY_COLUMNS

DEFAULT_AS_OF = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)

# Baseline length and the minimum number of prior runs before scoring.
BASELINE_RUNS = 10
MIN_PRIOR_RUNS = 3

# Volume drop bands: relative drop and z-score, fail then warn.
VOLUME_FAIL_DROP, VOLUME_FAIL_Z = 0.30, -2.0
VOLUME_WARN_DROP, VOLUME_WARN_Z = 0.15, -1.5
# Freshness bands on the age of the newest event, in seconds.
FRESHNESS_FAIL_SECONDS, FRESHNESS_WARN_SECONDS = 86400.0, 43200.0
# Drift bands: (IQR multiplier, |z| limit, relative change) for fail and warn.
DRIFT_FAIL = (3.0, 3.0, 1.0)
DRIFT_WARN = (1.5, 2.0, 0.5)
# Vehicle dropout: share of the previous fleet missing that fails.
DROPOUT_FAIL_SHARE = 0.10

# Rates scored for drift, in check order.
DRIFT_METRICS = [
    "disengagement_rate",
    "null_rate_event_id",
    "null_rate_vehicle_id",
    "null_rate_ts",
    "null_rate_speed_mph",
]
# Every metric that gets a trailing baseline.
BASELINE_METRICS = ["row_count"] + DRIFT_METRICS

TIER2_CHECKS = ["volume_drop", "freshness"] + [f"drift_{m}" for m in DRIFT_METRICS] + ["vehicle_dropout"]


def _ts_literal(as_of: dt.datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def _summary_measures() -> list[Column]:
    rows = F.count(F.lit(1))

    def rate(c: Column) -> Column:
        return F.when(rows > 0, count_true(c) / rows)

    return [
        rows.alias("row_count"),
        rate(is_true("disengagement")).alias("disengagement_rate"),
        rate(is_true("autopilot_engaged")).alias("autopilot_share"),
        F.max("ts").alias("_max_ts"),
        F.count_distinct("vehicle_id").cast("bigint").alias("distinct_vehicle_count"),
        rate(F.col("event_id").isNull()).alias("null_rate_event_id"),
        rate(F.col("vehicle_id").isNull()).alias("null_rate_vehicle_id"),
        rate(F.col("ts").isNull()).alias("null_rate_ts"),
        rate(F.col("speed_mph").isNull()).alias("null_rate_speed_mph"),
    ]


def _finish_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    lag = epoch_seconds("run_ts") - epoch_seconds("_max_ts")
    return df.withColumn("max_ts_lag_seconds", lag).select(*keys, *RUN_HISTORY_COLUMNS)


def run_summary(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of run statistics; empty silver gives zero counts and NULL rates."""
    return _finish_summary(silver.agg(*_summary_measures()).withColumn("run_ts", _ts_literal(as_of)), [])


def daily_run_summaries(silver: DataFrame) -> DataFrame:
    """Run statistics per UTC day of ``ts``, scored as of the next midnight."""
    per_day = silver.where(F.col("ts").isNotNull()).groupBy(utc_date("ts").alias("day")).agg(*_summary_measures())
    return _finish_summary(per_day.withColumn("run_ts", next_utc_midnight("day")), ["day"])


# Flags whose share of a day's events is followed.
DAILY_RATES = {
    "disengagement_rate": lambda: is_true("disengagement"),
    "autopilot_share": lambda: is_true("autopilot_engaged"),
    "null_rate_event_id": lambda: F.col("event_id").isNull(),
    "null_rate_vehicle_id": lambda: F.col("vehicle_id").isNull(),
    "null_rate_speed_mph": lambda: F.col("speed_mph").isNull(),
}


def vehicle_day_counts(events: DataFrame) -> DataFrame:
    """What each vehicle adds to the run summary of a ``day``."""
    counts = [count_true(flag()).alias(name) for name, flag in DAILY_RATES.items()]
    per_vehicle = events.groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("row_count"), F.max("ts").alias("_max_ts"), *counts)
    return per_vehicle.withColumn("distinct_vehicle_count", F.col("vehicle_id").isNotNull().cast("bigint"))


def summaries_of_counts(per_day: DataFrame) -> DataFrame:
    """``daily_run_summaries`` from the sums of ``vehicle_day_counts`` per day."""
    rates = {name: F.col(name) / F.col("row_count") for name in DAILY_RATES}
    # An event without a time belongs to no day.
    known = per_day.withColumns({**rates, "null_rate_ts": F.lit(0.0), "run_ts": next_utc_midnight("day")})
    return _finish_summary(known, ["day"])


def current_vehicles(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL vehicle ids exactly as stored."""
    return silver.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()


# ---------------------------------------------------------------- rules


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std, or 0 unless std > 0."""
    return F.when(std > 0, (value - mean) / std).otherwise(F.lit(0.0))


def volume_drop_fraction(value: Column, mean: Column) -> Column:
    return F.when(mean <= 0, F.lit(0.0)).otherwise((mean - value) / mean)


def volume_status(prior_runs: Column, drop: Column, z: Column) -> Column:
    return (
        F.when(prior_runs < MIN_PRIOR_RUNS, F.lit(PASS))
        .when((drop > VOLUME_FAIL_DROP) | (z < VOLUME_FAIL_Z), F.lit(FAIL))
        .when((drop > VOLUME_WARN_DROP) | (z < VOLUME_WARN_Z), F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


def freshness_status(lag_seconds: Column) -> Column:
    return (
        F.when(lag_seconds > FRESHNESS_FAIL_SECONDS, F.lit(FAIL))
        .when(lag_seconds > FRESHNESS_WARN_SECONDS, F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


def relative_change(value: Column, mean: Column) -> Column:
    """|value - mean| / mean; infinite (value > 0) or 0 when mean <= 0 or unknown."""
    no_base = mean.isNull() | (mean <= 0)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        no_base, F.when(value > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    ).otherwise(F.abs(value - mean) / mean)


def _outlier(value: Column, mean: Column, std: Column, q1: Column, q3: Column, k: float, t: float) -> Column:
    iqr = q3 - q1
    z = zscore(value, mean, std)
    hit = (value < q1 - F.lit(k) * iqr) | (value > q3 + F.lit(k) * iqr) | ((std > 0) & (F.abs(z) > t))
    return F.coalesce(hit, F.lit(False))


def drift_status(value: Column, prior_runs: Column, mean: Column, std: Column, q1: Column, q3: Column) -> Column:
    rel = relative_change(value, mean)
    fk, ft, fr = DRIFT_FAIL
    wk, wt, wr = DRIFT_WARN
    return (
        F.when(prior_runs < MIN_PRIOR_RUNS, F.lit(PASS))
        .when(_outlier(value, mean, std, q1, q3, fk, ft) & F.coalesce(rel > fr, F.lit(False)), F.lit(FAIL))
        .when(_outlier(value, mean, std, q1, q3, wk, wt) & F.coalesce(rel > wr, F.lit(False)), F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


def dropout_status(previous: Column, missing: Column) -> Column:
    return (
        F.when(F.coalesce(previous, F.lit(0)) == 0, F.lit(PASS))
        .when(missing / previous >= DROPOUT_FAIL_SHARE, F.lit(FAIL))
        .when(missing > 0, F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


# ---------------------------------------------------------------- baselines


def sequence_runs(runs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Number runs 1..n in recording order (``_seq``).

    Runs are ordered by ``run_ts``; identical rows of equal ``run_ts`` are
    interchangeable, so every remaining column only breaks ties.
    """
    order = order or [F.col("run_ts").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in runs.columns if c != "run_ts"]
    return global_row_number(runs, order, "_seq")


def _long(runs: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    stacked = F.stack(
        F.lit(len(metrics)), *[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))]
    ).alias("metric", "value")
    return runs.select(*keys, stacked)


def _stat_aggs(value: Column) -> list[tuple[str, Column]]:
    return [
        ("mean", F.avg(value)),
        ("std", F.stddev_samp(value)),
        ("q1", F.percentile(value, 0.25)),
        ("q3", F.percentile(value, 0.75)),
    ]


def _stats(value: Column) -> list[Column]:
    return [agg.alias(name) for name, agg in _stat_aggs(value)]


def trailing_stats(sequenced: DataFrame, keys: list[str], metrics: list[str] = BASELINE_METRICS) -> DataFrame:
    """Per run and metric: the value and the statistics of the up to ten
    runs before it (``prior_runs`` counts runs, the rest skip NULL values)."""
    long = _long(sequenced, ["_seq", *keys], metrics)
    frame = Window.partitionBy("metric").orderBy("_seq").rowsBetween(-BASELINE_RUNS, -1)
    return long.select(
        "_seq",
        *keys,
        "metric",
        "value",
        F.count(F.lit(1)).over(frame).cast("int").alias("prior_runs"),
        *[agg.over(frame).alias(name) for name, agg in _stat_aggs(F.col("value"))],
    )


def trailing_baseline(history: DataFrame) -> DataFrame:
    """Each recorded run's baseline over its previous ten runs, per metric."""
    stats = trailing_stats(sequence_runs(history), ["run_ts"])
    return stats.orderBy("_seq", "metric").select("run_ts", "metric", "prior_runs", "mean", "std", "q1", "q3")


def recent_baseline(history: DataFrame) -> DataFrame:
    """Per metric, the statistics of the ten newest recorded runs: ``metric, prior_runs,
    mean, std, q1, q3``. Without any run, ``prior_runs`` is 0."""
    desc = [F.col("run_ts").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in history.columns if c != "run_ts"]
    recent = history.orderBy(*desc).limit(BASELINE_RUNS)
    baseline = _long(recent, [], BASELINE_METRICS).groupBy("metric").agg(
        F.count(F.lit(1)).cast("int").alias("prior_runs"), *_stats(F.col("value"))
    )
    metrics = history.sparkSession.createDataFrame([(m,) for m in BASELINE_METRICS], "metric string")
    return metrics.join(baseline, "metric", "left").fillna({"prior_runs": 0})


def _score_volume(stats: DataFrame) -> DataFrame:
    scored = stats.where(F.col("metric") == "row_count")
    enough = F.col("prior_runs") >= MIN_PRIOR_RUNS
    drop = volume_drop_fraction(F.col("value"), F.col("mean"))
    z = zscore(F.col("value"), F.col("mean"), F.col("std"))
    return scored.withColumns(
        {
            "drop_frac": F.when(enough, drop),
            "z": F.when(enough, z),
            "status": volume_status(F.col("prior_runs"), drop, z),
        }
    )


def _score_drift(stats: DataFrame) -> DataFrame:
    scored = stats.where(F.col("metric").isin(DRIFT_METRICS))
    return scored.withColumns(
        {
            "rel": relative_change(F.col("value"), F.col("mean")),
            "status": drift_status(F.col("value"), F.col("prior_runs"), F.col("mean"), F.col("std"), F.col("q1"), F.col("q3")),
        }
    )


def volume_drop(history: DataFrame) -> DataFrame:
    """Score every recorded run's row count against its trailing baseline."""
    stats = trailing_stats(sequence_runs(history), ["run_ts"], ["row_count"])
    return _score_volume(stats).orderBy("_seq").select(
        "run_ts",
        F.col("value").cast("bigint").alias("row_count"),
        "prior_runs",
        "mean",
        "std",
        "drop_frac",
        "z",
        "status",
    )


def freshness(history: DataFrame) -> DataFrame:
    """Score every recorded run on the age of its newest event."""
    lag = F.col("max_ts_lag_seconds")
    return history.select("run_ts", lag.alias("lag_seconds"), freshness_status(lag).alias("status"))


def drift(history: DataFrame) -> DataFrame:
    """Score every recorded run's rates for drift against its trailing baseline."""
    stats = trailing_stats(sequence_runs(history), ["run_ts"], DRIFT_METRICS)
    return _score_drift(stats).orderBy("_seq", "metric").select("run_ts", "metric", "value", "prior_runs", "rel", "status")


# ---------------------------------------------------------------- dropout


def latest_snapshot(run_vehicles: DataFrame) -> DataFrame:
    """Vehicle ids of the snapshot with the greatest ``run_ts``."""
    newest = run_vehicles.agg(F.max("run_ts").alias("run_ts"))
    return run_vehicles.join(F.broadcast(newest), "run_ts").select("vehicle_id")


def vehicle_dropout(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Previous-run vehicles missing from the current run."""
    prev = previous.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    missing = prev.join(current, "vehicle_id", "left_anti")
    counts = (
        prev.select(F.lit(1).alias("p"), F.lit(0).alias("m"))
        .unionByName(missing.select(F.lit(0).alias("p"), F.lit(1).alias("m")))
        .agg(
            F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("previous_vehicles"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("missing_vehicles"),
        )
    )
    return counts.select(
        F.lit("vehicle_dropout").alias("check"),
        "previous_vehicles",
        "missing_vehicles",
        dropout_status(F.col("previous_vehicles"), F.col("missing_vehicles")).alias("status"),
    )


# ---------------------------------------------------------------- tier 2


def _check_row(ordinal: Column | int, check: Column | str, status: Column, observed: Column) -> Column:
    return F.struct(
        (F.lit(ordinal) if isinstance(ordinal, int) else ordinal).cast("int").alias("ordinal"),
        (F.lit(check) if isinstance(check, str) else check).alias("check"),
        F.lit(2).alias("tier"),
        status.alias("status"),
        observed.cast("double").alias("observed"),
    )


def _tier2_rows(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Eight check rows per run from one wide row holding every input."""
    rows = [
        _check_row(1, "volume_drop", F.col("row_count_status"), F.col("row_count")),
        _check_row(2, "freshness", freshness_status(F.col("max_ts_lag_seconds")), F.col("max_ts_lag_seconds")),
    ]
    for i, m in enumerate(DRIFT_METRICS):
        rows.append(_check_row(3 + i, f"drift_{m}", F.col(f"{m}_status"), F.col(m)))
    observed_dropout = F.when(F.col("has_snapshot"), F.col("missing_vehicles")).otherwise(F.col("distinct_vehicle_count"))
    rows.append(
        _check_row(8, "vehicle_dropout", dropout_status(F.col("previous_vehicles"), F.col("missing_vehicles")), observed_dropout)
    )
    return wide.select(*keys, F.inline(F.array(*rows)))


def _pivot_status(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run with ``<metric>_status`` for row_count and each drift metric."""
    return scored.groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("status"))).alias(f"{m}_status") for m in BASELINE_METRICS]
    )


def _scored_statuses(stats: DataFrame, keys: list[str]) -> DataFrame:
    cols = [*keys, "metric", "status"]
    return _score_volume(stats).select(*cols).unionByName(_score_drift(stats).select(*cols))


def _key_values(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Unpivot one-row frames to (k, x, s) so several can be merged without a join."""
    pairs = [x for n in numeric for x in (F.lit(n), F.col(n).cast("double"), F.lit(None).cast("string"))]
    pairs += [x for n in text for x in (F.lit(n), F.lit(None).cast("double"), F.col(n).cast("string"))]
    return df.select(F.stack(F.lit(len(numeric) + len(text)), *pairs).alias("k", "x", "s"))


def tier2_checks(
    summary: DataFrame,
    current: DataFrame,
    history: DataFrame,
    run_vehicles: DataFrame | None,
) -> DataFrame:
    """Score the current run against the ten most recent recorded runs.

    Returns eight rows ``ordinal, check, tier, status, observed``.
    """
    spark = summary.sparkSession
    baseline = recent_baseline(history)
    stats = _long(summary, [], BASELINE_METRICS).join(baseline, "metric")
    scored = _scored_statuses(stats, [])

    previous = latest_snapshot(run_vehicles) if run_vehicles is not None else spark.createDataFrame([], "vehicle_id string")
    dropout = vehicle_dropout(current, previous)

    numeric = ["row_count", "max_ts_lag_seconds", "distinct_vehicle_count", *DRIFT_METRICS]
    status_names = [f"{m}_status" for m in BASELINE_METRICS]
    merged = (
        _key_values(summary, numeric, [])
        .unionByName(scored.select(F.concat("metric", F.lit("_status")).alias("k"), F.lit(None).cast("double").alias("x"), F.col("status").alias("s")))
        .unionByName(_key_values(dropout, ["previous_vehicles", "missing_vehicles"], []))
    )
    wide = merged.agg(
        *[F.max(F.when(F.col("k") == n, F.col("x"))).alias(n) for n in numeric + ["previous_vehicles", "missing_vehicles"]],
        *[F.max(F.when(F.col("k") == n, F.col("s"))).alias(n) for n in status_names],
    ).withColumn("has_snapshot", F.col("previous_vehicles") > 0)
    return _tier2_rows(wide, [])


def tier2_daily_backfill(silver: DataFrame, history: DataFrame, run_vehicles: DataFrame | None) -> DataFrame:
    """Score each UTC day of silver as one run, in date order.

    A day's baseline is the recorded history followed by every earlier day,
    failing days included; its previous fleet is the prior day's vehicles, or
    the newest snapshot for the first day.  Everything is computed with
    windows over the sequence of runs and joins over (day, vehicle) pairs.
    """
    days = daily_run_summaries(silver)
    runs = history.select(F.lit(0).alias("_grp"), F.lit(None).cast("date").alias("day"), *RUN_HISTORY_COLUMNS).unionByName(
        days.select(F.lit(1).alias("_grp"), "day", *RUN_HISTORY_COLUMNS)
    )
    order = [F.col("_grp"), F.col("day").asc_nulls_first(), F.col("run_ts").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in RUN_HISTORY_COLUMNS if c != "run_ts"
    ]
    stats = trailing_stats(sequence_runs(runs, order), ["_grp", "day"]).where(F.col("_grp") == 1)
    scored = _scored_statuses(stats, ["day"])
    statuses = _pivot_status(scored, ["day"])

    # Vehicle sets keyed by the day they are compared with: each day's fleet
    # moves to the next scored day, and the newest snapshot (day NULL here)
    # moves to the first day.
    day_vehicles = (
        silver.where(F.col("ts").isNotNull() & F.col("vehicle_id").isNotNull())
        .select(utc_date("ts").alias("day"), "vehicle_id")
        .distinct()
    )
    # One row per scored day: a tiny table whatever the data volume.
    next_day = days.select("day", F.lead("day").over(Window.orderBy("day")).alias("next_day")).unionByName(
        days.agg(F.min("day").alias("next_day")).select(F.lit(None).cast("date").alias("day"), "next_day")
    )
    sets = day_vehicles
    if run_vehicles is not None:
        sets = sets.unionByName(latest_snapshot(run_vehicles).select(F.lit(None).cast("date").alias("day"), "vehicle_id"))
    previous = (
        sets.join(next_day, sets["day"].eqNullSafe(next_day["day"]))
        .where(F.col("next_day").isNotNull())
        .select(F.col("next_day").alias("day"), "vehicle_id")
        .distinct()
    )
    missing = previous.join(day_vehicles, ["day", "vehicle_id"], "left_anti")
    dropout = (
        previous.select("day", F.lit(1).alias("p"), F.lit(0).alias("m"))
        .unionByName(missing.select("day", F.lit(0).alias("p"), F.lit(1).alias("m")))
        .groupBy("day")
        .agg(F.sum("p").cast("bigint").alias("previous_vehicles"), F.sum("m").cast("bigint").alias("missing_vehicles"))
    )
    wide = (
        days.join(statuses, "day")
        .join(dropout, "day", "left")
        .fillna({"previous_vehicles": 0, "missing_vehicles": 0})
        .withColumn("has_snapshot", F.col("previous_vehicles") > 0)
    )
    return _tier2_rows(wide, ["day"]).select("day", "ordinal", "check", "status", "observed").orderBy("day", "ordinal")


def overall_status(checks: DataFrame) -> DataFrame:
    """Worst status of a run's checks: fail, then warn, then pass (also when empty)."""
    counts = checks.agg(
        count_true(F.col("status") == FAIL).alias("fail_count"),
        count_true(F.col("status") == WARN).alias("warn_count"),
        count_true(F.col("status") == PASS).alias("pass_count"),
    )
    worst = F.when(F.col("fail_count") > 0, F.lit(FAIL)).when(F.col("warn_count") > 0, F.lit(WARN)).otherwise(F.lit(PASS))
    return counts.select(worst.alias("overall_status"), "fail_count", "warn_count", "pass_count")
