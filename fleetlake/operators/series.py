"""Anomaly scoring of many series of daily runs, such as one per fleet and region.

Each series is judged against its own earlier days only. Its days follow the calendar
of all events, so a day on which it fell silent is a run without rows.

Rates are fractions of counts, and many of them lie exactly on a limit (3 vehicles of
30 missing, a rate twice its mean). They are therefore judged in exact fractions, not
in floating point. That takes a few dozen numbers per series and day, gathered by
Spark beforehand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.expressions import count_true, utc_date
from fleetlake.operators import anomaly
from fleetlake.operators.gates import FAIL, PASS, WARN

SCORED = ["day date", "ordinal int", "check string", "status string", "observed double"]


def exact(limit: float) -> Fraction:
    """A limit as it is written, so that 0.3 is three tenths."""
    return Fraction(str(limit))


class Baseline:
    """Exact statistics of the values of earlier runs, of which there is at least one."""

    def __init__(self, values: list[Fraction]):
        self.values, count = sorted(values), len(values)
        self.mean = sum(values) / Fraction(count)
        self.variance = sum((v - self.mean) ** 2 for v in values) / (count - 1) if count > 1 else Fraction(0)

    def quartile(self, share: Fraction) -> Fraction:
        """Interpolated linearly between the two values that it falls between."""
        place = share * (len(self.values) - 1)
        low = int(place)
        high = min(low + 1, len(self.values) - 1)
        return self.values[low] + (place - low) * (self.values[high] - self.values[low])

    def deviates(self, value: Fraction, times: Fraction) -> bool:
        """Whether a value is more than ``times`` standard deviations off the mean."""
        return self.variance > 0 and (value - self.mean) ** 2 > times**2 * self.variance

    def outlies(self, value: Fraction, spreads: Fraction, times: Fraction) -> bool:
        q1, q3 = self.quartile(Fraction(1, 4)), self.quartile(Fraction(3, 4))
        margin = spreads * (q3 - q1)
        return value < q1 - margin or value > q3 + margin or self.deviates(value, times)

    def changed(self, value: Fraction, share: Fraction) -> bool:
        """Whether a value is off the mean by more than ``share`` of it."""
        return abs(value - self.mean) > share * self.mean if self.mean > 0 else value > 0


def _worst(fails: bool, warns: bool) -> str:
    return FAIL if fails else WARN if warns else PASS


def judge_volume(rows: Fraction, earlier: list[Fraction]) -> str:
    if len(earlier) < anomaly.MIN_PRIOR_RUNS:
        return PASS
    base = Baseline(earlier)

    def low(drop: float, z: float) -> bool:
        fell = base.mean > 0 and base.mean - rows > exact(drop) * base.mean
        return fell or (rows < base.mean and base.deviates(rows, exact(-z)))

    return _worst(
        low(anomaly.VOLUME_FAIL_DROP, anomaly.VOLUME_FAIL_Z), low(anomaly.VOLUME_WARN_DROP, anomaly.VOLUME_WARN_Z)
    )


def judge_drift(rate: Fraction | None, earlier: list[Fraction | None]) -> str:
    known = [value for value in earlier if value is not None]
    if rate is None or not known or len(earlier) < anomaly.MIN_PRIOR_RUNS:
        return PASS
    base = Baseline(known)

    def drifted(spreads: float, times: float, change: float) -> bool:
        return base.outlies(rate, exact(spreads), exact(times)) and base.changed(rate, exact(change))

    return _worst(drifted(*anomaly.DRIFT_FAIL), drifted(*anomaly.DRIFT_WARN))


def judge_dropout(missing: int, previous: int) -> str:
    return _worst(previous > 0 and missing >= exact(anomaly.DROPOUT_FAIL_SHARE) * previous, missing > 0)


def judge_age(seconds: Fraction | None) -> str:
    if seconds is None:
        return PASS
    return _worst(seconds > exact(anomaly.FRESHNESS_FAIL_SECONDS), seconds > exact(anomaly.FRESHNESS_WARN_SECONDS))


def score_series(runs: dict[dt.date, dict], calendar: list[dt.date]) -> list[tuple]:
    """The eight checks of each day from the series' first on: ``SCORED`` rows.

    A run holds ``rows``, the count behind each rate, ``age_micros`` of its newest
    event, ``vehicles`` and, of these, those ``leaving``: absent on the next day.
    """
    silent = dict.fromkeys(["rows", "vehicles", "leaving", *anomaly.DRIFT_METRICS], 0) | {"age_micros": None}
    days = [day for day in calendar if day >= min(runs)]
    out, history = [], []
    for day in days:
        run = runs.get(day, silent)
        rates = {m: Fraction(int(run[m]), int(run["rows"])) if run["rows"] else None for m in anomaly.DRIFT_METRICS}
        rows = Fraction(int(run["rows"]))
        age = None if run["age_micros"] is None else Fraction(int(run["age_micros"]), 1_000_000)
        recent = history[-anomaly.BASELINE_RUNS :]
        before = runs.get(days[len(history) - 1], silent) if history else silent
        previous, missing = int(before["vehicles"]), int(before["leaving"])
        checks = [(judge_volume(rows, [past["rows"] for past in recent]), rows), (judge_age(age), age)]
        checks += [(judge_drift(rates[m], [past[m] for past in recent]), rates[m]) for m in anomaly.DRIFT_METRICS]
        checks.append((judge_dropout(missing, previous), missing if previous else int(run["vehicles"])))
        for i, (name, (status, observed)) in enumerate(zip(anomaly.TIER2_CHECKS, checks), 1):
            out.append((day, i, name, status, None if observed is None else float(observed)))
        history.append({"rows": rows} | rates)
    return out


def daily_counts(events: DataFrame, series: list[str]) -> tuple[DataFrame, list[dt.date]]:
    """What ``score_series`` needs of each series and day, and the calendar of all days.

    Events are first reduced to one row per vehicle and day, which serves the counts
    and shows who is absent on the next day of the calendar.
    """
    day = utc_date("ts")
    events = events.where("ts IS NOT NULL")
    # One row per calendar day at most.
    calendar = sorted(row["day"] for row in events.select(day.alias("day")).distinct().collect())
    flags = {"disengagement_rate": F.col("disengagement")}
    flags |= {m: F.col(m.removeprefix("null_rate_")).isNull() for m in anomaly.DRIFT_METRICS if m.startswith("null_rate_")}
    by_vehicle = events.groupBy(*series, day.alias("day"), "vehicle_id").agg(
        F.count("*").alias("rows"), F.max("ts").alias("newest"), *(count_true(flag).alias(name) for name, flag in flags.items())
    )
    number = F.array_position(F.lit([str(d) for d in calendar]), F.col("day").cast("string"))
    coming = F.lead(number).over(Window.partitionBy(*series, "vehicle_id").orderBy("day"))
    by_vehicle = by_vehicle.withColumn("leaves", F.coalesce(coming != number + 1, F.lit(True)))
    known = F.col("vehicle_id").isNotNull()
    midnight = (F.unix_date("day").cast("long") + 1) * 86_400_000_000
    counts = by_vehicle.groupBy(*series, "day").agg(
        F.sum("rows").alias("rows"),
        (midnight - F.max(F.unix_micros("newest"))).alias("age_micros"),
        count_true(known).alias("vehicles"),
        count_true(known & F.col("leaves")).alias("leaving"),
        *(F.sum(name).alias(name) for name in flags),
    )
    return counts, calendar


def series_scorer(series: list[str], calendar: list[dt.date]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    columns = [field.split()[0] for field in SCORED]

    def score(group: pd.DataFrame) -> pd.DataFrame:
        runs = {row["day"]: row for row in group.to_dict("records")}
        scored = pd.DataFrame(score_series(runs, calendar), columns=columns)
        for place, name in enumerate(series):
            scored.insert(place, name, group[name].iloc[0])
        return scored

    return score


def tier2_series_backfill(events: DataFrame, series: list[str]) -> DataFrame:
    """Score every day of every series (distinct values of the ``series`` columns, which
    are text; NULL is a value) with the eight Tier 2 checks.

    A day's baseline is the series' up to ten days before it, and its previous fleet the
    vehicles of the day before. Events without ``ts`` belong to no day.
    """
    counts, calendar = daily_counts(events, series)
    schema = ", ".join([f"{name} string" for name in series] + SCORED)
    return counts.groupBy(*series).applyInPandas(series_scorer(series, calendar), schema)
