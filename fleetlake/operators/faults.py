"""Fault injection on an existing events table.

Each fault reproduces a failure the quality checks must catch, so a user can
test the gates and anomaly scores against real data.  Random choices use a
seeded hash of the event id, which selects the same rows whatever the
partitioning and blanks repeats of an event alike.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.expressions import null_safe_key, null_safe_key_names, seeded_uniform
from fleetlake.functions.ranking import DEFAULT_SLICE_ROWS, add_time_slices, global_row_number, group_positions
from fleetlake.operators.clean import VERSION_ORDER

DEFAULT_SEED = 7
# Share of the fleet (by id order, from the end) removed by the dropout fault.
DROPPED_FLEET_SHARE = 0.2
# Disengagement spike: base rate, multiplier, and the bad-weather and
# hard-brake factors applied on autopilot rows.
SPIKE_BASE_RATE = 1.0 / 3000.0
SPIKE_MULTIPLIER = 50.0
SPIKE_WEATHER_FACTOR = 4.0
SPIKE_HARD_BRAKE_FACTOR = 5.0
# Share of rows blanked by the NULL fault.
NULL_FIELD_SHARE = 0.05
NULL_FIELD = "speed_mph"
# Share of each vehicle's events kept by the volume fault.
VOLUME_KEEP_SHARE = Fraction(3, 10)


def kept_fleet_size(n: int) -> int:
    return max(1, n - int(math.floor(DROPPED_FLEET_SHARE * n)))


def inject_drop_vehicles(events: DataFrame) -> DataFrame:
    """Remove the events of the last fifth of vehicle ids (and NULL ids)."""
    vehicles = events.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    ranked = global_row_number(vehicles, [F.col("vehicle_id").asc()], "_vrank")
    n = ranked.count()
    kept = ranked.where(F.col("_vrank") <= kept_fleet_size(n)).select("vehicle_id")
    return events.join(kept, "vehicle_id", "left_semi")


def inject_spike_disengagements(events: DataFrame, seed: int = DEFAULT_SEED, base_rate: float = SPIKE_BASE_RATE) -> DataFrame:
    """Raise the disengagement probability fifty-fold on autopilot rows."""
    p = (
        F.lit(SPIKE_MULTIPLIER * base_rate)
        * F.when(~F.col("weather").eqNullSafe("clear"), F.lit(SPIKE_WEATHER_FACTOR)).otherwise(F.lit(1.0))
        * F.when(F.col("hard_brake"), F.lit(SPIKE_HARD_BRAKE_FACTOR)).otherwise(F.lit(1.0))
    )
    hit = F.col("autopilot_engaged") & (seeded_uniform(seed) < p)
    return events.withColumn("disengagement", F.when(hit, F.lit(True)).otherwise(F.col("disengagement")))


def inject_null_field(events: DataFrame, seed: int = DEFAULT_SEED, column: str = NULL_FIELD) -> DataFrame:
    """Blank ``column`` (to NULL, never NaN) on about 5% of rows."""
    keep = seeded_uniform(seed) >= F.lit(NULL_FIELD_SHARE)
    return events.withColumn(column, F.when(keep, F.col(column)))


def inject_volume_drop(events: DataFrame, keep_share: Fraction = VOLUME_KEEP_SHARE, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Keep each vehicle's first ``ceil(0.3 c)`` events in time order.

    Positions inside a vehicle are computed in time slices, so a vehicle with
    a large share of all rows is numbered by many tasks at once.
    """
    keys = null_safe_key_names("vehicle_id")
    rest = [c for c in VERSION_ORDER if c != "ts"] + [c for c in events.columns if c not in VERSION_ORDER and c != "event_id"]
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    with_slices = add_time_slices(events.select("*", *null_safe_key("vehicle_id")), keys, "ts", slice_rows)
    numbered = group_positions(with_slices, keys, F.col("_slice"), order, "_pos", "_size")
    share = Fraction(keep_share)
    # ceil(c * a / b) in exact integer arithmetic.
    keep = F.floor((F.col("_size") * share.numerator + (share.denominator - 1)) / F.lit(share.denominator))
    return numbered.where(F.col("_pos") <= keep).select(*events.columns)
