"""Fault drill: inject each fault into one day's events and show that the check meant
to catch it trips, scored against the recorded runs.

* dropped vehicles -> vehicle dropout against the newest snapshot
* disengagement spike -> drift of the disengagement rate
* blanked speeds -> the NULL gate
* volume drop -> the volume check
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.expressions import utc_date
from fleetlake.operators import anomaly, faults, gates
from fleetlake.operators.clean import silver_events
from fleetlake.schema import REQUIRED_FIELDS
from fleetlake.session import stage_table

DRILL = [
    ("drop_vehicles", faults.inject_drop_vehicles, "vehicle_dropout"),
    ("spike_disengagements", faults.inject_spike_disengagements, "drift_disengagement_rate"),
    ("null_field", faults.inject_null_field, "null"),
    ("volume_drop", faults.inject_volume_drop, "volume_drop"),
]


def busiest_day(events: DataFrame) -> dt.date | None:
    """The UTC day with most events, the earliest of several."""
    days = events.where("ts IS NOT NULL").groupBy(utc_date("ts").alias("day")).count()
    first = days.orderBy(F.desc("count"), "day").first()
    return first["day"] if first else None


def fault_drill(bronze: DataFrame, history: DataFrame, run_vehicles: DataFrame, day: dt.date | None = None) -> DataFrame:
    """One row per fault: the check, its status and observed value before and after the
    fault, and whether it failed through the fault alone.

    Recorded runs cover a day each, so faults are put into the complete events of one
    ``day``, by default the busiest. Not every vehicle drives every day, so dropped
    vehicles are looked for in the whole landing. Variants of an id count as one vehicle.
    """
    landing = bronze.dropna(subset=REQUIRED_FIELDS).withColumn("vehicle_id", F.upper(F.trim("vehicle_id")))
    day = day or busiest_day(landing)
    events = stage_table(landing.where(utc_date("ts") == F.lit(day)), "drill-day")
    as_of = dt.datetime.combine(day or dt.date.min, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)

    def scores(events: DataFrame, landing: DataFrame) -> dict[str, tuple[str, float]]:
        silver = stage_table(silver_events(events), "drill-silver")
        nulls = gates.null_check(silver).first()
        checks = anomaly.tier2_checks(anomaly.run_summary(silver, as_of), anomaly.current_vehicles(landing), history, run_vehicles)
        found = {row["check"]: (row["status"], row["observed"]) for row in checks.collect()}
        return found | {"null": (nulls["status"], float(nulls["null_speed_mph"]))}

    before, rows = scores(events, landing), []
    for fault, inject, check in DRILL:
        faulted = (events, inject(landing)) if check == "vehicle_dropout" else (inject(events), landing)
        (old_status, old), (new_status, new) = before[check], scores(*faulted)[check]
        rows.append((fault, check, old_status, new_status, old, new, old_status != gates.FAIL and new_status == gates.FAIL))
    schema = "fault string, check string, status_before string, status_after string, observed_before double, observed_after double, tripped boolean"
    return bronze.sparkSession.createDataFrame(rows, schema)
