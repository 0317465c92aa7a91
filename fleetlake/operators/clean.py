"""Cleaning raw events into silver.

Silver holds one typed row per event id.  Among the versions of an event the
earliest ``ts`` wins (NULL last), then the smallest reading, flag and text
columns in a fixed order (NULL last, false before true), so the result never
depends on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.expressions import clamp, grid_bucket, round_half_away, utc_hour_start
from fleetlake.schema import EVENT_FIELDS, EVENT_COLUMNS, READING_BOUNDS, READING_DECIMALS

# Columns that decide which version of an event is kept, most significant first.
VERSION_ORDER = [
    "ts",
    "speed_mph",
    "accel",
    "lat",
    "lon",
    "autopilot_engaged",
    "disengagement",
    "hard_brake",
    "weather",
    "vehicle_id",
]


def _version_key(columns: list[str]) -> list[Column]:
    """(is NULL, value) pairs: ascending order puts NULLs last in every column."""
    key = []
    for i, c in enumerate(columns):
        key.append(F.col(c).isNull().alias(f"_n{i}"))
        key.append(F.col(c).alias(f"_v{i}"))
    return key


def best_version(columns: list[str]) -> Column:
    """The row of ``columns`` that is kept among the versions of an event, as an
    aggregate; ``unpacked`` turns it back into columns."""
    order = VERSION_ORDER + [c for c in columns if c not in VERSION_ORDER and c != "event_id"]
    return F.min(F.struct(*_version_key(order), *[F.col(c).alias(f"_c_{c}") for c in columns])).alias("_best")


def unpacked(columns: list[str]) -> list[Column]:
    return [F.col(f"_best._c_{c}").alias(c) for c in columns]


def smallest_version() -> Column:
    """``best_version`` of the event fields for results that are stored for long: it holds
    each field once, and leaves the id to the group. ``version_fields`` unpacks it."""
    return F.min(F.struct(*_version_key(VERSION_ORDER))).alias("_best")


def version_fields() -> list[Column]:
    return [F.col("event_id"), *[F.col(f"_best._v{VERSION_ORDER.index(c)}").alias(c) for c in EVENT_COLUMNS if c != "event_id"]]


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the earliest version of each event id; NULL ids form one group.

    Implemented as one aggregation ``min(struct(order key, row))`` per id.
    Re-sent events are a small share of a landing, so a map-side combine
    would sort every row to remove few of them: rows are hash-partitioned by
    id first and each partition keeps the best version of its ids, in
    parallel and without a second shuffle.  Rows without an id may be many and
    leave a single one, so each task reduces its own before they meet.
    All input columns of the kept row are returned unchanged.
    """
    columns = events.columns
    named = events.where("event_id IS NOT NULL").repartition("event_id")
    nameless = events.where("event_id IS NULL")
    best = [rows.groupBy("event_id").agg(best_version(columns)) for rows in (named, nameless)]
    return best[0].unionByName(best[1]).select(*unpacked(columns))


def cast_events(events: DataFrame) -> DataFrame:
    """Cast the eleven event fields to their fixed types and drop other columns.

    Under ANSI mode a value that cannot be cast raises instead of becoming NULL.
    """
    return events.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in EVENT_FIELDS])


def add_buckets(events: DataFrame, cells_per_degree: float = 1000.0) -> DataFrame:
    """Add ``ts_hour`` (UTC hour) and the grid cell ``lat_bucket``/``lon_bucket``."""
    return events.withColumns(
        {
            "ts_hour": utc_hour_start("ts"),
            "lat_bucket": grid_bucket("lat", cells_per_degree),
            "lon_bucket": grid_bucket("lon", cells_per_degree),
        }
    )


def silver_events(bronze: DataFrame) -> DataFrame:
    """Dedup, cast and bucket landed events.  No row is filtered: NULL and
    out-of-range values stay for the gates to find."""
    return bronze.select(*EVENT_COLUMNS).transform(dedup_events).transform(cast_events).transform(add_buckets)


def in_vehicle_order(silver: DataFrame) -> DataFrame:
    """The rows of each task by vehicle and time. A vehicle's consecutive readings are
    alike, so stored events take less space, and so do those that later steps move."""
    return silver.sortWithinPartitions("vehicle_id", "ts")


def conform_readings(events: DataFrame) -> DataFrame:
    """Clamp readings into their bounds, recompute ``hard_brake`` from the
    clamped acceleration, then round to the stored precision.  Idempotent."""
    clamped = {c: clamp(c, lo, hi) for c, (lo, hi) in READING_BOUNDS.items()}
    out = events.withColumns(clamped).withColumn("hard_brake", F.col("accel") < F.lit(-4.0))
    return out.withColumns({c: round_half_away(c, d) for c, d in READING_DECIMALS.items()})


def merge_late_events(silver: DataFrame, late: DataFrame) -> DataFrame:
    """Upsert late and re-sent events into silver by event id.

    Silver already holds the best version of each id, so the best of
    (stored version, late versions) is the best of all versions ever seen.
    Merging the same late rows again changes nothing, and arrival order does
    not matter.
    """
    stored = silver.select(*EVENT_COLUMNS)
    incoming = late.transform(cast_events)
    return stored.unionByName(incoming).transform(dedup_events).transform(add_buckets)
