"""Setting aside the events that would fail the NULL and range gates.

Rows are judged one by one with the gates' own rules, so a landing with a few bad
events need not be held back as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import READING_BOUNDS, REQUIRED_FIELDS


def with_problems(silver: DataFrame) -> DataFrame:
    """Add ``problems``: the ``field``, ``problem`` ('null' or 'range') and ``value`` of
    every field that would fail a gate; empty for clean rows."""

    def problem(field: str, kind: str, value):
        return F.struct(F.lit(field).alias("field"), F.lit(kind).alias("problem"), value.cast("double").alias("value"))

    found = [F.when(F.col(c).isNull(), problem(c, "null", F.lit(None))) for c in REQUIRED_FIELDS]
    for c, (low, high) in READING_BOUNDS.items():
        found.append(F.when((F.col(c) < low) | (F.col(c) > high), problem(c, "range", F.col(c))))
    return silver.withColumn("problems", F.array_compact(F.array(*found)))


def clean_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("problems") == 0).drop("problems")


def offending_fields(judged: DataFrame) -> DataFrame:
    """One row per quarantined event and offending field."""
    return judged.select("event_id", "vehicle_id", "ts", F.inline("problems"))
