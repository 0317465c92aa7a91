"""Splitting hot vehicles into time slices changes no result."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import faults, star
from fleetlake.operators.clean import silver_events


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "telemetry_bronze.parquet"))


@pytest.mark.parametrize("slice_rows", [50, 700])
def test_miles_with_small_slices(bronze, slice_rows):
    silver = silver_events(bronze)
    whole = star.miles_segment(silver).select("event_id", F.col("miles_segment").alias("a"))
    sliced = star.miles_segment(silver, slice_rows=slice_rows).select("event_id", F.col("miles_segment").alias("b"))
    joined = whole.join(sliced, whole["event_id"].eqNullSafe(sliced["event_id"]))
    assert joined.count() == silver.count()
    assert joined.where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


@pytest.mark.parametrize("slice_rows", [50, 700])
def test_volume_drop_with_small_slices(bronze, slice_rows):
    whole = faults.inject_volume_drop(bronze)
    sliced = faults.inject_volume_drop(bronze, slice_rows=slice_rows)
    assert whole.exceptAll(sliced).isEmpty() and sliced.exceptAll(whole).isEmpty()


@pytest.mark.parametrize("numbered", [star.miles_segment, faults.inject_volume_drop])
def test_events_move_once_and_by_slice(bronze, capsys, numbered):
    numbered(bronze).explain("formatted")
    plan = capsys.readouterr().out
    moves = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?)\)", plan)
    keys = [by for columns, by in moves if "accel#" in columns]
    assert len(keys) == 1 and ("_slice#" in keys[0] or "_gp_bucket#" in keys[0])
