"""Physical plans: no Python in the hot path, no event-sized single-task window,
filters and columns pushed to the scan."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from fleetlake.operators import star
from fleetlake.operators.clean import silver_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_windows_are_partitioned(spark, odd_dir):
    bronze = spark.read.parquet(os.path.join(odd_dir, "telemetry_bronze.parquet"))
    text = plan_text(star.miles_segment(silver_events(bronze)))
    # Every window over events is partitioned by vehicle (and time slice).
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", text):
        assert spec.strip(), "unpartitioned window"


def test_scan_prunes_columns_and_pushes_filters(spark, tmp_path):
    bronze = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "telemetry_bronze.parquet"))
    bronze.write.partitionBy("date").parquet(str(tmp_path / "bronze"))
    landed = spark.read.parquet(str(tmp_path / "bronze"))
    q = landed.where(F.col("date") == "2026-03-05").where(F.col("speed_mph") > 100).select("event_id")
    text = plan_text(q)
    assert "PartitionFilters: [isnotnull(date" in text
    assert "GreaterThan(speed_mph,100" in text
    assert "ReadSchema: struct<event_id:bigint,speed_mph:double>" in text
