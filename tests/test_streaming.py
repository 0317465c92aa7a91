"""Streaming jobs end where the batch queries do, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.clean import silver_events
from fleetlake.plans import jobs
from fleetlake.schema import BRONZE_SCHEMA
from fleetlake.streaming import jobs as stream_jobs

from .frames import assert_same_rows

PIECES = 4


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "telemetry_bronze.parquet"))


@pytest.fixture(scope="module")
def arrival_files(spark, bronze):
    """The odd table cut into ordered pieces, one file per piece, as they would arrive."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    numbered = bronze.withColumn("_pos", F.monotonically_increasing_id())
    total = numbered.count()
    ordered = numbered.orderBy("_pos").withColumn("_piece", F.floor(F.percent_rank().over(__import__("pyspark.sql").sql.Window.orderBy("_pos")) * PIECES))
    paths = []
    for i in range(PIECES):
        path = os.path.join(folder, f"part-{i}")
        ordered.where(F.col("_piece") == i if i < PIECES - 1 else F.col("_piece") >= i).drop("_pos", "_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    assert sum(len(os.listdir(p)) > 0 for p in paths) == PIECES
    assert total == bronze.count()
    return paths


def _stage(paths, upto, inbox):
    """Move the first ``upto`` pieces' files into the inbox the stream watches."""
    import shutil

    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"piece{i}-{name}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(p, name), target)


def test_silver_stream_survives_restart(spark, bronze, arrival_files):
    root = tempfile.mkdtemp(prefix="stream-silver-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    log, ckpt = os.path.join(root, "changes"), os.path.join(root, "_checkpoint")

    _stage(arrival_files, 2, inbox)
    stream_jobs.silver_stream(stream_jobs.event_stream(spark, inbox, files_per_trigger=1), log, ckpt).awaitTermination()
    _stage(arrival_files, PIECES, inbox)
    stream_jobs.silver_stream(stream_jobs.event_stream(spark, inbox, files_per_trigger=1), log, ckpt).awaitTermination()

    got = stream_jobs.read_silver(spark, log).toPandas()
    expected = silver_events(bronze).toPandas()
    assert_same_rows(got, expected)


def test_silver_stream_keeps_its_state_on_disk(spark, bronze, arrival_files):
    """One version per event is more than executors can hold in memory."""
    root = tempfile.mkdtemp(prefix="stream-state-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    _stage(arrival_files, 1, inbox)
    query = stream_jobs.silver_stream(stream_jobs.event_stream(spark, inbox), f"{root}/silver", f"{root}/_checkpoint")
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numRowsTotal"] > 0
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])


def test_silver_stream_holds_an_event_in_little_space(spark, bronze, arrival_files):
    root = tempfile.mkdtemp(prefix="stream-space-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    _stage(arrival_files, 1, inbox)
    query = stream_jobs.silver_stream(stream_jobs.event_stream(spark, inbox), f"{root}/silver", f"{root}/_checkpoint")
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"][0]
    per_event = state["customMetrics"]["rocksdbSstFileSize"] / state["numRowsTotal"]
    assert per_event < 110


def test_land_stream_lands_each_row_once(spark, bronze, arrival_files):
    root = tempfile.mkdtemp(prefix="stream-land-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(root, "bronze"), os.path.join(root, "_checkpoint")
    _stage(arrival_files, 1, inbox)
    stream_jobs.land_stream(stream_jobs.event_stream(spark, inbox, files_per_trigger=1), out, ckpt).awaitTermination()
    _stage(arrival_files, PIECES, inbox)
    stream_jobs.land_stream(stream_jobs.event_stream(spark, inbox, files_per_trigger=1), out, ckpt).awaitTermination()
    landed = stream_jobs.landed(spark, out)
    assert landed.count() == bronze.count()
    bad = landed.where(~F.col("date").eqNullSafe(F.to_date("ts")))
    assert bad.count() == 0


@pytest.fixture(scope="module")
def folder_table(spark):
    """Invented events as a table that is a folder of two files, one of them for each day."""
    root = tempfile.mkdtemp(prefix="folder-table-")
    start = dt.datetime(2025, 3, 1, 7, tzinfo=dt.timezone.utc)
    rows = [
        (k, f"VEH{k % 3}", start + dt.timedelta(hours=9 * (k // 3)), 40.0 + k, 0.5, 37.5, -122.25, True, k % 4 == 0, False, "rain")
        for k in range(12)
    ]
    events = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields[:11]))
    with_date = events.withColumn("date", F.to_date("ts")).select(*BRONZE_SCHEMA.names)
    for half in (0, 1):
        with_date.where(F.col("event_id") % 2 == half).coalesce(1).write.mode("append").parquet(f"{root}/telemetry_bronze.parquet")
    return root
