"""Run state carried between quality runs: the run history and the vehicle
snapshots.  Both only ever grow; a missing store reads as empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schema import RUN_HISTORY_COLUMNS, RUN_HISTORY_SCHEMA, RUN_VEHICLES_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """The recorded runs; an empty table with the fixed schema when absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], RUN_HISTORY_SCHEMA)
    return spark.read.schema(RUN_HISTORY_SCHEMA).parquet(path).select(*RUN_HISTORY_COLUMNS)


def append_history(summary: DataFrame, path: str) -> None:
    """Append run summaries; earlier rows are never rewritten."""
    summary.select(*RUN_HISTORY_COLUMNS).write.mode("append").parquet(path)


def snapshot_partition(as_of: dt.datetime) -> str:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def load_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Every stored vehicle snapshot ``(run_ts, vehicle_id)``; empty when absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], RUN_VEHICLES_SCHEMA)
    return spark.read.parquet(path).select(
        F.col("run_ts").cast("timestamp").alias("run_ts"), F.col("vehicle_id").cast("string").alias("vehicle_id")
    )


def save_snapshot(vehicles: DataFrame, as_of: dt.datetime, path: str) -> None:
    """Store a run's vehicle ids as the snapshot of ``as_of``.

    Each run is its own partition; saving replaces only that run's partition,
    so earlier snapshots, which a later dropout check may be reading, are
    never touched.
    """
    from fleetlake.operators.anomaly import _ts_literal

    out = vehicles.select(_ts_literal(as_of).alias("run_ts"), "vehicle_id", F.lit(snapshot_partition(as_of)).alias("run"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def seed_snapshots(snapshots: DataFrame, path: str) -> None:
    """Store existing snapshots, one partition per run."""
    run = F.date_format(F.col("run_ts"), "yyyyMMdd'T'HHmmssSSSSSS'Z'")
    snapshots.select("run_ts", "vehicle_id", run.alias("run")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run").parquet(path)
