"""Streaming landing, stateful deduplication and live views.

* ``land_stream`` appends each micro-batch into the date-partitioned bronze
  dataset through the file sink, whose commit log makes every input row land
  exactly once across restarts.
* ``silver_stream`` keeps one version per event id in the state store with a
  streaming aggregation ``min(struct(version order, row))``.  Each batch emits
  only the ids whose best version changed, and writes them to a table of
  versions: the event under its vehicle and day, and a mark where it was before.
  A replayed batch overwrites its own output instead of duplicating it.  The
  table's current rows equal the batch deduplication over every row seen,
  however late a row arrives.
* Live views (safety metric, hourly trend, clusters, daily run summaries) are
  brought up to date after each batch, for the vehicles and days it changed.

No watermark is set: every late row must be kept, so the dedup state
holds one entry per event id.  It lies on disk, in RocksDB; executors would not
have the memory for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.expressions import utc_date
from fleetlake.operators.clean import add_buckets, cast_events, smallest_version, version_fields
from fleetlake.schema import BRONZE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from fleetlake.session import settings
from fleetlake.sources.bronze import read_bronze, with_landing_date
from fleetlake.streaming.versions import VersionedTable

# State on disk, well compressed, with one limit on the memory of all stores of an executor.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def event_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Raw events arriving as Parquet files in ``folder``, which may be a pattern
    (optionally only the files whose name matches ``file_pattern``), in arrival order."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def land_stream(events: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True):
    """Append arriving events into date partitions (by the date of ``ts``)."""
    writer = (
        with_landing_date(events)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    """The table that ``silver_stream`` writes: events by id, vehicle and day."""
    return VersionedTable(spark, path, ["event_id", "vehicle_id"], EVENT_SCHEMA)


def silver_changes(events: DataFrame) -> DataFrame:
    """Best version per event id so far, with the ``places`` (vehicle and day) that its
    versions had; in update mode, only changed ids.

    Rows without an id are one event of countless versions, whose places are not kept.
    """
    place = F.struct("vehicle_id", utc_date("ts").alias("day"))
    places = F.collect_set(F.when(F.col("event_id").isNotNull(), place)).alias("places")
    best = cast_events(events).groupBy("event_id").agg(smallest_version(), places)
    return best.select(*version_fields(), "places")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as of the last batch written."""
    return add_buckets(silver_table(spark, path).current().select(*EVENT_COLUMNS))


def write_changes(batch: DataFrame, batch_id: int, silver: VersionedTable) -> None:
    """Store changed events, and mark the places that they left."""
    here = batch.select(*EVENT_COLUMNS, utc_date("ts").alias("day"))
    places = batch.select("event_id", F.inline("places"))
    if not batch.where("event_id IS NULL").isEmpty():
        # The event without an id has one row per batch at most.
        nameless = silver.written().where((F.col("batch_id") < batch_id) & F.col("event_id").isNull() & F.col("kept"))
        places = places.unionByName(nameless.select("event_id", "vehicle_id", "day"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in silver.key]
    left = places.distinct().alias("p").join(here.alias("h"), reduce(and_, same), "left_anti")
    silver.put(batch_id, here, left)


def silver_stream(
    events: DataFrame,
    silver_path: str,
    checkpoint: str,
    refresh: Callable[[int], None] | None = None,
    available_now: bool = True,
):
    """Maintain streaming silver; call ``refresh(batch_id)`` after each batch.

    The stream runs again over a batch whose refresh did not end, so a refresh must
    give the same result when repeated.
    """
    silver = silver_table(events.sparkSession, silver_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_changes(batch, batch_id, silver)
        finally:
            batch.unpersist()
        if refresh is not None:
            refresh(batch_id)

    writer = (
        silver_changes(events)
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings that it was started with.
    with settings(events.sparkSession, STATE_STORE_CONF):
        return writer.start()


def landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_bronze(spark, bronze_path)
