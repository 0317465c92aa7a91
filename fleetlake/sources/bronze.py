"""The bronze landing: raw events as a Parquet dataset partitioned by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.expressions import utc_date
from fleetlake.schema import BRONZE_SCHEMA, EVENT_COLUMNS


class NoBronzeData(RuntimeError):
    """Raised when a bronze dataset has no partition to read."""


def with_landing_date(raw: DataFrame) -> DataFrame:
    """The eleven event fields unchanged plus ``date``, the UTC date of ``ts``."""
    return raw.select(*EVENT_COLUMNS, utc_date("ts").alias("date"))


def write_bronze(raw: DataFrame, path: str) -> None:
    """Land raw events, replacing any earlier landing as a whole.

    Nothing is cleaned or deduplicated.  A NULL ``ts`` lands in the NULL-date
    partition, so no row is lost.  Rows are brought together by date first, so a
    date has few files; adaptive execution spreads a large date over several tasks.
    """
    with_landing_date(raw).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Scan every date partition with the fixed event schema.

    Raises ``NoBronzeData`` when the dataset holds no data file at all (a
    missing folder, or one without any partition), rather than returning an
    empty result.  The check reads one file footer, not the data.
    """
    try:
        spark.read.parquet(path).schema
    except Exception as exc:
        text = str(exc)
        if any(code in text for code in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "does not exist")):
            raise NoBronzeData(f"no bronze partitions under {path}") from exc
        raise
    df = spark.read.schema(BRONZE_SCHEMA).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])


def land_bronze(raw: DataFrame, path: str) -> DataFrame:
    """Write a landing and return it read back from storage."""
    write_bronze(raw, path)
    return read_bronze(raw.sparkSession, path)
