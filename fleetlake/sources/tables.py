"""Layer tables stored as Parquet.

A write replaces the table as a whole.  When the new content is derived from
the table being replaced, it is staged first in the shared checkpoint folder,
so Spark never overwrites a path it is still reading.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import COMPRESSION, fine_shuffles, stage_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, replaces_input: bool = False) -> int:
    """Replace the table at ``path`` and return the number of rows written.

    The count is taken from the write itself with an observed metric, so the
    data is computed once.  When ``df`` is derived from the table it
    replaces, set ``replaces_input``: the new content is first staged in the
    shared checkpoint folder, so Spark never overwrites files it still reads.
    """
    if replaces_input:
        df = stage_table(df, "replace")
    with fine_shuffles(df.sparkSession):
        return _written_rows(df, path)


def _written_rows(df: DataFrame, path: str) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``. Storage errors are raised."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def write_together(tables: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    """Write tables that do not depend on each other at the same time, so that the
    cluster stays busy; return ``(table_name, row_count)`` in the given order."""
    spark = next(iter(tables.values())).sparkSession
    # The setting is the session's, so it is changed once for all writers.
    with fine_shuffles(spark), ThreadPoolExecutor(len(tables)) as pool:
        counts = pool.map(lambda item: _written_rows(item[1], table_path(root, item[0])), tables.items())
        return list(zip(tables, counts))


def write_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table under ``root``; return ``(table_name, row_count)`` rows."""
    spark = next(iter(tables.values())).sparkSession
    counts = write_together(tables, root)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
