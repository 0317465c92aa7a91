"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library is designed around: UTC timestamps, ANSI semantics and
# adaptive execution (runtime broadcast of small sides, skew-join splitting,
# partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

# Stored events take a third less space with it than with Parquet's default.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "fleetlake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must be able to read what is written there, so jobs put
    their tables and checkpoints under it rather than in a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    return root.rstrip("/")


def job_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetlake-jobs/{job}-{uuid.uuid4().hex}"


def stage_table(df, tag: str):
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and return it read back.

    This cuts the lineage: later steps read the stored rows, so a value
    computed from a sample or a partition id is computed exactly once, and a
    lost executor re-reads files instead of recomputing them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/fleetlake-stage/{tag}-{uuid.uuid4().hex}"
    with fine_shuffles(spark):
        df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]):
    """Change settings of the session while queries run in this context."""
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def setting(spark: SparkSession, name: str, value: str):
    """Change one setting of the session while queries run in this context."""
    return settings(spark, {name: value})


def fine_shuffles(spark: SparkSession):
    """Cut shuffles finely while tables are written in this context, and let adaptive
    execution put small pieces together again.

    A few partitions would hold more and more rows as tables grow, until a task no
    longer has the memory to sort its own and moves them to disk and back.
    """
    partitions = max(200, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        },
    )


def small_batches(spark: SparkSession):
    """Send rows to Python tasks in batches of 4 MB while queries run in this context.

    One row may hold a whole text or a block of sets, so the default of 64 MB for each
    running task would take much of an executor's memory.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class Workspace:
    """Intermediate tables of one job run, in a fresh folder under the shared
    checkpoint folder, that the job can delete again as soon as a later table
    no longer needs them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_workspace(spark, job)
        self._written: set[str] = set()

    def store(self, df, name: str):
        """Write ``df`` once and return the stored rows. Python tasks get small batches."""
        if name in self._written:
            raise ValueError(f"{name} is already stored")
        self._written.add(name)
        with small_batches(self.spark):
            df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace stored."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
