"""Fleet telemetry analytics on Spark.

Raw driving events are landed as date-partitioned Parquet, cleaned into a
deduplicated silver table, modelled as a star schema, and mined for safety
metrics, ranked scenario lists and hotspots.  Deterministic data-quality gates
and a statistical anomaly score against a trailing baseline guard each run.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the whole
chain and the work scales out with the cluster.
"""

__all__ = ["schema", "session"]
