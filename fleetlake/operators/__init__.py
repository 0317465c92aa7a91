"""DataFrame-to-DataFrame operators: cleaning, star schema, metrics, scenarios,
serving datasets, quality gates, anomaly scoring and fault injection."""
