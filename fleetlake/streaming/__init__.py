"""Structured Streaming jobs that keep bronze, silver and the safety views
current as events arrive, resuming from recorded progress after a stop."""
