"""tidepool: event-stream analytics on Spark.

Decodes keyed message logs (topic, partition, offset, key and value bytes) and
change events into typed DataFrames, and filters, joins, aggregates, windows
and compacts them with plain DataFrame operators that work on batch tables and
Structured Streaming alike. ``tidepool.plans`` holds the ready-made jobs.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
