"""pagepulse: browser real-user-monitoring (RUM) telemetry on Spark.

Unpacks multi-line JSON messages into transactions, spans and errors,
flattens nested fields, counts page activity in event-time windows and
detects slow-page patterns, in batch and with Structured Streaming.
"""

from pagepulse.session import configure, work_dir

__all__ = ["configure", "work_dir"]
