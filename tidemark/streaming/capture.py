"""Continuous change capture: row events in, change-log rows appended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.replicate import capture_changes


def start_capture(events: DataFrame, key: str, log_path: str, checkpoint: str,
                  available_now: bool = True, before: str = "before", after: str = "after") -> StreamingQuery:
    """Append the changes of a stream of before/after events to ``log_path``.

    Capture is a per-row projection, so the stream keeps no state.  The file
    sink commits each micro-batch once through its metadata log, so a
    restart from ``checkpoint`` neither loses events nor appends any twice.
    """
    changes = capture_changes(events, key, before, after)
    writer = (changes.writeStream.format("parquet").outputMode("append")
              .option("path", log_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
