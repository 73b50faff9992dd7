"""Exact deduplication of redelivered events, regardless of how late they arrive.

A watermark would bound the state by dropping late rows. Instead, accepted events are appended to a
log. A duplicate has the same timestamp as its original, so each batch only reads the earlier
batches with events at or after its own minimum timestamp.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions.times import floor_time
from sandtable.sources.batch_log import BatchLog

# Co-locate each collector's events per time bucket, so they compress well and aggregate locally.
_TIME_BUCKET = timedelta(seconds=10)


class EventJournal(BatchLog):
    """Log of the distinct events that a stream has ingested."""

    def received(self, before_batch_id: int, since_micros: int) -> DataFrame:
        """Return the events of earlier batches that were received at or after ``since_micros``."""
        events = self.read(range(before_batch_id), since_micros)
        return events.filter(
            F.col("received_at") >= F.timestamp_micros(F.lit(since_micros))
        )

    def record(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """Deduplicate the batch against the log, then append and return the new events.

        Also returns the batch's minimum ``received_at`` in microseconds, or None if it is empty.
        """
        time_bounds = [
            F.unix_micros(agg_func("received_at")) for agg_func in (F.min, F.max)
        ]
        min_received_at, max_received_at = batch.agg(*time_bounds).first()
        if min_received_at is None:
            return batch, None
        bucketed = batch.withColumn("stretch", floor_time("received_at", _TIME_BUCKET))
        new_events = (
            bucketed.repartition("collector_id", "stretch").distinct().drop("stretch")
        )
        if batch_id:
            new_events = new_events.join(
                self.received(batch_id, min_received_at), "event_id", "left_anti"
            )
        return (
            self.append(new_events, batch_id, ["event_id"], max_received_at),
            min_received_at,
        )
