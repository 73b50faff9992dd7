"""Split each session's messages into numbered binary segments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.times import floor_time
from sandtable.operators import packing
from sandtable.operators.collectors.feed import DIS_PORT, EVENT_ORDER

FLUSH_INTERVAL = timedelta(seconds=30)
# Parts are split at half this size, so only oversized segments have multiple parts.
PART_BYTES = 2 * keys.MAX_FILE_BYTES


def file_name(port_col: str, segment_no: Column) -> Column:
    """Return a segment's file name, based on the session's port and the segment number."""
    template = F.when(F.col(port_col) == DIS_PORT, "session-pdus_%d.bin").otherwise(
        "session-proto_%d.pb"
    )
    return F.printf(template, segment_no)


def source_key(time_col: str, kind: str) -> Column:
    """Build the source key for data recorded by a ``batch``. The name is prefixed with the
    timestamp so that recent keys sort together."""
    name = F.concat_ws(
        "-", F.unix_micros(time_col), "collector_id", "batch", F.lit(kind)
    )
    return keys.path(keys.RECORDED, name)


def assemble_segments(index_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Assemble the content of each indexed segment into packed parts, using events from batches
    up to and including the segment's ``intake``."""
    file_cols = ["source_key", "object_key", "file_bytes"]
    index_df = index_df.withColumnRenamed("size_bytes", "file_bytes")
    index_df = index_df.select(
        *file_cols, "collector_id", "window_start", "first_at", "session_end", "intake"
    )
    # Spark never splits explicitly repartitioned data, so the join keeps each segment's messages
    # in one task and their payloads are shuffled only once.
    payloads_df = (
        events_df.filter(F.col("bytes") > 0)
        .withColumn("window_start", floor_time("received_at", FLUSH_INTERVAL))
        .repartition("window_start", "collector_id")
        .join(index_df, ["window_start", "collector_id"])
        .filter("received_at BETWEEN first_at AND session_end AND batch <= intake")
        .withColumnRenamed("payload", "content")
        .sortWithinPartitions("first_at", "collector_id", *EVENT_ORDER)
    )
    return packing.pack_sorted(payloads_df, file_cols, [], PART_BYTES)
