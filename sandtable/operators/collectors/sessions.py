"""Sessionize each collector's connections that overlap or fall within the grace period.

Connections and sessions share one schema, the *span*, whose columns are all mergeable. The same
two aggregations therefore handle both full rebuilds and merging a micro-batch into stored state.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import ColumnOrName, fill_null
from sandtable.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
)
from sandtable.operators.collectors.feed import EVENT_ORDER, message_bytes

GRACE_PERIOD = timedelta(seconds=10)

CONNECTION_KEY = ["collector_id", "connection_id"]
SESSION_KEY = ["collector_id", "session_start"]
SESSION_SCHEMA = """
    collector_id bigint, session_start timestamp, session_end timestamp,
    opening struct<received_at:timestamp, event_id:bigint, client_ip:string, port:int>,
    connections bigint, messages bigint, total_bytes bigint, addresses array<string>"""

_MERGE_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "opening": F.min,
    "connections": F.sum,
    "messages": F.sum,
    "total_bytes": F.sum,
    "sources": lambda name: F.flatten(F.collect_list(name)),
}


def sized(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns needed to sessionize, replacing the payload with its size in ``bytes``."""
    size = message_bytes().alias("bytes")
    return events_df.select(
        *CONNECTION_KEY, *EVENT_ORDER, "client_ip", "port", size, *extra_cols
    )


def connections(deduplicated_df: DataFrame) -> DataFrame:
    """Return one span per connection, from its first to its last event of any kind."""
    first_event = F.min(F.struct(*EVENT_ORDER, "client_ip", "port"))
    return deduplicated_df.groupBy(*CONNECTION_KEY).agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        first_event.alias("opening"),
        F.lit(1).cast("bigint").alias("connections"),
        F.count("bytes").alias("messages"),
        fill_null(F.sum("bytes"), 0).alias("total_bytes"),
    )


def find_affected_sessions(stored: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the stored sessions that the new spans could extend or merge."""
    earliest_df = spans_df.groupBy("collector_id").agg(
        F.min("session_start").alias("earliest")
    )
    within_grace_period = micros_between("session_end", "earliest") <= to_micros(
        GRACE_PERIOD
    )
    return (
        stored.join(earliest_df, "collector_id")
        .filter(within_grace_period)
        .drop("earliest")
    )


def _merge_by(spans_df: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    aggregates = [
        agg_func(name).alias(name)
        for name, agg_func in _MERGE_AGGREGATES.items()
        if name in spans_df.columns
    ]
    return spans_df.groupBy(*group_cols).agg(*aggregates)


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each collector's spans into sessions using gaps-and-islands.

    Spans that start in the same time slot (one grace period long) always share a session, so they
    are pre-aggregated. The window then processes at most one row per slot, so its size depends on
    the time range covered rather than on the collector's traffic.
    """
    slots_df = _merge_by(
        spans_df,
        ["collector_id", floor_time("session_start", GRACE_PERIOD).alias("slot")],
    )
    collector_window = Window.partitionBy("collector_id").orderBy("slot")
    max_previous_end = F.max("session_end").over(
        collector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = micros_between(max_previous_end, "session_start") > to_micros(
        GRACE_PERIOD
    )
    islands_df = slots_df.withColumn("follows_gap", follows_gap).withColumn(
        "island", F.count_if("follows_gap").over(collector_window)
    )
    return _merge_by(islands_df, ["collector_id", "island"]).drop("island")


def rebuild_sessions(events_df: DataFrame) -> DataFrame:
    """Rebuild all sessions from the feed, numbered per collector, with each connection's IP."""
    source = F.array(F.struct("session_start", "connection_id", "opening.client_ip"))
    collector_window = Window.partitionBy("collector_id").orderBy("session_start")
    spans_df = connections(sized(events_df).distinct()).withColumn("sources", source)
    return merge_spans(spans_df).select(
        "collector_id",
        F.row_number().over(collector_window).cast("bigint").alias("session_no"),
        "session_start",
        "session_end",
        duration_minutes().alias("duration_minutes"),
        F.sort_array("sources")["client_ip"].alias("sources"),
        "messages",
        (F.col("total_bytes") / 1000).alias("total_kb"),
        F.sum("messages").over(collector_window).alias("messages_so_far"),
    )


def duration_minutes() -> Column:
    """Return the session duration in minutes."""
    return seconds_between("session_start", "session_end") / 60


def with_staging_columns(sessions_df: DataFrame) -> DataFrame:
    """Return sessions with their first event's client IP and port, and their staging path."""
    return sessions_df.select(
        *SESSION_KEY,
        "session_end",
        F.col("opening.client_ip").alias("origin"),
        "opening.port",
        "connections",
        "messages",
        "total_bytes",
        keys.session_path("opening.client_ip", "session_start").alias("staging_path"),
    )
