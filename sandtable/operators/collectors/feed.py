"""Counters and timing metrics for live feed events.

The feed can redeliver rows. Each operator selects the rows and columns it needs before
deduplicating, so payloads are never shuffled just for comparison.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import dis_frame
from sandtable.functions.columns import fill_null, safe_percent
from sandtable.functions.dis_layouts import BODY_LAYOUTS, ENTITY_STATE, HEADER
from sandtable.functions.times import (
    clock_difference,
    dis_timestamp_to_millis,
    floor_time,
    millis_past_hour,
    floor_to_minute,
    seconds_between,
    utc_date,
)
from sandtable.operators.hints import with_pushdown_barrier
from sandtable.operators.ordered import RunningFirst, RunningSum, add_running_aggregates
from sandtable.operators.wire import protobuf

DIS_PORT = 3001
PROTOBUF_PORT = 3002
EVENT_ORDER = ["received_at", "event_id"]
CLIENT_KEY = ["collector_id", "client_ip"]

# 2**14 buckets give the HyperLogLog sketch a standard error of under 1%.
SKETCH_BITS = 14


def is_message() -> Column:
    """Return a predicate matching message events, as opposed to open, error or close events."""
    return F.col("event_kind") == "message"


def message_bytes() -> Column:
    """Return the payload size in bytes: 0 for a message without a payload, null for other events."""
    return F.when(is_message(), fill_null(F.octet_length("payload"), 0))


def _filter_messages(events: DataFrame, port: int) -> DataFrame:
    return events.filter(is_message() & (F.col("port") == port))


def decode_live_states(
    events: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Decode ``fields`` from DIS messages that start with a complete entity state PDU."""
    layout = HEADER | BODY_LAYOUTS[ENTITY_STATE].layout
    decoded_cols = [
        dis_frame.read("payload", layout[name]).alias(name) for name in fields
    ]
    return (
        _filter_messages(events, DIS_PORT)
        .filter(dis_frame.is_entity_state("payload"))
        .select(*keep_cols, *decoded_cols)
    )


def decode_live_updates(
    events: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Decode ``knowledge_id`` and ``fields`` from protobuf messages that start with a knowledge update."""
    payloads = _filter_messages(events, PROTOBUF_PORT).selectExpr(
        *keep_cols, "payload AS content"
    )
    decoded = protobuf.decode(payloads, ["knowledge_id", *fields], first_only=True)
    return decoded.filter(F.isnotnull("knowledge_id")).drop("byte_offset")


def get_close_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated close events."""
    return (
        filter_open_close_events(events)
        .filter(F.col("event_kind") == "close")
        .distinct()
    )


def count_disconnects(events: DataFrame) -> DataFrame:
    """Return each close event with its collector's running disconnect count."""
    with_counts = add_running_aggregates(
        get_close_events(events),
        ["collector_id"],
        floor_to_minute("received_at"),
        EVENT_ORDER,
        disconnect_count=RunningSum(F.lit(1)),
    )
    closed_at = floor_time("received_at", timedelta(milliseconds=1))
    return with_counts.select(
        "event_id", *CLIENT_KEY, closed_at.alias("closed_at"), "disconnect_count"
    )


def compute_message_counters(events: DataFrame) -> DataFrame:
    """Return each message with its per-connection packet number and rate, and running collector totals."""
    connection_key = ["collector_id", "connection_id"]
    # Filter up front so that both passes have the same predicate and share one scan.
    events = events.filter(F.isnotnull("connection_id"))
    event_sizes = events.select(
        *connection_key, *EVENT_ORDER, message_bytes().alias("bytes")
    ).distinct()
    message_flag = F.isnotnull("bytes").cast("int")
    with_counts = add_running_aggregates(
        event_sizes,
        ["collector_id"],
        floor_to_minute("received_at"),
        EVENT_ORDER,
        collector_messages=RunningSum(message_flag),
        collector_bytes=RunningSum("bytes"),
    )
    with_counts = add_running_aggregates(
        with_counts,
        connection_key,
        floor_to_minute("received_at"),
        EVENT_ORDER,
        packet_no=RunningSum(message_flag),
        opened=RunningFirst("received_at"),
    )
    return with_counts.filter(F.isnotnull("bytes")).select(
        "event_id",
        *connection_key,
        "packet_no",
        F.try_divide("packet_no", seconds_between("opened", "received_at")).alias(
            "message_rate"
        ),
        "collector_messages",
        "collector_bytes",
    )


def filter_open_close_events(events: DataFrame) -> DataFrame:
    """Return the open and close events used to compute reconnect times, without deduplicating."""
    connection_events = events.filter(F.col("event_kind").isin("open", "close"))
    return connection_events.select(*CLIENT_KEY, *EVENT_ORDER, "event_kind")


def compute_reconnect_times(events: DataFrame) -> DataFrame:
    """Compute the reconnect time for each open that directly follows a close from the same client.

    Expects deduplicated open and close events. To avoid sorting a high-volume client in a single
    task, consecutive events are paired within each minute. The first event of a minute is then
    paired with the last event of the client's previous active minute.
    """
    event = F.struct(*EVENT_ORDER, "event_kind")
    minute_window = Window.partitionBy(*CLIENT_KEY, "minute").orderBy("event")
    events = events.select(
        *CLIENT_KEY,
        floor_to_minute("received_at").alias("minute"),
        event.alias("event"),
    )
    within_minute_pairs = events.select(
        *CLIENT_KEY, "event", F.lag("event").over(minute_window).alias("before")
    )
    cross_minute_pairs = (
        events.groupBy(*CLIENT_KEY, "minute")
        .agg(F.min("event").alias("first"), F.max("event").alias("last"))
        .select(
            *CLIENT_KEY,
            "first",
            F.lag("last").over(Window.partitionBy(*CLIENT_KEY).orderBy("minute")),
        )
    )
    return (
        within_minute_pairs.union(cross_minute_pairs)
        .filter("before.event_kind = 'close' AND event.event_kind = 'open'")
        .selectExpr(
            "event.event_id",
            *CLIENT_KEY,
            "before.received_at AS closed_at",
            "event.received_at AS reopened_at",
        )
        .withColumn(
            "reestablishment_seconds", seconds_between("closed_at", "reopened_at")
        )
    )


def compute_upload_success_rates(attempts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each finished upload with its duration and its collector's running success rate."""
    with_counts = add_running_aggregates(
        attempts.filter(F.isnotnull("succeeded")).distinct(),
        ["collector_id"],
        floor_to_minute("started_at"),
        ["started_at", "upload_id"],
        attempt_no=RunningSum(F.lit(1)),
        successes=RunningSum(F.col("succeeded").cast("int")),
    )
    return with_counts.select(
        "upload_id",
        "collector_id",
        "attempt_no",
        seconds_between("started_at", "finished_at").alias("upload_seconds"),
        safe_percent("successes", "attempt_no").alias("success_rate"),
        *extra_cols,
    )


def compute_transit_latency(events: DataFrame) -> DataFrame:
    """Compute exact latency statistics per client from the sender timestamp in each DIS message.

    Percentiles come from a histogram with 1 ms buckets. DIS timestamps wrap every hour, which
    bounds the histogram size regardless of how many messages a client sends.
    """
    sent_ms = dis_timestamp_to_millis(
        dis_frame.read("payload", HEADER["pdu_timestamp"])
    )
    latency = F.when(
        dis_frame.is_frame("payload"),
        clock_difference(sent_ms, millis_past_hour("received_at")),
    )
    histogram = (
        with_pushdown_barrier(_filter_messages(events, DIS_PORT), "ms", latency)
        .filter(F.isnotnull("ms"))
        .groupBy(*CLIENT_KEY, "ms")
        .agg(F.count_distinct("event_id").alias("n"))
    )
    client_window = Window.partitionBy(*CLIENT_KEY)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("n").over(client_window.orderBy("ms")),
            "total": F.sum("n").over(client_window),
        }
    )

    def percentile(percentage: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percentage, F.col("ms"))
        )

    return cumulative.groupBy(*CLIENT_KEY).agg(
        F.sum("n").alias("messages"),
        F.min("ms").alias("min_ms"),
        percentile(50).alias("p50_ms"),
        percentile(95).alias("p95_ms"),
        F.max("ms").alias("max_ms"),
        F.expr("sum(CAST(ms AS double) * n) / sum(n)").alias("mean_ms"),
    )


def estimate_distinct_entities(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count entity states per day and estimate distinct entities daily and over the trailing ``window_days``.

    Each day is aggregated into one HyperLogLog sketch. The rolling window unions them to avoid a rescan.
    """
    states = decode_live_states(
        events, ["collector_id", *EVENT_ORDER], ["entity"]
    ).select(
        "event_id",
        utc_date("received_at").alias("day"),
        F.xxhash64("collector_id", "entity").alias("entity"),
    )
    daily_sketches = (
        states.distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("entity", SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("event_day")
    return (
        daily_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("event_day", F.date_add("day", "later"))
        .groupBy("event_day")
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("states"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_entities"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_entities"),
        )
        .filter(F.isnotnull("states"))
    )
