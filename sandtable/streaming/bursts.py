"""Group messages into bursts separated by inactivity gaps, with an allowed lateness.

Messages that exceed the allowed lateness go to a side table. Bursts are closed by ingestion time
(``landed_at``), which all collectors share, so clock skew on one collector cannot close the other
collectors' bursts early.

The feed is read in ingestion order, so deduplication state only needs a bounded retention.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions.times import (
    MICROS_PER_DAY,
    epoch_day,
    to_micros,
    micros_between,
)
from sandtable.operators.collectors import feed, sessions
from sandtable.operators.collectors.sessions import GRACE_PERIOD, SESSION_KEY
from sandtable.sources.batch_log import BatchLog
from sandtable.sources.schemas import SCHEMAS
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store, Version
from sandtable.streaming import runner

ALLOWED_LATENESS = timedelta(seconds=60)
REDELIVERY_WINDOW = "1 hour"

BURSTS_TABLE = "bursts"
LATE_MESSAGES_TABLE = "late_messages"

_LANDED_UNTIL_KEY = "landed_until"
# Bursts reuse the sessionization logic, so they are stored with the session column names.
_SCHEMA = """
    collector_id bigint, session_start timestamp, session_end timestamp, messages bigint,
    total_bytes bigint"""


def start(
    events: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    dedup_window: str = REDELIVERY_WINDOW,
) -> list[StreamingQuery]:
    """Start the query that merges each micro-batch's on-time messages into the bursts table.

    A row ingested more than ``dedup_window`` before a row of an earlier batch is dropped as a
    duplicate.
    """
    is_late = micros_between("received_at", "landed_at") > to_micros(ALLOWED_LATENESS)
    derived_columns = {
        "bytes": feed.message_bytes(),
        "payload": F.when(is_late, F.col("payload")),
    }
    messages = events.filter(feed.is_message()).withColumns(
        derived_columns | {"is_late": is_late}
    )
    watermarked = messages.withWatermark("landed_at", dedup_window)
    deduplicated = watermarked.dropDuplicatesWithinWatermark(["event_id"])
    return [
        runner.apply_batches(
            deduplicated,
            store,
            BURSTS_TABLE,
            _extend,
            trigger_interval,
            runner.KEYED_STATE_CONF,
        )
    ]


def result(store: Store) -> DataFrame:
    """Return all bursts, including those that are still open."""
    renames = {"session_start": "burst_start", "session_end": "burst_end"}
    return store.read(BURSTS_TABLE, _SCHEMA).withColumnsRenamed(renames)


def published(store: Store) -> DataFrame:
    """Return the bursts that can no longer be extended, assuming the feed is in ingestion order."""
    closed_before = store.latest().marks.get(_LANDED_UNTIL_KEY, 0) - to_micros(
        ALLOWED_LATENESS + GRACE_PERIOD
    )
    return result(store).filter(F.unix_micros("burst_end") < closed_before)


def read_late_messages(store: Store) -> DataFrame:
    """Return the messages that exceeded the allowed lateness."""
    return _late_message_log(store).read(
        runner.get_published_batch_ids(store, BURSTS_TABLE)
    )


def _late_message_log(store: Store) -> BatchLog:
    return BatchLog(store, LATE_MESSAGES_TABLE, SCHEMAS["collector_events"])


def _extend(version: Version, batch: DataFrame, batch_id: int) -> None:
    batch = materialize(batch)
    on_time = batch.filter("NOT is_late")
    late = batch.filter("is_late").drop("is_late", "bytes")
    max_landed_at, min_received_at, has_late_rows = batch.selectExpr(
        "nvl(unix_micros(max(landed_at)), 0)",
        "unix_micros(min(received_at) FILTER (WHERE NOT is_late))",
        "any(is_late)",
    ).first()
    version.marks[_LANDED_UNTIL_KEY] = max(
        version.marks.get(_LANDED_UNTIL_KEY, max_landed_at), max_landed_at
    )
    if has_late_rows:
        _late_message_log(version.store).append(
            late, batch_id, ["event_id"], max_landed_at
        )
    if min_received_at is None:
        return
    first_day = (min_received_at - to_micros(GRACE_PERIOD)) // MICROS_PER_DAY
    recent_bursts = version.read(BURSTS_TABLE, _SCHEMA, lambda day: day >= first_day)
    spans = on_time.selectExpr(
        "collector_id", "received_at", "received_at", "1L", "bigint(bytes)"
    )
    spans = spans.toDF(*recent_bursts.columns)
    affected_bursts = sessions.find_affected_sessions(recent_bursts, spans)
    merged = materialize(sessions.merge_spans(affected_bursts.unionByName(spans)))
    version.upsert(
        BURSTS_TABLE,
        merged,
        SESSION_KEY,
        epoch_day("session_end"),
        stale=affected_bursts,
    )
