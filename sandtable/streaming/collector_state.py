"""Track each collector's sessions and segments in Spark's state store.

The stateful processor never receives individual messages. Each batch is first pre-aggregated into
*activity*: one entry per connection, plus one per time slot (a grace period long) for the messages
that make up segments. A timer closes a session once the ingestion clock passes its grace period. A
late event still reopens the session, and may merge it with the next one.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from sandtable.functions.columns import fill_null
from sandtable.functions.times import MICROS_PER_DAY, floor_div, to_micros
from sandtable.operators.collectors.segments import FLUSH_INTERVAL
from sandtable.operators.collectors.sessions import GRACE_PERIOD
from sandtable.operators.collectors.staging import CLOSED, REVISED, WITHDRAWN
from sandtable.streaming.timeline import Timeline

# ``connections`` and ``slots`` are JSON arrays of the entries that start on ``day``, and ``clock``
# is the latest ingestion time seen so far.
ACTIVITY_KEY = ["collector_id", "day"]
ACTIVITY_SCHEMA = """
    collector_id bigint, day bigint, connections string, slots string, clock timestamp,
    batch bigint"""
# Maximum number of connections stored in a collector's single value state.
RECENT_CONNECTIONS = 1 << 18

_CHANGE_SCHEMA = """
    collector_id bigint, session_start bigint, session_id bigint, client_ip string, port int,
    session_end bigint, connections bigint, messages bigint, total_bytes bigint,
    addresses array<string>, segments int, status string, is_closed boolean, since bigint,
    intake bigint, new_segments array<array<bigint>>"""
_ChangeRow = Row(*(column.split()[0] for column in _CHANGE_SCHEMA.split(",")))
_GRACE = to_micros(GRACE_PERIOD)
_WINDOW = to_micros(FLUSH_INTERVAL)


def activity(sized_events: DataFrame, clock: int, with_segments: bool) -> DataFrame:
    """Aggregate deduplicated events into rows of ``ACTIVITY_SCHEMA``.

    The result is partitioned by collector, so that a collector's rows are written to one file and
    reach the stateful processor together.
    """
    events = sized_events.withColumn("first_at", F.unix_micros("received_at"))
    totals = [
        F.count("bytes").alias("messages"),
        fill_null(F.sum("bytes"), 0).alias("bytes"),
    ]
    first_event = F.min(F.struct("first_at", "event_id", "client_ip", "port")).alias(
        "opening"
    )
    entries = events.groupBy("collector_id", F.col("connection_id").alias("number"))
    entries = entries.agg(first_event, F.max("first_at").alias("last_at"), *totals)
    entries = entries.select("*", "opening.*").drop("opening")
    if with_segments:
        slot = floor_div(F.col("first_at"), _GRACE).alias("number")
        slots = events.filter("bytes > 0").groupBy("collector_id", slot)
        slots = slots.agg(F.min("first_at").alias("first_at"), *totals)
        entries = entries.unionByName(slots, allowMissingColumns=True)
    entries = entries.withColumn("is_slot", F.isnull("event_id")).fillna(0).fillna("")

    def collect_as_json(condition: Column, entry: Column) -> Column:
        return F.to_json(F.collect_list(F.when(condition, entry)))

    day = floor_div(F.col("first_at"), MICROS_PER_DAY).alias("day")
    return (
        entries.repartition("collector_id")
        .groupBy("collector_id", day)
        .agg(
            collect_as_json(
                ~F.col("is_slot"), F.struct(*ConnectionActivity._fields)
            ).alias("connections"),
            collect_as_json(
                F.col("is_slot"), F.array("first_at", "messages", "bytes")
            ).alias("slots"),
        )
        .withColumn("clock", F.timestamp_micros(F.lit(clock)))
    )


def track_session_changes(activity_stream: DataFrame) -> DataFrame:
    """Emit a change row for each session that a batch revises, withdraws or closes.

    ``new_segments`` holds the segments whose size or number changed, based on the events of all
    batches up to ``intake``. ``since`` is the session's previous end, or its start if it is new.
    ``clock`` never decreases, so the watermark fires the timers without dropping any rows.
    """
    watermarked = activity_stream.withWatermark(
        "clock", f"{GRACE_PERIOD.total_seconds():.0f} seconds"
    )
    by_collector = watermarked.withColumn("clock_at", F.unix_micros("clock")).groupBy(
        "collector_id"
    )
    changes = by_collector.transformWithState(
        CollectorSessionizer(), _CHANGE_SCHEMA, "Update", "EventTime"
    )
    segment_expr = """named_struct('segment_no', int(s[0]), 'first_at', timestamp_micros(s[1]),
        'messages', s[2], 'size_bytes', s[3])"""
    typed_columns = {
        name: F.timestamp_micros(name)
        for name in ("session_start", "session_end", "since")
    }
    typed_columns["new_segments"] = F.expr(
        f"transform(new_segments, s -> {segment_expr})"
    )
    opening_expr = """struct(timestamp_micros(session_start) AS received_at, session_id AS event_id,
        client_ip, port)"""
    return changes.withColumns(typed_columns | {"opening": F.expr(opening_expr)}).drop(
        "client_ip", "port"
    )


class ConnectionActivity(NamedTuple):
    """Aggregate of one connection's events within a batch."""

    number: int
    first_at: int
    event_id: int
    client_ip: str
    port: int
    last_at: int
    messages: int
    bytes: int


class Session(NamedTuple):
    """A complete or partial session, identified by ``opening``: the timestamp, id, address and
    port of its first event."""

    start: int
    opening: tuple
    end: int
    connections: int
    messages: int
    total_bytes: int
    addresses: tuple[str, ...]
    segments: int

    @property
    def timer_ms(self) -> int:
        """The watermark at which the session closes. It lags the clock by the grace period."""
        return self.end // 1000 + 1


class Segment(NamedTuple):
    """Aggregate of one session's messages within one flush interval."""

    number: int
    first_at: int
    messages: int
    size_bytes: int
    opening: tuple


def merge_sessions(parts: Sequence[Session]) -> list[Session]:
    """Merge partial sessions that overlap or are at most the grace period apart."""
    sessions, addresses = [], []
    for part in sorted(parts):
        if sessions and part.start <= sessions[-1].end + _GRACE:
            last = sessions[-1]
            sessions[-1] = Session(
                last.start,
                min(last.opening, part.opening),
                max(last.end, part.end),
                last.connections + part.connections,
                last.messages + part.messages,
                last.total_bytes + part.total_bytes,
                (),
                last.segments + part.segments,
            )
        else:
            sessions.append(part)
            addresses.append({})
        addresses[-1] |= dict.fromkeys(part.addresses)
    return [
        session._replace(addresses=tuple(ips))
        for session, ips in zip(sessions, addresses)
    ]


def number_segments(
    finalized: list[Segment], parts: list[Segment], sessions: list[Session]
) -> list[Segment]:
    """Append later parts to the finalized segments, merging them by session and flush interval."""
    segments = list(finalized)
    starts = [session.start for session in sessions]
    for part in sorted(parts, key=lambda part: part.first_at):
        opening = sessions[bisect_right(starts, part.first_at) - 1].opening
        last = segments[-1] if segments and segments[-1].opening == opening else None
        if last and last.first_at // _WINDOW == part.first_at // _WINDOW:
            messages = last.messages + part.messages
            size = last.size_bytes + part.size_bytes
            segments[-1] = Segment(last.number, last.first_at, messages, size, opening)
        else:
            segments.append(
                part._replace(number=last.number + 1 if last else 1, opening=opening)
            )
    return segments


class LastSeenState:
    """Tracks the last-seen timestamp of each of a collector's connections.

    Every state store access is a round trip to the JVM, so the latest batch's connections share a
    single value state. A connection moves to the map state only when it goes idle or that value
    is full.
    """

    def __init__(self, handle: StatefulProcessorHandle):
        self._recent = handle.getValueState(
            "recent", "seen string, greatest_silent bigint"
        )
        self._silent = handle.getMapState("connections", "id bigint", "seen_at bigint")

    def renew(self, batch_last_seen: dict[int, int]) -> dict[int, int]:
        """Update the last-seen timestamps of a batch's connections and return the previous ones."""
        recent_json, max_idle_id = self._recent.get() or ("[]", None)
        recent = dict(json.loads(recent_json))
        previous = {}
        for conn_id in batch_last_seen:
            if conn_id in recent:
                previous[conn_id] = recent.pop(conn_id)
            elif max_idle_id is not None and conn_id <= max_idle_id:
                if stored := self._silent.getValue((conn_id,)):
                    previous[conn_id] = stored[0]
        updated = [
            (conn_id, max(ts, previous.get(conn_id, ts)))
            for conn_id, ts in batch_last_seen.items()
        ]
        for conn_id, ts in (*recent.items(), *updated[RECENT_CONNECTIONS:]):
            self._silent.updateValue((conn_id,), (ts,))
            max_idle_id = conn_id if max_idle_id is None else max(max_idle_id, conn_id)
        recent_json = json.dumps(updated[:RECENT_CONNECTIONS], separators=(",", ":"))
        self._recent.update((recent_json, max_idle_id))
        return previous


class CollectorSessionizer(StatefulProcessor):
    """Merges a collector's activity into sessions and closes them when their timers expire."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._sessions = Timeline(handle, "sessions", Session)
        self._segments = Timeline(handle, "segments", Segment)
        self._sightings = LastSeenState(handle)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        connections, slots, clock, max_batch_id = [], [], 0, 0
        for row in rows:
            clock, max_batch_id = max(clock, row.clock_at), max(max_batch_id, row.batch)
            connections += [
                ConnectionActivity(**fields) for fields in json.loads(row.connections)
            ]
            slots += [Segment(0, *values, ()) for values in json.loads(row.slots)]
        spans = self._spans(connections)
        cutoff = min(span.start for span in spans) - max(_WINDOW, _GRACE)
        existing = {
            s.opening: s
            for s in self._sessions.take(lambda session: session.end < cutoff)
        }
        sessions = merge_sessions([*existing.values(), *spans])
        sessions, new_segments = self._cut(sessions, slots, cutoff, is_new=not existing)
        self._sessions.put(sessions)

        changes = []
        for session in sessions:
            previous = existing.pop(session.opening, None)
            if session != previous:
                is_closed = session.timer_ms <= (clock - _GRACE) // 1000
                if not is_closed and not (
                    previous and previous.timer_ms == session.timer_ms
                ):
                    self._handle.registerTimer(session.timer_ms)
                since = previous.end if previous else session.start
                changed_segments = new_segments.get(session.opening, [])
                changes.append(
                    (session, REVISED, is_closed, since, max_batch_id, changed_segments)
                )
        changes += [
            (stale, WITHDRAWN, False, stale.end, max_batch_id, [])
            for stale in existing.values()
        ]
        return _to_change_rows(key, changes)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        expiry_ms = expiredTimerInfo.getExpiryTimeInMs()
        recent = self._sessions.take(lambda session: session.timer_ms <= expiry_ms)
        expired = [session for session in recent if session.timer_ms == expiry_ms]
        return _to_change_rows(
            key, [(session, CLOSED, True, session.end, 0, []) for session in expired]
        )

    def _spans(self, connections: list[ConnectionActivity]) -> list[Session]:
        """Build a partial session per connection, extended to its previous last-seen time, if any.
        This makes it merge with the session that has already counted the connection."""
        batch_last_seen = dict(
            sorted((conn.number, conn.last_at) for conn in connections)
        )
        last_seen = self._sightings.renew(batch_last_seen)
        spans = []
        for conn in connections:
            timestamps = (
                conn.first_at,
                conn.last_at,
                last_seen.get(conn.number, conn.first_at),
            )
            opening = conn.first_at, conn.event_id, conn.client_ip, conn.port
            counts = int(conn.number not in last_seen), conn.messages, conn.bytes
            last_seen[conn.number] = max(timestamps)
            spans.append(
                Session(
                    min(timestamps),
                    opening,
                    max(timestamps),
                    *counts,
                    (conn.client_ip,),
                    0,
                )
            )
        return spans

    def _cut(
        self, sessions: list[Session], slots: list[Segment], cutoff: int, is_new: bool
    ) -> tuple[list[Session], dict[tuple, list]]:
        """Update the segment state. Return the sessions with their segment counts, and the changed
        segments keyed by session ``opening``."""
        existing = self._segments.take(
            lambda segment: segment.first_at < cutoff, is_new
        )
        finalized = [segment for segment in existing if segment.first_at < cutoff]
        segments = number_segments(
            finalized, existing[len(finalized) :] + slots, sessions
        )
        self._segments.put(segments)
        counts = {segment.opening: segment.number for segment in segments}
        changed = {}
        for *values, opening in sorted(set(segments).difference(existing)):
            changed.setdefault(opening, []).append(values)
        return [
            s._replace(segments=counts.get(s.opening, s.segments)) for s in sessions
        ], changed


def _to_change_rows(key: tuple, changes: list[tuple]) -> Iterator[Row]:
    return (
        _ChangeRow(*key, *session.opening, *session[2:], *rest)
        for session, *rest in changes
    )
