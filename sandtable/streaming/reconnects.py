"""Stream client reconnect times to an append-only metrics CSV.

Each client's open and close events are kept in Spark's state store. A late event can fall between
two events that were already paired; a retraction or correction is then appended for that pair.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from sandtable.functions.times import seconds_between
from sandtable.operators.collectors import feed
from sandtable.operators.collectors.feed import CLIENT_KEY
from sandtable.sources.batch_log import BatchLog, latest
from sandtable.sources.store import PRECISE_CSV, Store, Version
from sandtable.streaming import runner
from sandtable.streaming.timeline import Timeline, rows_of

NAME = "reconnects"
RECONNECT_TIMES_TABLE = "reestablishment_time"

_CHANGE_SCHEMA = """
    event_id bigint, collector_id bigint, client_ip string, closed_at bigint, reopened_at bigint,
    is_withdrawn boolean"""
_SCHEMA = """
    event_id bigint, collector_id bigint, client_ip string, closed_at timestamp,
    reopened_at timestamp, is_withdrawn boolean, reestablishment_seconds double, batch bigint"""


def start(
    events: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Start the streaming query that computes reconnect times from the live feed."""
    connection_events = feed.filter_open_close_events(events).withColumn(
        "received_at", F.unix_micros("received_at")
    )
    by_client = connection_events.groupBy(CLIENT_KEY)
    changes = by_client.transformWithStateInPandas(
        _ReconnectProcessor(), _CHANGE_SCHEMA, "Update", "None"
    )
    changes = changes.withColumns(
        {n: F.timestamp_micros(n) for n in ("closed_at", "reopened_at")}
    )
    seconds = seconds_between("closed_at", "reopened_at")
    times = changes.withColumn("reestablishment_seconds", seconds)
    output_store = store.inner(NAME)
    return [
        runner.apply_batches(
            times,
            store,
            NAME,
            _append_reconnects,
            every,
            runner.KEYED_STATE_CONF,
            output_store,
        )
    ]


def result(store: Store) -> DataFrame:
    """Return the latest published version of each reconnect time, excluding retracted ones."""
    output_store = store.inner(NAME)
    times = latest(
        _reconnect_log(output_store).read(
            runner.get_published_batch_ids(output_store, NAME)
        ),
        ["event_id"],
    )
    return times.where("NOT is_withdrawn").drop("is_withdrawn", "batch")


def _reconnect_log(store: Store) -> BatchLog:
    return BatchLog(store, RECONNECT_TIMES_TABLE, _SCHEMA, PRECISE_CSV)


def _append_reconnects(version: Version, times: DataFrame, batch_id: int) -> None:
    _reconnect_log(version.store).append(times, batch_id, ["event_id"])


class _ConnectionEvent(NamedTuple):
    received_at: int
    event_id: int
    event_kind: str


def _find_reconnects(events: list[_ConnectionEvent]) -> dict[int, tuple[int, int]]:
    return {
        event.event_id: (previous.received_at, event.received_at)
        for previous, event in pairwise(events)
        if (previous.event_kind, event.event_kind) == ("close", "open")
    }


class _ReconnectProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._turns = Timeline(handle, "turns", _ConnectionEvent)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        new_events = set(rows_of(rows, _ConnectionEvent))
        earliest = min(new_events)
        stored_events = self._turns.take(lambda event: event < earliest)
        merged_events = sorted(new_events.union(stored_events))
        self._turns.put(merged_events)
        before = _find_reconnects(stored_events)
        after = _find_reconnects(merged_events)
        changes = [
            (event_id, *key, *times, event_id not in after)
            for event_id, times in (before | after).items()
            if before.get(event_id) != after.get(event_id)
        ]
        return iter([pd.DataFrame(changes)] if changes else [])
