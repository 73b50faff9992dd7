"""Tests for concurrent recording, file output, decoding and catalog changes in one lake."""

from functools import partial
from unittest.mock import patch

import pytest

from sandtable.plans import catalog, lake
from sandtable.sources.inputs import read_table_stream
from sandtable.sources.store import Store
from sandtable.sources.workspace import Workspace
from sandtable.streaming import editor, recorder
from tests.support import messages as m
from tests.support.compare import to_tuples
from tests.support.running import running
from tests.support.tables import (
    at,
    feed_event,
    metadata_file,
    catalog_request,
    write_tables,
)

FOLDER = "192.0.2.1_2026-03-08"
STREAMING_TABLES = ("collector_events", "catalog_requests", "recording_links")


def test_requests_and_batch_jobs_take_effect_while_streaming(spark, tmp_path, out_dir):
    exercises = [metadata_file("a", name="first"), metadata_file("b", name="second")]
    input_dir = write_tables(
        tmp_path, exercise_metadata=exercises, **dict.fromkeys(STREAMING_TABLES, [])
    )
    events_df, *request_streams = (
        read_table_stream(spark, input_dir, name) for name in STREAMING_TABLES
    )
    open_workspace = partial(Workspace, spark, input_dir, out_dir)
    queries = recorder.start(events_df, Store(spark, out_dir), "0.1 second")
    queries += editor.start(*request_streams, open_workspace, "0.1 second")

    def ingest_and_get_states(**new_rows):
        write_tables(input_dir, **new_rows)
        process_available()
        sessions_df = editor.result(open_workspace())
        return sorted(
            to_tuples(sessions_df.select("session_start", "state", "exercise_name"))
        )

    with running(queries) as process_available:
        events = [
            feed_event(1, 0, payload=m.entity_state_pdu()),
            feed_event(2, 100, payload=m.entity_state_pdu(), connection=2),
        ]
        write_tables(input_dir, collector_events=events)
        process_available()
        link_requests = [catalog_request(1, 10, "link", "a", paths=[FOLDER])]
        assert ingest_and_get_states(recording_links=link_requests) == [
            (at(0), "linked", "first"),
            (at(100), "staged", None),
        ]
        # A late event shows that the first session was still open when the link was requested.
        assert ingest_and_get_states(
            collector_events=[feed_event(3, 1, delay=200)]
        ) == [(at(0), "staged", None), (at(100), "staged", None)]

        external_requests = [catalog_request(7, 150, "update", "b", name="renamed")]
        external_dir = write_tables(tmp_path / "x", catalog_requests=external_requests)
        catalog.update_exercises(spark, external_dir, out_dir)
        assert ingest_and_get_states(
            catalog_requests=[catalog_request(1, 160, "link", "b", paths=[FOLDER])]
        ) == [(at(0), "linked", "renamed"), (at(100), "linked", "renamed")]
        version = Store(spark, out_dir).latest().number
        assert (
            ingest_and_get_states(collector_events=[feed_event(4, 300, connection=3)])[
                -1
            ][1]
            == "staged"
        )
        assert Store(spark, out_dir).latest().number == version
