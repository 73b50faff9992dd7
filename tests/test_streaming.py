"""Tests that streaming results match batch results regardless of micro-batching, ordering and restarts."""

import hashlib
import json
from pathlib import Path
from unittest.mock import patch

import pytest
from sandtable.plans import catalog, end_to_end, lake, streams_sql
from sandtable.sources.inputs import read_table_stream
from sandtable.sources.store import Store
from sandtable.streaming import (
    access_windows,
    bursts,
    reconnects,
)
from sandtable.streaming.runner import await_all
from tests.support.compare import assert_rows_equal, run_sql, to_tuples
from tests.support.tables import (
    at,
    manifest_entry,
    feed_event,
    write_tables,
)


def test_burst_deduplication_state_keeps_only_ids_that_can_be_redelivered(
    spark, tmp_path, out_dir
):
    for hour in range(0, 8, 2):
        events = [feed_event(100 * hour + n, 3600 * hour + n) for n in range(50)]
        input_dir = write_tables(
            write_tables(tmp_path, collector_events=events), collector_events=events
        )
    store = Store(spark, out_dir)

    (query,) = bursts.start(
        read_table_stream(spark, input_dir, "collector_events", 3), store
    )
    query.awaitTermination()

    assert to_tuples(bursts.result(store).select("messages")) == [(50,)] * 4
    assert query.lastProgress.stateOperators[0].numRowsTotal == 50


def test_uploaded_files_match_segments_and_session_metadata(spark, data_dir, out_dir):
    ended_session_count = end_to_end.recording_to_files(
        spark, data_dir, out_dir, ended_before=at(100)
    ).count()

    uploaded_df = end_to_end.recording_to_files(spark, data_dir, out_dir)

    assert (
        0
        < ended_session_count
        < uploaded_df.count()
        == len(run_sql(data_dir, streams_sql.RECORDED_SESSIONS))
    )
    files = Path(out_dir, "objects").rglob("session-p*")
    expected_digests = run_sql(data_dir, streams_sql.RECORDED_SEGMENTS)[
        "sha256"
    ].to_pylist()
    assert sorted(hashlib.sha256(f.read_bytes()).hexdigest() for f in files) == sorted(
        expected_digests
    )
    audit_df = lake.audit_session_uploads(spark, out_dir).filter(
        "missing_files + unlisted_files = 0"
    )
    file_counts_df = audit_df.selectExpr("session_folder", "stored_files + 1")
    assert_rows_equal(
        file_counts_df, to_tuples(uploaded_df.select("session_folder", "files"))
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path, collector_events=[feed_event(1, 0, "close")])
    store = Store(spark, out_dir)
    (query,) = reconnects.start(
        read_table_stream(spark, input_dir, "collector_events"), store, "1 second"
    )
    try:
        query.processAllAvailable()
        assert reconnects.result(store).isEmpty()
        write_tables(
            input_dir, collector_events=[feed_event(2, 2.5, "open", connection=2)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(reconnects.result(store).select("reestablishment_seconds")) == [
        (2.5,)
    ]


def test_access_windows_drop_records_older_than_watermark(spark, tmp_path, out_dir):
    store = Store(spark, out_dir)
    for event_times in ([0, 9000], [1, 9001]):
        log_rows = [
            {
                "line_id": event_time,
                "experiment_id": "x",
                "shipped_at": at(event_time),
                "log_line": "-",
            }
            for event_time in event_times
        ]
        log_stream = read_table_stream(
            spark, write_tables(tmp_path, access_log=log_rows), "access_log"
        )
        await_all(access_windows.start(log_stream, store, lateness="1 hour"))
    counts_df = access_windows.result(store).select("window_start", "requests")
    assert_rows_equal(counts_df, [(at(0), 1), (at(8400), 2)])
