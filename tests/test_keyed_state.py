"""Tests for session and reconnect state: session closing, late events and per-batch cost."""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader
from sandtable.session import overriding
from sandtable.sources.inputs import read_table_stream
from sandtable.sources.store import Store
from sandtable.streaming import reconnects, recorder
from sandtable.streaming.timeline import ENTRIES_PER_PAGE, Timeline
from tests.support import messages as m
from tests.support.compare import to_tuples
from tests.support.running import running
from tests.support.tables import at, feed_event, write_tables


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 300), min_size=1, max_size=40), max_size=8))
def test_timeline_stays_sorted_and_reads_only_affected_pages(batches):
    handle = Mock()
    values = [None]
    pages = {}
    page_reads = []
    handle.getValueState.return_value = Mock(
        get=lambda: values[-1], update=values.append
    )
    handle.getMapState.return_value = Mock(
        getValue=lambda key: page_reads.append(key) or pages[key],
        updateValue=pages.__setitem__,
    )
    timeline, seen = Timeline(handle, "times", lambda time: (time,)), []
    for batch in batches:
        page_reads.clear()
        existing_entries = timeline.take(lambda entry: entry[0] < min(batch))
        timeline.put(sorted(existing_entries + [(time,) for time in batch]))
        assert len(page_reads) <= -(
            -sum(time >= min(batch) for time in seen) // ENTRIES_PER_PAGE
        )
        seen += batch
    assert timeline.take(lambda entry: False) == [(time,) for time in sorted(seen)]


def test_session_closes_after_grace_period_and_is_updated_by_late_events(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, collector_events=[])
    store = Store(spark, f"{tmp_path}/out")
    other_collector = {"collector_id": 2}
    events_df = read_table_stream(spark, input_dir, "collector_events")

    with running(
        recorder.start(events_df, store, "100 milliseconds")
    ) as process_available:

        def ingest_and_get_closed(*events):
            write_tables(input_dir, collector_events=events)
            process_available()
            closed_df = recorder.read_closed_sessions(store).filter("collector_id = 1")
            return to_tuples(
                closed_df.select("session_start", "session_end", "messages")
            )

        assert (
            ingest_and_get_closed(
                feed_event(1, 0), feed_event(2, 5), feed_event(3, 15, **other_collector)
            )
            == []
        )
        assert ingest_and_get_closed(feed_event(4, 15.002, **other_collector)) == [
            (at(0), at(5), 2)
        ]
        assert (
            ingest_and_get_closed(
                feed_event(5, 12, delay=4), feed_event(6, -3, connection=2, delay=19)
            )
            == []
        )
        assert ingest_and_get_closed(feed_event(7, 30, **other_collector)) == [
            (at(-3), at(12), 4)
        ]


def test_per_batch_io_does_not_grow_with_history(spark, tmp_path):
    input_dir = write_tables(tmp_path, collector_events=[])
    output_dir = tmp_path / "out"
    events_df = read_table_stream(spark, input_dir, "collector_events")
    store = Store(spark, str(output_dir))
    files_read = []
    output_sizes = [0]
    original_load = DataFrameReader.load

    def load_spy(reader, *args, **kwargs):
        df = original_load(reader, *args, **kwargs)
        files_read[-1].update(df.inputFiles())
        return df

    with overriding(spark, "spark.sql.shuffle.partitions", "1"):
        queries = recorder.start(events_df, store, "0.1 second")
        queries += reconnects.start(events_df, store, "0.1 second")
    with running(queries) as process_available, patch.object(
        DataFrameReader, "load", load_spy
    ):
        for batch in range(6):
            events = [
                feed_event(
                    10**6 + 3 * n + step,
                    20 * n + step,
                    event_type,
                    m.entity_state_pdu(),
                    connection=10**6 + n,
                )
                for n in range(320 * batch, 320 * (batch + 1))
                for step, event_type in enumerate(["open", "message", "close"])
            ]
            files_read.append(set())
            write_tables(input_dir, collector_events=events)
            process_available()
            files = [
                file
                for file in output_dir.rglob("*")
                if file.suffix not in (".zip", ".sst", ".crc")
            ]
            output_sizes.append(
                sum(file.stat().st_size for file in files if file.is_file())
            )

    # Allow 5% tolerance: equal amounts of data compress to slightly different sizes.
    assert output_sizes[6] - output_sizes[5] < 1.05 * (
        output_sizes[2] - output_sizes[1]
    )
    assert 0 < len(files_read[5]) <= len(files_read[2])
    assert (
        recorder.result(store).count()
        == reconnects.result(store).count() + 1
        == 6 * 320
    )


def test_on_time_batch_updates_state_only_for_its_clients(spark, tmp_path, out_dir):
    events = [
        feed_event(n, n, "close", client_ip=f"10.0.0.{n % 50}") for n in range(2000)
    ]
    input_dir = write_tables(tmp_path, collector_events=events)
    write_tables(
        input_dir,
        collector_events=[feed_event(9000, 2007, "open", client_ip="10.0.0.7")],
    )
    write_tables(
        input_dir,
        collector_events=[feed_event(9001, 2003, "open", client_ip="10.0.0.7")],
    )
    store = Store(spark, out_dir)

    (query,) = reconnects.start(
        read_table_stream(spark, input_dir, "collector_events", 1), store
    )
    query.awaitTermination()

    first_metrics, *later_metrics = (
        progress.stateOperators[0] for progress in query.recentProgress
    )
    assert first_metrics.numRowsUpdated > 100 and [
        metrics.numRowsUpdated for metrics in later_metrics
    ] == [1, 1]
    assert "RocksDB" in Path(out_dir, "_checkpoints/reconnects/offsets/0").read_text()
    assert not json.loads(max(Path(out_dir).glob("*/_versions/*.json")).read_text())[
        "tables"
    ]
    csv_rows = [
        line.split(",") for file in Path(out_dir).rglob("*.csv") for line in file.open()
    ]
    appended = Counter((row[0], row[5]) for row in csv_rows if row[0] != "event_id")
    assert appended == Counter([("9000", "false"), ("9000", "true"), ("9001", "false")])
    assert to_tuples(
        reconnects.result(store)["event_id", "reestablishment_seconds"]
    ) == [(9001, 46)]
