"""Tests for how the recorder shuffles and partitions event payloads."""

from pyspark.sql import functions as F

from sandtable.operators.collectors import segments, sessions
from sandtable.session import create_literal_df
from sandtable.sources.inputs import read_table
from sandtable.sources.store import Store
from sandtable.streaming.journal import EventJournal
from tests.support.compare import assert_rows_equal
from tests.support.tables import at, feed_event, write_tables


def load_feed_with_sizes(spark, input_dir, events):
    events_df = read_table(
        spark, write_tables(input_dir, collector_events=events), "collector_events"
    )
    return sessions.sized(events_df, "payload")


def test_segment_assembly_shuffles_payloads_once(spark, tmp_path):
    events = [feed_event(n, n, payload=bytes([n])) for n in reversed(range(90))]
    events_df = load_feed_with_sizes(spark, tmp_path, events).withColumn(
        "batch", F.lit(0)
    )
    index_df = create_literal_df(
        spark,
        [(f"s{n}", f"o{n}", 30, 1, at(n), at(n), at(89), 0) for n in (0, 30, 60)],
        """source_key string, object_key string, size_bytes bigint, collector_id bigint,
        window_start timestamp, first_at timestamp, session_end timestamp, intake bigint""",
    )

    segments_df = segments.assemble_segments(index_df, events_df)

    plan = segments_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Join")] and plan.count("Exchange") == 2
    expected = [(f"o{n}", bytes(range(n, n + 30))) for n in (0, 30, 60)]
    assert_rows_equal(segments_df.select("object_key", "content"), expected)


def test_journal_colocates_adjacent_events_and_splits_hot_collector_across_files(
    spark, tmp_path
):
    events_df = load_feed_with_sizes(
        spark, tmp_path, [feed_event(n, n, payload=b"x") for n in range(300)] * 2
    )
    journal = EventJournal(Store(spark, f"{tmp_path}/out"), "journal", events_df.schema)

    recorded_df, _ = journal.record(events_df, 0)

    rows = recorded_df.select(F.expr("event_id div 10"), F.input_file_name()).collect()
    assert (
        len(rows) == 300
        and len(set(rows)) == 30
        and len({file for _, file in rows}) > 1
    )
