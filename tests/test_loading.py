"""Tests for exercise loading: restarts, the single-exercise entry point and end-to-end runs."""

import json
import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from sandtable import cli
from sandtable.operators.limits import NO_LIMITS
from sandtable.plans import analysis, catalog, end_to_end, lake, loading, messages
from sandtable.sources import loader
from sandtable.sources.warehouse import (
    DIS_MESSAGES_TABLE,
    DOCUMENTS_TABLE,
    PROTOBUF_MESSAGES_TABLE,
)
from sandtable.sources.workspace import Workspace
from tests.brute_force import loading as slow_loading
from tests.support import messages as m
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples
from tests.support.faults import InjectedFailure, fail_before_publish
from tests.support.tables import (
    at,
    manifest_entry,
    feed_event,
    lake_object,
    write_files,
    metadata_file,
    catalog_request,
    write_tables,
)

FILES = {
    "exercises/a/documents/plan [1].pdf": m.build_pdf(m.build_pdf_page(b"the plan")),
    "exercises/a/simulations/one/s/session-pdus_1.bin": m.entity_state_pdu(1)
    + m.fire_pdu(1, 2)
    + m.entity_state_pdu(2),
    "exercises/a/simulations/two/s/session-pdus_1.bin": m.entity_state_pdu(3),
    "exercises/b/documents/notes.pdf": m.build_pdf(m.build_pdf_page(b"notes")),
}
METADATA = [
    metadata_file(
        "a",
        ["exercises/a/documents/plan [1].pdf"],
        ["exercises/a/simulations/one/", "exercises/a/simulations/two"],
    ),
    metadata_file(
        "b", ["exercises/b/documents/notes.pdf"], ["exercises/b/simulations/none"]
    ),
]


@pytest.fixture
def small_lake(tmp_path):
    return write_tables(
        tmp_path / "data",
        lake_objects=[lake_object(key, content) for key, content in FILES.items()],
        exercise_metadata=METADATA,
        manifest_entries=[
            manifest_entry(1, "created", "b"),
            manifest_entry(2, "created", "a", origin="CA-SUL"),
        ],
    )


def test_documents_match_brute_force(spark, data_dir, tables):
    documents_df = loading.ingest_pdf_documents(spark, data_dir)
    assert_rows_equal(documents_df.drop("error_detail"), slow_loading.documents(tables))
    for row in to_dicts(documents_df):
        assert (row["error_detail"] is not None) == (row["extracted_text"] == "[ERRO]")
        assert len(row["error_detail"] or "") <= 100


def test_interrupted_load_resumes_without_missing_or_duplicate_rows(
    spark, small_lake, out_dir
):
    workspace = Workspace(spark, small_lake, out_dir)
    with fail_before_publish(), pytest.raises(InjectedFailure):
        loading.process_selected_exercise(spark, small_lake, out_dir)
    assert workspace.warehouse.read(DIS_MESSAGES_TABLE).isEmpty()
    with patch.object(Workspace, "save", side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        loading.process_selected_exercise(spark, small_lake, out_dir)
    assert workspace.entries().filter("list_name = 'processed'").isEmpty()
    assert workspace.warehouse.read(DIS_MESSAGES_TABLE).count() == 2

    # Use a different namespace to simulate a new session with no tables in its catalog.
    report_df = loading.process_ready_exercises(
        spark, small_lake, out_dir, "restarted", at(0)
    )

    assert_rows_equal(
        report_df, [("a", "processed", 1, 3, 0, 0, 1), ("b", "failed", 1, 0, 0, 1, 0)]
    )
    processed_at = dict(
        to_tuples(
            spark.sql("SELECT entity_id, processed_at FROM restarted.dis_messages")
        )
    )
    assert processed_at[3] == at(0) != processed_at[1]
    assert not spark.catalog.tableExists("restarted.protobuf_messages")
    processed_df = (
        workspace.entries().filter("list_name = 'processed'").select("entry_data.*")
    )
    assert to_tuples(processed_df) == [("CA-SUL", None, None, "2026-03-08T05:00:00")]

    with pytest.raises(PermissionError):
        lake.reset_lake_layers(spark, small_lake, out_dir, "restarted")
    assert spark.table("restarted.dis_messages").count() == 3
    lake.reset_lake_layers(spark, small_lake, out_dir, "restarted", confirm=True)
    assert spark.catalog.listTables("restarted") == []
    assert loading.query_tables(
        spark, "SELECT * FROM dis_messages", out_dir, "restarted"
    ).isEmpty()
    orphaned_dirs = {
        (f"file:{file.parent}",)
        for file in Path(out_dir, "warehouse").rglob("*.parquet")
    }
    assert orphaned_dirs and orphaned_dirs <= set(
        to_tuples(lake.list_unused_folders(spark, small_lake, out_dir))
    )


def test_replacing_a_file_rewrites_only_its_partition(spark, tmp_path, out_dir):
    files = {f"s/{number}.bin": m.entity_state_pdu(number) for number in range(40)}
    files["exercises/e/exercise-metadata.json"] = metadata_file("e", [], "s")[
        "body"
    ].encode()
    bucket_dir = tmp_path / "objects/bronze"
    versions = []
    for new_files in (
        files,
        {"s/7.bin": m.entity_state_pdu(70) + m.entity_state_pdu(71)},
    ):
        write_files(bucket_dir, new_files)
        with patch.object(loader, "SLICE_BYTES", 5 * 144):
            states_df = loading.ingest_dis_messages(spark, str(tmp_path), out_dir)
        versions.append(
            Workspace(spark, str(tmp_path), out_dir).warehouse.store.latest()
        )

    assert_rows_equal(
        states_df.select("entity_id"), [(n,) for n in {*range(40), 70, 71} - {7}]
    )
    for table in (DIS_MESSAGES_TABLE, loader.LEDGER_TABLE):
        before, after = ({*version.partitions(table).values()} for version in versions)
        assert len(before) > 5 and len(before - after) == 1


def test_incremental_runs_load_new_data_and_remove_deleted_exercises(
    spark, small_lake, out_dir
):
    loading.process_ready_exercises(spark, small_lake, out_dir)
    write_tables(
        small_lake,
        lake_objects=[
            lake_object("exercises/b/simulations/none/s/x_1.bin", m.entity_state_pdu(9))
        ],
        exercise_metadata=[
            metadata_file("c", ["none.pdf"], ["exercises/a/simulations/two"])
        ],
        manifest_entries=[
            manifest_entry(3, "created", "c"),
            manifest_entry(4, "created", "a", origin="CA-SUL"),
        ],
    )

    report_df = loading.process_ready_exercises(spark, small_lake, out_dir)

    expected = [("a", 1, 3, 0, 0, 2), ("b", 1, 1, 0, 0, 1), ("c", 0, 1, 0, 0, 1)]
    assert_rows_equal(
        report_df.filter("outcome = 'processed'").drop("outcome"), expected
    )
    write_tables(small_lake, catalog_requests=[catalog_request(1, 0, "delete", "b")])
    catalog.delete_exercises(spark, small_lake, out_dir)
    overview_df = loading.sql_exercise_overview(spark, small_lake, out_dir)
    assert_rows_equal(
        overview_df.select("exercise_id", "dis_messages"), [("a", 3), ("c", 1)]
    )


def test_disabling_limits_loads_previously_skipped_data(spark, tmp_path, out_dir):
    padded_pdus = [
        m.build_pdu(1, m.entity_state_pdu(number)[12:] + bytes(65_000))
        for number in range(1700)
    ]
    long_messages = m.frame_message(
        m.update(1) + m.field(99, bytes(1_000_000))
    ) + m.frame_message(m.update(2))
    files = {
        "s/large.bin": b"".join(padded_pdus),
        "t/long.pb": long_messages,
        "book.pdf": m.build_pdf(
            *[m.build_pdf_page(b"filler")] * 50, m.build_pdf_page(b"ponte")
        ),
        "exercises/e/exercise-metadata.json": metadata_file("e", ["book.pdf"], "st")[
            "body"
        ].encode(),
    }
    input_dir = write_files(
        tmp_path / "tree",
        {f"objects/bronze/{key}": data for key, data in files.items()},
    )
    assert_rows_equal(
        loading.audit_load_losses(spark, input_dir, out_dir).select("reason", "amount"),
        [
            ("oversized", 1700 * 65_144),
            ("damaged", len(long_messages)),
            ("page_limit", 1),
        ],
    )

    assert loading.audit_load_losses(
        spark, input_dir, out_dir, limits=NO_LIMITS
    ).isEmpty()

    states_df = loading.query_tables(
        spark, "SELECT entity_id, byte_offset FROM dis_messages", out_dir
    )
    assert_rows_equal(states_df, [(number, number * 65_144) for number in range(1700)])
    assert loading.query_tables(spark, "TABLE protobuf_messages", out_dir).count() == 2
    assert messages.dis_entity_states(spark, input_dir, out_dir).isEmpty()
    assert loading.search_documents(spark, input_dir, out_dir).isEmpty()
    assert_rows_equal(
        lake.list_skipped_inputs(spark, out_dir),
        [
            ("s/large.bin", "oversized", 1700 * 65_144, "bytes"),
            ("book.pdf", "page_limit", 1, "pages"),
        ],
    )
    assert (
        messages.dis_entity_states(spark, input_dir, limits=NO_LIMITS).count() == 1700
    )
    assert analysis.knowledge_picture(spark, input_dir, limits=NO_LIMITS).count() == 2
    hits_df = loading.search_documents(spark, input_dir, limits=NO_LIMITS)
    assert to_tuples(hits_df.select("term", "occurrences")) == [("ponte", 1)]


def test_selected_exercise_loads_only_first_simulation(spark, small_lake):
    assert_rows_equal(
        loading.process_selected_exercise(spark, small_lake),
        [
            (DOCUMENTS_TABLE, "a", True, 1, "success"),
            (DIS_MESSAGES_TABLE, "a", True, 2, "success"),
            (PROTOBUF_MESSAGES_TABLE, "a", False, 0, "success"),
        ],
    )


def test_cli_processes_exercise_from_directory_tree(spark, tmp_path, out_dir, capsys):
    files = FILES | {
        f"exercises/{row['exercise_id']}/exercise-metadata.json": row["body"].encode()
        for row in METADATA
    }
    files["exercises/manifest.json"] = json.dumps(
        {"created": [{"id": "b"}, {"id": "a"}]}
    ).encode()
    for key, content in files.items():
        path = tmp_path / "landed/objects/bronze" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    dir_args = ["--data-dir", str(tmp_path / "landed"), "--out-dir", out_dir]

    for exercise_id, exit_code in [("a", 0), ("b", 1)]:
        assert cli.main(["select-exercise", *dir_args]) == 0
        selection = capsys.readouterr().out.splitlines()[-1]
        assert json.loads(selection)["manifest_entry"] == {"id": exercise_id}
        assert cli.main(["process-exercise", selection, *dir_args]) == exit_code

    texts_df = loading.query_tables(
        spark, "SELECT extracted_text FROM pdf_documents", out_dir
    )
    assert_rows_equal(texts_df, [("the plan",), ("notes",)])


def test_cli_fails_when_there_is_no_exercise_to_process(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, lake_objects=[], exercise_metadata=METADATA, manifest_entries=[]
    )
    assert cli.main(["process-ready-exercises", "--data-dir", input_dir]) == 1
    assert cli.main(["process-selected-exercise", "--data-dir", input_dir]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(["process-exercise", "--data-dir", input_dir])


def test_live_messages_are_loaded_into_exercise_tables_after_restart(
    spark, small_lake, out_dir
):
    protobuf_source = {"port": 3002, "client_ip": "2001:db8::1", "collector_id": 3}
    events = [
        feed_event(number, 20 * number, payload=m.entity_state_pdu(10 + number))
        for number in range(4)
    ]
    events += [
        events[0],
        feed_event(7, 0, payload=m.entity_state_pdu(20), collector_id=2),
    ]
    events += [
        feed_event(8, 0, payload=m.frame_message(m.update(42)), **protobuf_source)
    ]
    link_request = catalog_request(1, 9000, "link", "b", paths=["192.0.2.1_2026-03-08"])
    write_tables(small_lake, collector_events=events, catalog_requests=[link_request])
    with patch.object(loader, "load", side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        end_to_end.recording_to_tables(spark, small_lake, out_dir)

    lineage_df = end_to_end.recording_to_tables(spark, small_lake, out_dir)

    linked_folder = "exercises/b/simulations/192.0.2.1_2026-03-08/05-00.00"
    unassigned_folder = "exercises/unassigned-{0}/simulations/{0}/05-00.00".format(
        "2001_db8__1_2026-03-08"
    )
    assert_rows_equal(
        lineage_df.select(
            "session_folder", "from_live_feed", "segments", "dis_rows", "protobuf_rows"
        ),
        [
            ("exercises/a/simulations/one/s", False, 1, 2, 0),
            ("exercises/a/simulations/two/s", False, 1, 1, 0),
            (linked_folder, True, 3, 4, 0),
            (f"{linked_folder}/collector-2", True, 1, 1, 0),
            (unassigned_folder, True, 1, 0, 1),
        ],
    )

    loaded_df = loading.query_tables(
        spark, "SELECT entity_id, exercise_id FROM dis_messages", out_dir
    )
    expected = [(n, "a") for n in (1, 2, 3)] + [(n, "b") for n in (10, 11, 12, 13, 20)]
    assert Counter(to_tuples(loaded_df)) == Counter(expected)

    new_collector_event = feed_event(
        20, 86_400, payload=m.entity_state_pdu(30), collector_id=4
    )
    same_folder_event = feed_event(
        21, 5000, payload=m.frame_message(m.update(43)), connection=2, **protobuf_source
    )
    write_tables(
        small_lake,
        collector_events=[
            new_collector_event,
            same_folder_event,
            feed_event(22, 1, payload=m.entity_state_pdu(14)),
        ],
    )
    end_to_end.recording_to_tables(spark, small_lake, out_dir)
    loaded_df = loading.query_tables(
        spark, "SELECT entity_id, exercise_id FROM dis_messages", out_dir
    )
    assert_rows_equal(
        loaded_df, [*expected, (14, "b"), (30, "unassigned-192.0.2.1_2026-03-09")]
    )
    units_df = loading.query_tables(
        spark, "SELECT knowledge_id FROM protobuf_messages", out_dir
    )
    assert_rows_equal(units_df, [(42,), (43,)])


def test_live_recordings_are_linked_on_request(spark, small_lake, out_dir):
    link_requests = [
        catalog_request(n, n, "link", exercise_id, paths=["192.0.2.1_2026-03-08"])
        for n, exercise_id in enumerate("xba")
    ]
    write_tables(
        small_lake,
        collector_events=[feed_event(1, 0, payload=m.entity_state_pdu())],
        recording_links=link_requests * 2,
    )
    outcomes_df = end_to_end.link_live_recordings(spark, small_lake, out_dir).select(
        "subject", "error"
    )
    assert_rows_equal(
        outcomes_df,
        [("x", "Exercise not found"), ("b", None), ("a", "No folders were moved")],
    )
    assert (
        lake.file_inventory(spark, small_lake, out_dir).filter("owner = 'b'").count()
        == 3
    )
