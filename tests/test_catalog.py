"""Tests that the catalog jobs produce the same state as applying requests sequentially."""

import json
from pathlib import Path

import pytest

from sandtable.plans import catalog, lake
from sandtable.sources.workspace import HANDLED_REQUESTS, Workspace
from tests.brute_force.catalog import Catalog, readable_metadata
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples
from tests.support.tables import (
    manifest_entry,
    lake_object,
    metadata_file,
    catalog_request,
    write_tables,
)

JOBS = {
    catalog.replay_catalog_requests: (),
    catalog.create_exercises: ("create",),
    catalog.update_exercises: ("update",),
    catalog.link_simulations: ("link",),
    catalog.delete_exercises: ("delete",),
}


def summarize_metadata(metadata):
    """Return the string fields other than `id`, plus the document and simulation paths."""
    string_fields = {
        name: value for name, value in metadata.items() if isinstance(value, str)
    }
    string_fields.pop("id", None)
    item_lists = [metadata.get(name) or [] for name in ("documents", "simulations")]
    return string_fields, [
        [(item or {}).get("path") for item in items] for items in item_lists
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_saved_catalog_matches_sequential_reference(
    spark, data_dir, tables, out_dir, job
):
    expected = Catalog(tables, *JOBS[job])

    job(spark, data_dir, out_dir)

    workspace = Workspace(spark, data_dir, out_dir)
    handled_df = workspace.store.read(HANDLED_REQUESTS).selectExpr(
        "request_id", "error IS NULL"
    )
    assert_rows_equal(handled_df, expected.applied.items())
    metadata_rows = to_dicts(workspace.metadata_files())
    assert sorted(row["exercise_id"] for row in metadata_rows) == sorted(expected.files)
    saved_metadata = readable_metadata({"exercise_metadata": metadata_rows})
    assert {
        exercise_id: summarize_metadata(metadata)
        for exercise_id, metadata in saved_metadata.items()
    } == {
        exercise_id: summarize_metadata(metadata)
        for exercise_id, metadata in expected.exercises.items()
    }
    entries = sorted(
        to_tuples(workspace.entries().select("list_name", "entry_no", "entry_id"))
    )
    assert [row[::2] for row in entries] == sorted(
        expected.entries, key=lambda row: row[0]
    )
    assert len({row[1] for row in entries}) == len(entries)
    bronze_df = (
        workspace.listing()
        .filter("bucket_name = 'bronze'")
        .select("object_key", "source_key")
    )
    assert_rows_equal(bronze_df, expected.sources.items())


def test_rerun_applies_only_new_uploads(spark, tmp_path, out_dir):
    initial_requests = [
        catalog_request(1, 0, "upload", "a", file="x.pdf"),
        catalog_request(2, 0, "upload", "b", file="y.pdf"),
    ]
    input_dir = write_tables(
        tmp_path,
        exercise_metadata=[metadata_file("a")],
        catalog_requests=initial_requests,
    )
    catalog.upload_documents(spark, input_dir, out_dir)
    new_requests = [
        catalog_request(3, 5, "upload", "a", file="z.pdf"),
        catalog_request(4, 5, "upload", "a"),
    ]
    write_tables(input_dir, catalog_requests=new_requests)

    documents_df = catalog.upload_documents(spark, input_dir, out_dir)

    assert_rows_equal(
        documents_df.select("document_no", "name", "request_id"),
        [(1, "x.pdf", None), (2, "z.pdf", 3)],
    )
    workspace = Workspace(spark, input_dir, out_dir)
    assert_rows_equal(
        workspace.store.read(HANDLED_REQUESTS).select("request_id", "error"),
        [(1, None), (2, "Exercise not found"), (3, None), (4, "No file uploaded")],
    )
    assert to_tuples(workspace.exercises().select("documents.name", "updated_at")) == [
        (["x.pdf", "z.pdf"], "2026-03-08T05:00:05.000Z")
    ]


def test_mark_processed_writes_json_manifest_and_is_idempotent(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path,
        exercise_metadata=[metadata_file("a", ["d"], ["s"])],
        manifest_entries=[manifest_entry(7, "created", "a")],
    )
    for _ in range(2):
        manifest_df = catalog.mark_exercises_processed(spark, input_dir, out_dir)
        assert to_tuples(manifest_df) == [
            ("processed", 1, "a", None, None, None, "2026-03-16T00:00:00")
        ]
    lines = {
        line
        for file in Path(out_dir).glob("manifest/*/*/*.json")
        for line in file.open()
    }
    assert [json.loads(line) for line in lines] == [
        {
            "list": "processed",
            "number": 8,
            "id": "a",
            "data": {"processedAt": "2026-03-16T00:00:00"},
        }
    ]


def test_export_applies_edits_and_preserves_unknown_and_mistyped_fields(
    spark, tmp_path, out_dir
):
    document = '{"name": "a.pdf", "size": "12", "pages": [1, {"x": null}]}'
    body = (
        f'{{"extra": 1.10e400, "name": 5, "wikiUrl": false, "documents": [{document}]}}'
    )
    edits = [
        catalog_request(1, 1, "update", "a", name="é"),
        catalog_request(2, 2, "upload", "a", file="b.pdf"),
    ]
    input_dir = write_tables(
        tmp_path,
        exercise_metadata=[
            metadata_file("a", body=body),
            metadata_file("../b", body='{"cut'),
        ],
        manifest_entries=[
            manifest_entry(1, "created", "a"),
            manifest_entry(2, "created", "a"),
            manifest_entry(3, "staging", "g"),
        ],
        lake_objects=[lake_object("staging/f/x", b"")],
        catalog_requests=[
            *edits,
            catalog_request(3, 3, "link", "a", paths=["f"]),
            catalog_request(4, 4, "create"),
        ],
    )

    report_df = catalog.export_catalog_files(spark, input_dir, out_dir)

    new_exercise_id = "undefined-undefined--2026-03-08"
    assert_rows_equal(
        report_df.select(
            "exercise_id", "change", "readable", "name", "documents", "created_entries"
        ),
        [
            ("a", "edited", True, "é", 2, 2),
            ("../b", "kept", False, None, None, 0),
            (new_exercise_id, "created", True, None, 0, 1),
        ],
    )
    bucket_dir = Path(out_dir, "catalog-1/objects/bronze")
    edited_json = (bucket_dir / "exercises/a/exercise-metadata.json").read_text()
    assert all(
        fragment in edited_json
        for fragment in ('"extra":1.10e400', '"wikiUrl":false', document)
    )
    assert (
        json.loads(edited_json)["updatedAt"]
        == json.loads(edited_json)["simulations"][0]["movedAt"]
    )
    created_metadata = json.loads(
        (bucket_dir / f"exercises/{new_exercise_id}/exercise-metadata.json").read_text()
    )
    assert created_metadata == {
        "id": new_exercise_id,
        "createdAt": "2026-03-08T05:00:04.000Z",
        "documents": [],
        "simulations": [],
    }
    assert json.loads((bucket_dir / "staging/manifest.json").read_text()) == [
        {"id": "g"}
    ]

    write_tables(input_dir, catalog_requests=[catalog_request(5, 5, "delete", "a")])
    assert catalog.export_catalog_files(spark, input_dir, out_dir).count() == 2
    assert len(list(Path(out_dir, "catalog-2").rglob("exercise-metadata.json"))) == 2
    assert catalog.current_catalog_export(spark, out_dir) == f"file:{out_dir}/catalog-2"
    unused_folders = to_tuples(lake.list_unused_folders(spark, input_dir, out_dir))
    assert (f"file:{out_dir}/catalog-1",) in unused_folders


def test_save_fails_on_concurrent_modification(spark, tmp_path, out_dir):
    edit = catalog_request(1, 1, "update", "a", name="new")
    input_dir = write_tables(
        tmp_path, exercise_metadata=[metadata_file("a")], catalog_requests=[edit]
    )
    stale_workspace = Workspace(spark, input_dir, out_dir)
    files_df = stale_workspace.metadata_files()
    catalog.update_exercises(spark, input_dir, out_dir)
    with pytest.raises(FileExistsError, match="changed by another job"):
        stale_workspace.save(files=files_df)
    assert to_tuples(stale_workspace.exercises().select("name")) == [("new",)]
