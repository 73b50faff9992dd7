"""Helpers for building input rows and for reading and writing Parquet test tables."""

import json
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sandtable.sources.schemas import SCHEMAS

START_TIME = datetime(2026, 3, 8, 5, 0, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START_TIME, which falls on an hour boundary."""
    return START_TIME + timedelta(seconds=seconds)


def _schema(table_name: str) -> pa.Schema:
    return pq.read_schema(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{table_name}.parquet"
    )


def load_tables(folder: Path) -> dict[str, list[dict]]:
    """Load the rows of every input table in a directory, keyed by table name."""
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each table, with a later modification time than existing files."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        temp_file = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(rows, _schema(name)), temp_file)
        os.utime(temp_file, (time.time() + part_number,) * 2)
        temp_file.rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write each file at its relative path under `folder`."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
    return str(folder)


def lake_object(key, content, bucket="bronze", size=None, modified=0):
    """Build a row representing an object in the object store."""
    return {
        "object_key": key,
        "bucket_name": bucket,
        "size_bytes": len(content or b"") if size is None else size,
        "modified_at": at(modified),
        "content": content,
    }


def metadata_file(exercise_id, documents=(), simulations=(), body=None, **fields):
    """Build an exercise metadata row. Documents and simulations may be dicts or path strings."""
    documents = [
        (
            {"name": item.rsplit("/", 1)[-1], "path": item}
            if isinstance(item, str)
            else item
        )
        for item in documents
    ]
    simulations = [
        {"path": item} if isinstance(item, str) else item for item in simulations
    ]
    fields |= {"documents": documents, "simulations": simulations}
    json_text = json.dumps(fields, indent=2) if body is None else body
    return {"exercise_id": exercise_id, "body": json_text, "modified_at": at(0)}


def manifest_entry(entry_no, list_name, entry_id, **entry_data):
    """Build a manifest entry row. `entry_data` is null if no fields are given."""
    null_fields = dict.fromkeys(["origin", "path", "created_at", "processed_at"])
    return {
        "entry_no": entry_no,
        "list_name": list_name,
        "entry_id": entry_id,
        "entry_data": null_fields | entry_data if entry_data else None,
    }


def catalog_request(
    request_id, seconds, kind, target_id=None, file=None, paths=None, **form_values
):
    """Build a catalog request row."""
    form_fields = "name description simulation_type origin start_date end_date trained_force wiki_url"
    return {
        "request_id": request_id,
        "requested_at": at(seconds),
        "request_kind": kind,
        "target_id": target_id,
        "upload": (
            None
            if file is None
            else {"file_name": file, "size_bytes": 7, "mimetype": None}
        ),
        "input_paths": paths,
        **dict.fromkeys(form_fields.split()),
        **form_values,
    }


def feed_event(
    event_id, seconds, kind="message", payload=None, connection=1, delay=0, **columns
):
    """Build a live feed event row."""
    return {
        "event_id": event_id,
        "collector_id": 1,
        "port": 3001,
        "connection_id": connection,
        "client_ip": "::ffff:192.0.2.1",
        "event_kind": kind,
        "received_at": at(seconds),
        "landed_at": at(seconds + delay),
        "payload": payload,
        "close_code": None,
        **columns,
    }
