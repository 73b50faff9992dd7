"""Tests for the directory change streaming source and the plain file sink."""

import os
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext

from sandtable.plans import messages
from sandtable.sources import file_sink
from sandtable.sources.file_sink import FileWriter, write_batch
from sandtable.sources.inputs import read_table
from sandtable.sources.tree_stream import Scanner, Shard
from sandtable.sources.trees import repartition_by_size
from tests.support.compare import to_tuples
from tests.support.faults import InjectedFailure
from tests.support.tables import write_files


def scan(scanner, start_offset, end_offset):
    batches_by_shard = [
        [*scanner.read(shard)] for shard in scanner.partitions(start_offset, end_offset)
    ]
    rows = [
        row
        for batches in batches_by_shard
        for batch in batches
        for row in batch.to_pylist()
    ]
    return sorted((row["key"], row["change"]) for row in rows), sum(
        map(bool, batches_by_shard)
    )


def test_scans_are_sharded_and_replayable_and_clean_up_old_state(tmp_path):
    root = tmp_path / "a tree"
    state_dir = tmp_path / "state"
    keys = [
        "top",
        "_a/.b",
        *(f"exercises/hot/simulations/{n}/s/x.bin" for n in range(60)),
    ]
    write_files(root, dict.fromkeys([*keys, "_draft-unfinished"], b""))
    scanner = Scanner(root.as_uri(), state_dir.as_uri(), 20)
    offsets = [scanner.initialOffset(), *(scanner.latestOffset() for _ in range(3))]
    initial_changes, non_empty_shards = scan(scanner, *offsets[:2])
    assert (
        initial_changes == [(key, "added") for key in sorted(keys)]
        and non_empty_shards >= 8
    )

    write_files(root, {"top": b"longer", "moved/in": b""})
    os.utime(root / "moved/in", (0, 0))
    (root / "_a/.b").unlink()
    restarted_scanner = Scanner(root.as_uri(), state_dir.as_uri(), 3)
    assert scan(restarted_scanner, *offsets[:2])[0] == initial_changes
    expected_changes = [
        ("_a/.b", "removed"),
        ("moved/in", "added"),
        ("top", "replaced"),
    ]
    assert (
        scan(restarted_scanner, *offsets[1:3])[0] == expected_changes
        and scan(scanner, *offsets[2:])[0] == []
    )

    restarted_scanner.commit(offsets[2])
    assert len([*state_dir.iterdir()]) == 3
    scanner.commit(offsets[2])
    assert {folder.name for folder in state_dir.iterdir()} == {
        offset["scan"] for offset in offsets[2:]
    }


def parts(*rows):
    return iter(
        [pa.record_batch([*zip(*rows)], ["path", "revision", "part_no", "content"])]
    )


def read_files(folder: Path):
    files = [file for file in folder.rglob("*") if file.is_file()]
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def test_files_appear_on_commit_and_batch_replay_is_idempotent(tmp_path):
    writer = FileWriter(tmp_path.as_uri())
    rows = [
        ("s/a.gz", 3, 2, b"tail"),
        ("s/a.gz", 1, 1, b"old"),
        ("s/a.gz", 3, 1, b"head"),
    ]
    rows += [("s/b", 1, 1, b"withdrawn at once"), ("s/b", 2, 1, b"")]
    commit_message = writer.write(parts(*rows))
    assert all("_draft-" in name for name in read_files(tmp_path))
    writer.commit([commit_message], 0)
    writer.commit([writer.write(parts(*rows))], 0)
    assert read_files(tmp_path) == {"s/a.gz": b"headtail"}


def test_aborted_batch_leaves_files_unchanged(tmp_path):
    writer = FileWriter(tmp_path.as_uri())
    writer.commit([writer.write(parts(("a", 1, 1, b"first")))], 0)
    commit_message = writer.write(parts(("a", 3, 1, b"second")))
    with pytest.raises(ValueError, match="plain relative path"):
        writer.write(parts(("b", 3, 1, b"fine"), ("../c", 3, 1, b"outside")))
    writer.abort([commit_message, None], 1)
    assert read_files(tmp_path) == {"a": b"first"}


def make_parts_df(spark, num_rows):
    columns = "concat('s', id % 7, '/', id) AS path", "1L AS revision", "1 AS part_no"
    return spark.range(num_rows).selectExpr(*columns, "binary(string(id)) AS content")


def test_temp_files_are_renamed_on_executors_and_commit_is_idempotent(spark, tmp_path):
    original_commit = FileWriter.commit

    def commit_on_executor_only(writer, commit_messages):
        if TaskContext.get() is None:
            raise RuntimeError("renamed outside a task")
        original_commit(writer, commit_messages)

    with patch.object(FileWriter, "commit", commit_on_executor_only):
        write_batch(make_parts_df(spark, 100), tmp_path.as_uri())
    expected = {f"s{n % 7}/{n}": str(n).encode() for n in range(100)}
    assert read_files(tmp_path) == expected

    writer = FileWriter(tmp_path.as_uri())
    commit_message = writer.write(parts(("a", 1, 1, b"once")))
    writer.commit([commit_message])
    writer.commit([commit_message])
    assert read_files(tmp_path) == expected | {"a": b"once"}


def test_failed_job_deletes_only_its_own_temp_files(spark, tmp_path):
    existing_files = {"s0/0": b"old", "s0/_draft-of-another-job": b"theirs"}
    write_files(tmp_path, existing_files)

    def fail_after_writing_temp_files(temp_files_df):
        assert temp_files_df.count() == 20
        raise InjectedFailure

    with patch.object(
        file_sink, "materialize", fail_after_writing_temp_files
    ), pytest.raises(InjectedFailure):
        write_batch(make_parts_df(spark, 20), tmp_path.as_uri())
    assert read_files(tmp_path) == existing_files


def test_staged_session_is_listed_by_exactly_one_shard():
    shards = [Shard(shard_number, 12, "", "") for shard_number in range(12)]
    owning_shards = set()
    for client in range(100):
        path_parts = ["staging", f"10.0.0.{client}_2026-03-08", "05-00.00"]
        (shard,) = [shard for shard in shards if shard.lists(path_parts)]
        assert (
            shard.owns(path_parts)
            and shard.lists(path_parts[:1])
            and shard.lists(path_parts[:2])
        )
        owning_shards.add(shard.number)
    assert len(owning_shards) == 12


def test_partition_count_scales_with_total_bytes_not_file_count(spark):
    parallelism = spark.sparkContext.defaultParallelism

    def count_partitions(num_files, size_bytes):
        listing_df = spark.range(num_files).selectExpr(
            "id", f"{size_bytes}L AS size_bytes"
        )
        return repartition_by_size(listing_df, "id").rdd.getNumPartitions()

    assert parallelism <= count_partitions(10_000 * parallelism, 100) <= 3 * parallelism
    assert count_partitions(10 * parallelism, 128 << 20) == 10 * parallelism
