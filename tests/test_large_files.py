"""Tests that reading a large recording or manifest in parallel matches a sequential read."""

import json
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from sandtable.operators.limits import NO_LIMITS
from sandtable.operators.wire import dis, protobuf, ranges
from sandtable.plans import messages
from sandtable.sources import json_lists
from sandtable.sources.inputs import read_table
from tests.brute_force.reading import walk_dis, walk_protobuf
from tests.support import messages as m
from tests.support.compare import to_tuples
from tests.support.tables import lake_object, write_files


def generate_corrupt_state_pdus(rng, count):
    """Return valid frames mixed with corrupt data: bad lengths, bare headers, zeros and noise."""
    corrupt_chunks = [
        m.build_pdu(1, length=3000),
        m.build_pdu(200),
        m.build_pdu(9),
        bytes(2400),
        rng.randbytes(36),
    ]
    state_pdus = [
        m.entity_state_pdu(n % 3, location=(3.4e6 + n, -4.5e6, -3e6), clock=n)
        for n in range(40)
    ]
    return b"".join(
        rng.choices([*state_pdus, m.fire_pdu(1, 2), *corrupt_chunks], k=count)
    )


def generate_update_messages(rng, count):
    return b"".join(
        m.frame_message(m.update(n) * rng.choice([0, 1, 2, 200])) for n in range(count)
    )


@pytest.mark.parametrize("size", [1, 12, 157, 4000])
def test_range_transitions_match_sequential_scan_from_every_offset(size):
    rng = random.Random(size)
    formats = [
        (dis.FRAMING, generate_corrupt_state_pdus(rng, 30) + m.build_pdu(9), walk_dis),
        (
            protobuf.build_framing(10**6),
            generate_update_messages(rng, 12) + bytes(9),
            walk_protobuf,
        ),
    ]
    for framing, data, scan_frames in formats:
        transitions = ranges.compute_range_transitions(
            framing, data[: size + ranges.LOOKAHEAD_BYTES], size, len(data)
        )
        expected = []
        for start_offset in range(min(size, len(data))):
            offset, frame_count = start_offset, 0
            for record in scan_frames(data[start_offset:]):
                if offset >= size or getattr(record, "status", "ok") not in (
                    "ok",
                    "invalid_body",
                ):
                    break
                offset += len(record.raw) if framing.skip else 4 + record.length
                frame_count += getattr(record, "reason", None) in (None, "short_body")
            expected += [[start_offset, offset, frame_count]] * (offset >= size)
        assert transitions.T.tolist() == expected


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    files = {
        f"session-pdus_{n}.bin": generate_corrupt_state_pdus(rng, 300) + bytes(n)
        for n in (0, 7, 12)
    }
    files |= {
        "session-pdus_20.bin": b"x" + generate_corrupt_state_pdus(rng, 90),
        "small.bin": m.entity_state_pdu(),
    }
    files |= {
        "session-proto_1.pb": generate_update_messages(rng, 90)
        + bytes(4)
        + b"lost" * 900
    }
    files |= {
        "session-proto_2.pb": generate_update_messages(rng, 60)[:-3],
        "zeros.pb": bytes(3000),
    }
    session_prefix = "exercises/e/simulations/a_2026-03-08/05-00.00"
    return {
        "lake_objects": [
            lake_object(f"{session_prefix}/{name}", files[name]) for name in files
        ]
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    files = {
        f"objects/bronze/{obj['object_key']}": obj["content"]
        for obj in tables["lake_objects"]
    }
    return write_files(tmp_path_factory.mktemp("tree"), files)


def test_corrupt_300_mb_file_is_decoded_by_multiple_tasks(spark, tmp_path):
    rng = random.Random(2)
    corrupt_chunks = [
        generate_corrupt_state_pdus(rng, 50) + rng.randbytes(n % 2) for n in range(9)
    ]
    padded_pdus = [
        m.build_pdu(1, m.entity_state_pdu(n)[12:] + bytes(12 * n))
        for n in range(4000, 4060)
    ]
    data = b"".join(rng.choices(corrupt_chunks + padded_pdus, k=7000))
    input_dir = write_files(tmp_path, {"objects/bronze/large.bin": data})

    headers_df = messages.dis_frame_headers(spark, input_dir, limits=NO_LIMITS)

    rows = sorted(
        to_tuples(headers_df.select("frame_no", "byte_offset", F.spark_partition_id()))
    )
    known_types = set(dis.layouts.KNOWN_TYPES)
    expected = []
    offset = 0
    while len(data) - offset > 12:
        length = data[offset + 2] in known_types and int.from_bytes(
            data[offset + 8 : offset + 10]
        )
        if 12 <= length <= len(data) - offset:
            expected.append((len(expected) + 1, offset))
            offset += length - 12
        offset += 12
    assert len(data) > 300e6 and [row[:2] for row in rows] == expected
    assert len({row[2] for row in rows}) > 1


def read_manifest_entries(spark, input_dir):
    entries_df = read_table(spark, input_dir, "manifest_entries").orderBy(
        "list_name", "entry_no"
    )
    return to_tuples(entries_df.select("list_name", "entry_id", "entry_data.path"))


@pytest.mark.parametrize("block_bytes", [1, 7, 5000])
def test_manifest_parsing_handles_arbitrary_block_boundaries(
    spark, tmp_path, block_bytes
):
    names = ['"}]', "\\", '\\\\"created": [{', "é{", "long" * 1100 * (block_bytes > 1)]
    entries = [
        {"id": name, "data": {"path": name[::-1], "more": [{"id": "in"}]}}
        for name in names
    ]
    manifest = {"other": entries, "processed": [None, 3, [{"id": "x"}], *entries]}
    manifest |= {"created": entries[:2]}
    manifest |= {"nested": {"created": entries, "x": {"id": "y"}}}
    files = {
        "exercises/manifest.json": json.dumps(
            manifest, indent=1, ensure_ascii=False
        ).encode()
    }
    files["staging/manifest.json"] = json.dumps(entries).encode()[:-1]
    write_files(tmp_path / "objects/bronze", files)
    with patch.object(json_lists, "BLOCK_BYTES", block_bytes):
        assert read_manifest_entries(spark, str(tmp_path)) == [
            (list_name, name, name[::-1])
            for list_name, expected_names in (
                ("created", names[:2]),
                ("processed", names),
            )
            for name in expected_names
        ]


def test_large_manifest_is_read_in_parallel_and_preserves_order(spark, tmp_path):
    entries_json = ",".join(
        f'{{"id":"{n}","data":{{"path":"p"}}}}' for n in range(10**6)
    )
    input_dir = write_files(
        tmp_path, {"objects/bronze/staging/manifest.json": f"[{entries_json}]".encode()}
    )
    entries_df = read_table(spark, input_dir, "manifest_entries")
    ids = (
        entries_df.selectExpr("entry_no", "int(entry_id) AS id")
        .toArrow()
        .sort_by("entry_no")["id"]
    )
    assert len(entries_df.inputFiles()) > 1 and ids.to_pylist() == list(range(10**6))
