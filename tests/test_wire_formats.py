"""Tests for the binary formats: known messages, round trips and size limits."""

import hashlib
import struct
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from sandtable.operators.wire import dis, pdf, protobuf
from sandtable.plans import loading, messages
from sandtable.session import create_literal_df
from tests.support import messages as m
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples
from tests.support.tables import lake_object, metadata_file, write_tables

RADIO_ENTITY_ID = (1677, 1678, 169)
TANK_LOCATION_ECEF = (4374082.80485589, 1667679.95730107, 4318284.36890269)
TANK_STATE_PDU = m.entity_state_pdu(
    (42, 4, 26),
    location=TANK_LOCATION_ECEF,
    angles=(1.93505, 0, -2.31924),
    entity_type=(1, 1, 39, 7, 2, 1, 0),
    marking=b"26",
)

# Maps each job to (frame, size in bytes, expected decoded values).
KNOWN_FRAMES = {
    messages.dis_frame_headers: (
        struct.pack(">BBBBIHBB", 6, 7, 1, 1, 0, 144, 0, 0) + TANK_STATE_PDU[12:],
        144,
        {
            "version": 6,
            "exercise_number": 7,
            "pdu_type": 1,
            "family": 1,
            "frame_length": 144,
            "is_whole": True,
        },
    ),
    messages.dis_entity_states: (
        TANK_STATE_PDU,
        144,
        {"entity": "42:4:26", "force_id": 1, "parameter_count": 0, "marking": "26"}
        | dict.fromkeys(["entity_type", "alternative_type"], "1:1:39:7:2:1:0")
        | dict.fromkeys(["vx", "vy", "vz", "theta"], 0)
        | dict(zip("xyz", TANK_LOCATION_ECEF))
        | {
            "psi": pytest.approx(1.93505, abs=1e-6),
            "phi": pytest.approx(-2.31924, abs=1e-6),
        },
    ),
    messages.dis_emission_beams: (
        m.emission_pdu(
            [[(23, 1, 1)]], emitter=(23, 1, 2), event=(23, 1, 8), power=70_000
        ),
        108,
        {
            "emitting_entity": "23:1:2",
            "event": "23:1:8",
            "power": 70_000,
            "targets": ["23:1:1"],
        }
        | {"system_no": 1, "beam_no": 1, "beam_number": 1, "beam_function": 4}
        | {"frequency": pytest.approx(9e9), "pulse_rate": 0, "pulse_width": 0},
    ),
    messages.dis_transmitters: (
        m.transmitter_pdu(10_000_000_000, RADIO_ENTITY_ID, bandwidth=20_000, power=35),
        104,
        {
            "entity": "1677:1678:169",
            "frequency": 10**10,
            "bandwidth": 20_000,
            "power": 35,
        },
    ),
    messages.dis_set_data: (
        m.set_data_pdu(variable=[(1, 64, b"allunits")]),
        56,
        {
            "datum_kind": "variable",
            "datum_id": 1,
            "bit_length": 64,
            "data_hex": b"allunits".hex(),
        },
    ),
    messages.dis_signals: (
        m.signal_pdu(bytes(range(256)) * 4, RADIO_ENTITY_ID, rate=22_050, samples=512),
        1056,
        {
            "sample_rate": 22_050,
            "bit_length": 8192,
            "data_hex": bytes(range(256)).hex() * 4,
        },
    ),
}


@pytest.mark.parametrize("job", KNOWN_FRAMES, ids=lambda job: job.__name__)
def test_known_frames_decode_to_expected_values(spark, tmp_path, job):
    frame, size, expected = KNOWN_FRAMES[job]
    (row,) = to_dicts(
        job(spark, write_tables(tmp_path, lake_objects=[lake_object("a.bin", frame)]))
    )
    assert len(frame) == size and {name: row[name] for name in expected} == expected


def test_variable_datums_are_padded_to_word_boundaries(spark, tmp_path):
    datums = [
        (1, 72, b"nine byte".ljust(16)),
        (2, 128, b"sixteen bytes..."),
        (3, 80, b"ten bytes.".ljust(16)),
    ]
    frame = m.set_data_pdu(variable=datums)
    decoded_df = messages.dis_set_data(
        spark, write_tables(tmp_path, lake_objects=[lake_object("a.bin", frame)])
    )
    assert len(frame) == 112
    assert_rows_equal(
        decoded_df.select("datum_id", "data_hex"),
        [(datum_id, raw.rstrip().hex()) for datum_id, _, raw in datums],
    )


def test_long_recordings_are_fully_parsed(spark):
    frame_count = 70_000
    files = [
        ("dis", m.entity_state_pdu() * frame_count),
        ("protobuf", m.frame_message(m.update()) * frame_count),
    ]
    files = create_literal_df(spark, files, "kind string, content binary")
    agg_exprs = [F.count("*"), F.max("frame_no")]
    assert to_tuples(dis.headers(files.filter("kind = 'dis'")).agg(*agg_exprs)) == [
        (frame_count, frame_count)
    ]
    assert to_tuples(
        protobuf.parse_frames(files.filter("kind <> 'dis'")).agg(*agg_exprs)
    ) == [(frame_count, frame_count)]


@pytest.mark.parametrize(
    ("stream", "text"),
    [
        (rb"(a (nested (twice)) b) Tj", "a (nested (twice)) b"),
        (rb"(\1011 \200 \q \\) Tj", "A1 € q \\"),
        (b"(joined \\\nline) Tj (not shown) BDC (next) '", "joined line\nnext"),
        (b"[(ker) -20 (ned) 3.5 <21>] TJ <4869 2> Tj", "kerned!\nHi "),
        (b"(endstream endobj) Tj", "endstream endobj"),
        (b"(" * 41 + b"deep" + b")" * 41 + b" Tj", "(" * 40 + "deep" + ")" * 40),
    ],
)
def test_pdf_strings_are_decoded(stream, text):
    assert list(pdf.simple_pages(m.build_pdf(stream))) == [text]
    with patch.object(pdf, "_INFLATED_BYTES", 3):
        assert list(pdf.simple_pages(m.build_pdf(stream, flate=True))) == [text]


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[1:],
        lambda data: data[:-3],
        lambda data: data.replace(b"xref\n0", b"xxxx\n0"),
        lambda data: data.replace(b"/Kids [3", b"/Kids [2"),
        lambda data: data.replace(b"/Contents 4", b"/Contents 9"),
        lambda data: data.replace(b"/Flate", b"/Other"),
    ],
)
def test_corrupt_pdfs_are_rejected(damage):
    with pytest.raises(ValueError):
        list(
            pdf.simple_pages(damage(m.build_pdf(m.build_pdf_page(b"text"), flate=True)))
        )


def test_oversized_text_from_custom_extractor_is_truncated_with_marker(spark, tmp_path):
    sizes = {"fits": 1_000_000, "over": 1_000_001}
    objects = [lake_object(f"{key}.pdf", b"%d" % size) for key, size in sizes.items()]
    metadata = metadata_file("e", [row["object_key"] for row in objects])
    input_dir = write_tables(
        tmp_path, lake_objects=objects, exercise_metadata=[metadata]
    )
    documents_df = loading.ingest_pdf_documents(
        spark, input_dir, extractor=lambda data: [" ", "é" * int(data)]
    )
    texts = dict(
        to_tuples(documents_df.selectExpr("left(object_key, 4)", "extracted_text"))
    )
    assert texts == {"fits": "é" * 1_000_000, "over": "é" * 1_000_000 + "...[TRUNCADO]"}
