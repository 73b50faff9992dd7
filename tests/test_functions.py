"""Tests for column expressions: strict JSON parsing, object keys, timestamps and geodesy."""

import json
import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from sandtable.functions import dis_frame, geodesy, keys, strict_json, times
from sandtable.functions.dis_layouts import F32, F64
from sandtable.functions.geodesy import Geodetic
from sandtable.functions.vectors import Vector
from sandtable.operators.analysis.positions import (
    ATTITUDE_COLUMNS,
    ORIENTATION_COLUMNS,
    with_attitude,
    with_geodetic,
    with_orientation,
)
from sandtable.operators.monitoring.metric_rows import reading_value
from sandtable.session import create_literal_df
from tests.brute_force.analysis import rotation_matrix
from tests.support.compare import to_tuples
from tests.support.tables import at

BODY_SCHEMA = "latitude double, longitude double, altitude double, yaw double, pitch double, roll double"


def evaluate_expression(spark, values, expression, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in to_tuples(df.select(expression(F.col("value"))))]


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_strict_json_matches_reference_parser(spark):
    # The inputs are synthetic and include deliberately malformed JSON.
    valid_json = '{"n": 10, "s": "a\\u00e9", "list": [{"n": 1}, {"n": "x"}], "o": {"k": [1.5, null]}}'
    texts = [
        valid_json,
        "{}",
        " {}\n",
        '{"n":1,"n":2}',
        '{"n":NaN}',
        '{"list":[1,[2]]}',
        "{},{}",
        "{}]",
    ]
    texts += [
        '{"s":"open\n}',
        "null",
        "",
        '{"n":1,}',
        '{"list":{"n":1}}',
        "{}],[{}",
        "{}],[",
    ]
    rng = random.Random(3)
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *"{}[],:\"'\\0.e \n\tx"])
        texts.append(
            valid_json[:position]
            + inserted
            + valid_json[position + rng.choice([0, 1, 1, 5]) :]
        )
    schema = "n:int, s:string, list:array<struct<n:int>>"
    parsed = evaluate_expression(
        spark, texts, lambda text: strict_json.parse_object(text, schema)
    )
    assert [
        t for t, value in zip(texts, parsed) if (value is not None) != is_json_object(t)
    ] == []
    assert parsed[0] == {"n": 10, "s": "aé", "list": [{"n": 1}, {"n": None}]}


def test_files_sort_by_number_then_name(spark):
    names = [
        "b_0.bin",
        "a_02.bin",
        "a_2.bin",
        "a_9.pb",
        "a_10.bin",
        f"a_{10**30}.bin",
        "a.bin",
        "b_.bin",
    ]
    sort_keys = evaluate_expression(
        spark, [f"x_1.y/{name}" for name in names], keys.file_order
    )
    assert sort_keys == sorted(sort_keys)


def test_ancestors_and_parents(spark):
    values = ["a", "a/b/c", "/a//b"]
    assert evaluate_expression(spark, values, keys.ancestors) == [
        [],
        ["a", "a/b"],
        ["", "/a", "/a/"],
    ]
    assert evaluate_expression(spark, values, keys.parent) == ["", "a/b", "/a/"]


def test_dis_timestamp_round_trip_loses_at_most_one_millisecond(spark):
    millis = [0, 1, 1_800_000, 3_599_999]
    timestamps = [at(ms / 1000) for ms in millis]
    decoded_millis = evaluate_expression(
        spark,
        timestamps,
        lambda t: times.dis_timestamp_to_millis(times.to_dis_timestamp(t)),
        "timestamp",
    )
    assert all(
        0 <= ms - decoded_ms <= 1 for ms, decoded_ms in zip(millis, decoded_millis)
    )


def test_reading_value_handles_extreme_exponents(spark):
    values = ["1e-999999999", "0e999999999", "1e999999999", "5e-7"]
    assert list(map(str, evaluate_expression(spark, values, reading_value))) == [
        "0.000000",
        "0.000000",
        "None",
        "0.000001",
    ]


def to_ecef(poses_df):
    location = geodesy.to_ecef(Geodetic(*map(F.col, Geodetic._fields)))
    oriented_df = with_orientation(poses_df, Vector.of(*ATTITUDE_COLUMNS))
    return oriented_df.select(*location.alias("x", "y", "z"), *ORIENTATION_COLUMNS)


def test_ecef_conversion_matches_known_poses(spark):
    # Maps (latitude, longitude, altitude, yaw, pitch, roll) to (x, y, z, psi, theta, phi).
    poses = {
        (0, 0, 0, 0, 0, 0): (6378137, 0, 0, 0, -90, 0),
        (0, 0, 0, 180, 0, 0): (6378137, 0, 0, 90, 90, -90),
        (90, 0, 0, 180, 0, 0): (0, 0, 6356752.3142, 0, 0, -180),
        (-34.9, 138.5, 10_000, 135, 20, 30): (
            *(-3928260.52, 3475431.33, -3634495.17),
            *(-122.97, 47.79, -29.67),
        ),
    }
    rows = [(*np.radians(pose[:2]), pose[2], *np.radians(pose[3:])) for pose in poses]
    for actual, expected in zip(
        to_tuples(to_ecef(create_literal_df(spark, rows, BODY_SCHEMA))), poses.values()
    ):
        assert actual[:3] == pytest.approx(expected[:3], abs=0.01)
        assert rotation_matrix(*actual[3:]) == pytest.approx(
            rotation_matrix(*np.radians(expected[3:])), abs=2e-4
        )


def test_ecef_round_trip_preserves_poses(spark):
    bounds = np.array([math.pi / 2, math.pi, 1e6, math.pi, math.pi / 2, math.pi])
    expected = np.random.default_rng(5).uniform(-bounds, bounds, (10_000, 6))
    poses_df = to_ecef(
        create_literal_df(spark, list(map(tuple, expected)), BODY_SCHEMA)
    )
    poses_df = with_attitude(with_geodetic(poses_df), Vector.of(*ORIENTATION_COLUMNS))
    actual = np.array(to_tuples(poses_df.select(*Geodetic._fields, *ATTITUDE_COLUMNS)))
    errors = np.abs(actual - expected)
    assert (errors.max(axis=0) < [1e-12, 1e-13, 1e-7, 1e-9, 1e-9, 1e-9]).all()
    assert errors[np.abs(expected[:, 2]) < 150_000, 0].max() < 2e-14


def test_frame_floats_are_decoded_exactly(spark):
    edge_cases = [0.0, -0.0, 5e-324, 1e-40, -1.5, math.inf, -math.inf, math.nan, 3.4e38]
    frames = [struct.pack(">df", value, value) for value in edge_cases]
    frames += [random.Random(seed).randbytes(12) for seed in range(2000)]
    fields = F.array(
        dis_frame.read("value", (0, F64)), dis_frame.read("value", (8, F32))
    )
    decoded = evaluate_expression(spark, frames, lambda _: fields, "binary")
    assert repr(decoded) == repr(
        [list(struct.unpack(">df", frame)) for frame in frames]
    )
