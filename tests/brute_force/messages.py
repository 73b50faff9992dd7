"""Reference implementations of the message tables and session folder maintenance jobs."""

import hashlib
import json
from contextlib import suppress
from datetime import datetime, timedelta

from tests.brute_force.reading import (
    bronze_objects,
    dis_frames,
    dis_stops,
    group_by,
    protobuf_stops,
    read_recordings,
    valid_messages,
    whole,
)

TYPE_NAMES = {
    1: "EntityState",
    2: "Fire",
    3: "Detonation",
    4: "Collision",
    19: "SetData",
    23: "ElectromagneticEmissions",
    25: "Transmitter",
    26: "Signal",
    67: "EntityStateUpdate",
}


def _head(frame, id_count):
    ids = [frame.id(12 + 6 * i) for i in range(id_count)]
    return frame.key, frame.offset, frame.timestamp, *ids


def dis_frame_headers(tables):
    for frames in group_by(dis_frames(tables), lambda f: f.key).values():
        for frame_no, f in enumerate(frames, start=1):
            yield f.key, f.offset, frame_no, *f.get(0, "4BIHB"), f.clock, not f.reason


def dis_type_histogram(tables):
    exercise_frames = [f for f in dis_frames(tables) if f.exercise is not None]
    for exercise, frames in group_by(exercise_frames, lambda f: f.exercise).items():
        for pdu_type, group in group_by(frames, lambda f: f.pdu_type).items():
            total_bytes = sum(len(f.raw) for f in group)
            file_count = len({f.key for f in group})
            type_name = TYPE_NAMES.get(pdu_type, "Other")
            yield exercise, pdu_type, type_name, len(
                group
            ), total_bytes, file_count, len(group) / len(frames)


def dis_rejects(tables):
    return [
        (f.key, f.offset, len(f.raw), f.reason) for f in dis_stops(tables) if f.reason
    ]


def dis_entity_states(tables):
    for f in whole(tables, 1):
        identity = *_head(f, 1), f.raw[18], f.type_at(20), f.type_at(28)
        yield *identity, *f.get(36, "3f3d3fIB15x6fB"), f.marking, *f.get(
            140, "I"
        ), f.raw[19]


def dis_entity_updates(tables):
    return [(*_head(f, 1), *f.get(20, "3f3d3fI"), f.raw[19]) for f in whole(tables, 67)]


def dis_fires(tables):
    for f in whole(tables, 2):
        yield *_head(f, 4), *f.get(36, "I3d"), f.type_at(64), *f.get(72, "4H4f")


def dis_detonations(tables):
    for f in whole(tables, 3):
        yield *_head(f, 4), *f.get(36, "3f3d"), f.type_at(72), *f.get(80, "4H3f2B")


def dis_collisions(tables):
    return [(*_head(f, 3), *f.get(30, "Bx7f")) for f in whole(tables, 4)]


def dis_transmitters(tables):
    for f in whole(tables, 25):
        yield *_head(f, 1), *f.get(18, "H"), f.type_at(20), *f.get(28, "2B2x3d16xq2f")


def dis_signals(tables):
    for f in whole(tables, 26):
        yield *_head(f, 1), *f.get(18, "3HI2H"), f.raw[32:][
            : f.get(28, "H")[0] // 8
        ].hex()


def dis_variable_parameters(tables):
    for f in whole(tables, 1, 3, 67):
        for parameter_no, pos in enumerate(f.parameter_offsets(), start=1):
            yield f.key, f.offset, parameter_no, f.pdu_type, f.id(12), *f.get(
                pos, "BdIHB"
            )


def dis_set_data(tables):
    for f in whole(tables, 19):
        for datum_no, datum in list(enumerate(f.datums(), start=1)) or [
            (0, [None] * 5)
        ]:
            yield f.key, f.offset, datum_no, f.id(12), f.id(18), *f.get(24, "I"), *datum


def dis_emission_beams(tables):
    for f in whole(tables, 23):
        systems = list(enumerate(f.systems(), start=1)) or [(0, ([None] * 2, []))]
        for system_no, (system, beams) in systems:
            for beam_no, beam in list(enumerate(beams, start=1)) or [(0, [None] * 7)]:
                yield f.key, f.offset, system_no, beam_no, f.id(12), f.id(
                    18
                ), *system, *beam


def dis_event_times(tables):
    timed_frames = [f for f in dis_frames(tables) if f.clock is not None]
    for folder, frames in group_by(timed_frames, lambda f: f.folder).items():
        try:
            time = datetime.strptime(f"{folder[-20:]}Z", "_%Y-%m-%d/%H-%M.%S%z")
        except ValueError:
            continue
        for f in frames:
            hour = time.replace(minute=0, second=0, microsecond=0)
            candidates = [
                hour + timedelta(hours=shift, milliseconds=f.clock)
                for shift in range(-2, 3)
            ]
            time = min((abs(candidate - time), candidate) for candidate in candidates)[
                1
            ]
            yield f.key, f.offset, f.clock, time


def protobuf_frames(tables):
    for frames in group_by(protobuf_stops(tables), lambda f: f.key).values():
        for frame_no, f in enumerate(frames, start=1):
            yield f.key, f.offset, frame_no, f.status, f.length, f.kind


def stream_decode_segments(tables):
    for key, states in group_by(whole(tables, 1), lambda f: f.key).items():
        times = [f.timestamp for f in states]
        entities = {f.id(12) for f in states}
        yield key, "DIS", states[0].exercise, len(states), len(entities), min(
            times
        ), max(times)
    for key, messages in group_by(valid_messages(tables), lambda f: f.key).items():
        updates = [f.update for f in messages if f.update]
        times = sorted(update.pertinence for update in updates) or [None]
        unit_count = len({update.unit for update in updates})
        yield key, "PROTO", messages[0].exercise, len(messages), unit_count, times[
            0
        ], times[-1]


def _group_by_folder(files):
    return group_by(files, lambda file: file[0].rpartition("/")[0])


def compact_session_segments(tables):
    frames = group_by(whole(tables), lambda f: f.folder)
    for folder, files in _group_by_folder(read_recordings(tables, ".bin")).items():
        unique_frames = dict.fromkeys(f.raw for f in frames[folder])
        data = b"".join(unique_frames)
        counts = len(files), sum(len(raw) for _, raw in files), len(unique_frames)
        duplicate_count = len(frames[folder]) - len(unique_frames)
        yield folder, *counts, duplicate_count, len(data), hashlib.sha256(
            data
        ).hexdigest()


def audit_session_uploads(tables):
    recordings = _group_by_folder(
        [*read_recordings(tables, ".bin"), *read_recordings(tables, ".pb")]
    )
    proto_frames = [
        f for f in protobuf_stops(tables) if f.status in ("ok", "invalid_body")
    ]
    frames = group_by(dis_frames(tables) + proto_frames, lambda f: f.folder)
    metadata_files = {
        key.rpartition("/")[0]: row["content"] or b""
        for key, row in bronze_objects(tables).items()
        if key.rpartition("/")[2] == "session-metadata.json"
    }
    for folder in {*recordings, *metadata_files}:
        counts = (len(recordings[folder]), len(frames[folder]))
        metadata = None
        with suppress(KeyError, ValueError):
            metadata = json.loads(metadata_files[folder].decode())
        if not isinstance(metadata, dict):
            status = "unreadable" if folder in metadata_files else "missing"
            yield folder, status, *counts, *[None] * 4
            continue
        actual = {key.rpartition("/")[2] for key, _ in recordings[folder]}
        expected = {*metadata.get("pduFiles", []), *metadata.get("protoFiles", [])} - {
            None
        }
        expected_messages = metadata.get("pdus", metadata.get("protoMsgs"))
        is_complete = actual == expected and expected_messages == counts[1]
        yield folder, "ok", *counts, len(expected - actual), len(
            actual - expected
        ), expected_messages, is_complete


def sql_recording_sides(tables):
    reports = [(f, "DIS", f.raw[18], f.id(12)) for f in whole(tables, 1)]
    reports += [
        (f, "PROTO", u.group, u.unit) for f in valid_messages(tables) if (u := f.update)
    ]
    for group_key, rows in group_by(
        reports, lambda r: (r[0].folder, *r[1:3], r[0].exercise)
    ).items():
        yield *group_key, len(rows), len({r[3] for r in rows}), len(
            {r[0].key for r in rows}
        )


def playback_positions(tables):
    event_times = {row[:2]: row[3] for row in dis_event_times(tables)}
    states = [
        f for f in whole(tables, 1) if f.is_placed and (f.key, f.offset) in event_times
    ]
    second = timedelta(seconds=1)
    for track, frames in group_by(states, lambda f: (f.folder, f.id(12))).items():
        frames_by_time = {event_times[f.key, f.offset]: f for f in frames}
        sorted_times = sorted(frames_by_time)
        for time, next_time in zip(sorted_times, [*sorted_times[1:], None]):
            f = frames_by_time[time]
            if not time.microsecond:
                yield *track, time, f.raw[18], *f.location, 0
            tick = time.replace(microsecond=0) + second
            while next_time and next_time - time <= 60 * second and tick < next_time:
                fraction = (tick - time) / (next_time - time)
                endpoints = zip(f.location, frames_by_time[next_time].location)
                position = [a + (b - a) * fraction for a, b in endpoints]
                yield *track, tick, f.raw[18], *position, (tick - time) * 1000 // second
                tick += second
