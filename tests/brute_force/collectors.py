"""Reference implementations of the jobs that decode live messages and of the replay encoders."""

import hashlib
import math
import re
import struct
from collections import Counter
from contextlib import suppress
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force.reading import group_by, walk_dis, walk_protobuf
from tests.support import messages


def _decode_live_messages(tables, port, parse_frames):
    events = {row["event_id"]: row for row in tables["collector_events"]}.values()
    for row in sorted(events, key=lambda row: (row["received_at"], row["event_id"])):
        if row["event_kind"] == "message" and row["port"] == port and row["payload"]:
            yield row, next(parse_frames(row["payload"]))


def live_states(tables):
    return [
        (row, f)
        for row, f in _decode_live_messages(tables, 3001, walk_dis)
        if not f.reason and f.pdu_type == 1
    ]


def transit_latency(tables):
    latencies = []
    for row, f in _decode_live_messages(tables, 3001, walk_dis):
        if f.reason in (None, "short_body") and f.clock is not None:
            received_at = row["received_at"]
            ms_past_hour = (
                received_at.minute * 60_000
                + received_at.second * 1000
                + received_at.microsecond // 1000
            )
            latency_ms = (ms_past_hour - f.clock + 1_800_000) % 3_600_000 - 1_800_000
            latencies.append((row["collector_id"], row["client_ip"], latency_ms))
    for client_key, samples in group_by(latencies, lambda sample: sample[:2]).items():
        sorted_ms = sorted(sample[2] for sample in samples)
        quantiles = [
            sorted_ms[math.ceil(len(sorted_ms) * percent / 100) - 1]
            for percent in (50, 95)
        ]
        yield *client_key, len(sorted_ms), sorted_ms[0], *quantiles, sorted_ms[-1], sum(
            sorted_ms
        ) / len(sorted_ms)


def stream_live_entities(tables):
    by_entity = group_by(
        live_states(tables), lambda state: (state[0]["collector_id"], state[1].id(12))
    )
    for key, states in by_entity.items():
        times = [row["received_at"] for row, _ in states]
        last = states[-1][1]
        yield *key, len(states), times[0], times[-1], last.raw[
            18
        ], last.marking, *last.location


def recorded_sessions(tables):
    """Yield each session with its staging folder, publication time and segment payloads."""
    events = {row["event_id"]: row for row in tables["collector_events"]}.values()
    events = sorted(events, key=lambda row: (row["received_at"], row["event_id"]))
    for collector_id, collector_events in group_by(
        events, lambda row: row["collector_id"]
    ).items():
        connection_ends = {
            row["connection_id"]: row["received_at"] for row in collector_events
        }
        sessions = []
        for row in collector_events:
            received_at = row["received_at"]
            expires_at = connection_ends[row["connection_id"]] + timedelta(seconds=10)
            if not sessions or received_at > sessions[-1].published:
                address = row["client_ip"].replace("::ffff:", "", 1).replace(":", "_")
                folder = f"{address}_{received_at:%Y-%m-%d}"
                session = SimpleNamespace(
                    key=(collector_id, received_at), folder=folder, port=row["port"]
                )
                sessions.append(session)
                session.published, session.segments = expires_at, {}
            sessions[-1].published = max(sessions[-1].published, expires_at)
            if row["event_kind"] == "message" and row["payload"]:
                sessions[-1].segments.setdefault(
                    received_at.timestamp() // 30, []
                ).append(row["payload"])
        yield from sessions


def stream_record_and_decode(tables):
    for session in recorded_sessions(tables):
        for segment_no, data in enumerate(
            map(b"".join, session.segments.values()), start=1
        ):
            if session.port == 3001:
                file_name = f"session-pdus_{segment_no}.bin"
                protocol = "DIS"
                rows = [f for f in walk_dis(data) if not f.reason and f.pdu_type == 1]
                reports = [(f.id(12), f.timestamp) for f in rows]
            else:
                file_name = f"session-proto_{segment_no}.pb"
                protocol = "PROTO"
                rows = [f for f in walk_protobuf(data) if f.status == "ok"]
                reports = [
                    (f.update.unit, f.update.pertinence) for f in rows if f.update
                ]
            times = sorted(time for _, time in reports) or [None]
            file_metadata = (
                segment_no,
                file_name,
                len(data),
                hashlib.sha256(data).hexdigest(),
            )
            yield *session.key, *file_metadata, protocol, len(rows), len(
                dict(reports)
            ), times[0], times[-1]


def _parse_sender_logs(tables, protocol):
    column_types = {
        "dis": [int] * 7 + [float] * 3,
        "proto": [int] * 4 + [float] * 3 + [int],
    }[protocol]
    for log in tables["csv_logs"]:
        if re.fullmatch(rf"(.*/)?{protocol}-sender-msg-\d+\.csv", log["file_path"]):
            records = []
            for line in log["content"].split("\n"):
                with suppress(ValueError):
                    records.append(
                        [
                            cast(text)
                            for cast, text in zip(
                                column_types, line.split(","), strict=True
                            )
                        ]
                    )
            yield log, [record for record in records if all(map(math.isfinite, record))]


def _summarize_replay(log, frames):
    data = b"".join(frames)
    return log["file_path"], len(frames), len(data), hashlib.sha256(data).hexdigest()


def encode_dis_replay(tables):
    for log, records in _parse_sender_logs(tables, "dis"):
        frames = []
        for force, entity_no, *entity_type, timestamp, x, y, z in records:
            with suppress(struct.error):
                header = struct.pack(
                    ">4BIH2x3HBx", 6, 0, 1, 1, timestamp, 160, 2, 1, entity_no, force
                )
                type_fields = struct.pack(">BBHB3x", *entity_type) * 2
                frames.append(header + type_fields + struct.pack(">12x3d88x", x, y, z))
        yield _summarize_replay(log, frames)


def encode_protobuf_replay(tables):
    for log, records in _parse_sender_logs(tables, "proto"):
        frames = []
        for context, client, unit, group, *position, height, time in records:
            with suppress(struct.error):
                struct.pack(">3i2I", context, client, time, unit, group)
                update = messages.update(unit, group, time, position, height)
                frames.append(messages.frame_message(update, context, client))
        yield _summarize_replay(log, frames)


def reconcile_sent_received(tables):
    received = [
        (row, (f.get(16, "H")[0], f.timestamp)) for row, f in live_states(tables)
    ]
    for row, f in _decode_live_messages(tables, 3002, walk_protobuf):
        if f.update:
            received.append((row, (f.context, f.update.unit, f.update.pertinence)))
    received_counts = Counter(
        (row["client_ip"].removeprefix("::ffff:"), *message_key)
        for row, message_key in received
    )
    for protocol, key_columns in (("dis", (1, 6)), ("proto", (0, 2, 7))):
        for log, records in _parse_sender_logs(tables, protocol):
            sent_keys = {
                (log["host"], *(record[column] for column in key_columns))
                for record in records
            }
            counts = [received_counts[key] for key in sent_keys]
            lost = counts.count(0)
            duplicated = sum(count > 1 for count in counts)
            loss_percent = 100 * lost / (len(sent_keys) or 1)
            yield log["file_path"], len(sent_keys), len(
                sent_keys
            ) - lost, duplicated, lost, loss_percent
