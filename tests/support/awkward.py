"""Edge-case rows for the input tables. All data, including the corrupt records, is synthetic."""

import json
import math
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import messages as m
from tests.support.tables import (
    at,
    manifest_entry,
    feed_event,
    lake_object,
    metadata_file,
    catalog_request,
)

ID_BASE = 9_000_000_000
OVERSIZED_BYTES = 100 * 1024 * 1024 + 1

_EXERCISE_PATH = "exercises/edge"
_SESSION_PATH = f"{_EXERCISE_PATH}/simulations/192.0.2.9_2026-03-08/05-59.58"


def _offset_location(x_offset: float) -> tuple[float, float, float]:
    return m.LAND_LOCATION_ECEF[0] + x_offset, *m.LAND_LOCATION_ECEF[1:]


def _corrupt_bytes(data: bytes, seed: int) -> bytes:
    rng = random.Random(seed)
    corrupted = bytearray(data)
    for _ in range(rng.randint(1, 3)):
        corrupted[rng.randrange(len(corrupted))] = rng.choice(
            [0, 1, 2, 11, 12, 127, 128, 255]
        )
    return bytes(corrupted)


def _dis_objects() -> list[dict]:
    nested_pdus = (
        m.set_data_pdu(
            [(1, 2**32 - 1)],
            [(2, 0, b""), (3, 20, b"abc\0\0\0\0\0"), (4, 64, b"allunits")],
        )
        + m.set_data_pdu()
        + m.set_data_pdu(variable=[(5, 72, b"no padding")])
        + m.emission_pdu()
        + m.emission_pdu([], [[], [7, 7, 0]])
        + m.entity_state_pdu(parameters=2, marking=b"\0a \xe9\0b")
    )
    polar_locations = [
        (3.1e6, 2.7e5, 5.55e6),
        (1.3e6, 3.5e5, 6.22e6),
        (9e5, 4e5, 6.28e6),
        (4e5, -1.0, -6.35e6),
    ]
    extreme_locations = [
        (0, 0, 0),
        (0, 0, -6.4e6),
        (math.nan, 1, 1),
        (math.inf, 0, 0),
        (-3e7, -5e7, 0),
    ]
    files = {
        "session-pdus_2.bin": m.entity_state_pdu(1, clock=3_599_000, velocity=(3, 0, 0))
        + m.signal_pdu()
        + m.transmitter_pdu(-(2**40))
        + m.fire_pdu(1, 10, clock=3_599_900, quantity=65_535)
        + m.entity_state_pdu(
            10, force=2, location=_offset_location(100), timestamp=2**31 - 1
        ),
        "session-pdus_9.BIN": m.entity_state_pdu(
            1, location=_offset_location(5), clock=1_000, velocity=(math.nan, 0, 0)
        )
        + m.signal_pdu(b"", rate=0)
        + m.signal_pdu(b"abc", bits=21)
        + m.signal_pdu(b"a", bits=64)
        + m.entity_state_pdu(9, force=2, location=_offset_location(100.5), clock=4_000)
        * 3
        + m.entity_state_pdu(1, timestamp=2**32 - 1),
        "session-pdus_010.bin": m.entity_state_pdu(
            1, force=3, location=_offset_location(9), clock=1_804_000
        )
        + m.detonation_pdu(1, 10, clock=50, location=_offset_location(30))
        + m.detonation_pdu(5, 0, event=2, result=0)
        + m.collision_pdu(10, 9)
        + m.collision_pdu(4, 4)
        + m.entity_state_update_pdu(1, (math.nan, 0, 0))
        + m.entity_state_update_pdu(77),
        "unnumbered.bin": b"".join(
            m.entity_state_pdu(2, location=ecef)
            for ecef in polar_locations + extreme_locations
        ),
        "nested_11.bin": nested_pdus,
        "damaged_12.bin": m.build_pdu(1, length=0)
        + m.build_pdu(250)
        + m.build_pdu(1, bytes(20))
        + m.build_pdu(5)
        + m.entity_state_pdu(3)
        + m.build_pdu(2, bytes(5), length=96),
        "header_13.bin": m.build_pdu(5),
        "empty_14.bin": b"",
    }
    objects = [
        lake_object(f"{_SESSION_PATH}/{name}", content)
        for name, content in files.items()
    ]
    objects += [
        lake_object(f"staging/fuzz/{n}/a_1.bin", _corrupt_bytes(nested_pdus, n))
        for n in range(60)
    ]
    return objects + [
        lake_object("loose.bin", m.entity_state_pdu()),
        lake_object("exercises/loose.bin", m.entity_state_pdu()),
        lake_object("staging/x_2026-02-30/10-00.00/a_1.bin", m.entity_state_pdu()),
        lake_object("staging/x_2026-03-01/24-00.00/a_1.bin", m.entity_state_pdu()),
        lake_object("staging/hollow/1/a_1.bin", None, size=10),
        lake_object(
            f"{_SESSION_PATH}/huge_1.bin", m.entity_state_pdu(), size=OVERSIZED_BYTES
        ),
        lake_object(
            f"{_SESSION_PATH}/session-pdus_2.bin",
            m.entity_state_pdu(),
            bucket="Raw-Copies",
        ),
    ]


def _protobuf_objects() -> list[dict]:
    full_update = m.update(2**32 - 1, 2, -5, (-90, 180), 12.5, heading=-450, speed=7)
    group_field = (
        m.encode_varint(7 << 3 | 3) + m.field(1, 99) + m.encode_varint(7 << 3 | 4)
    )
    bodies = [
        m.field(1, -1) + m.field(3, 2**40 + 5),
        m.field(2, b""),
        m.field(2, m.field(43, b"") + m.field(12, 1)),
        m.field(2, m.update(3, position=(1, 2)))
        + m.field(2, m.field(43, m.field(3, 9))),
        m.field(1, 4) + group_field,
        m.field(1, b"wrong wire type") + m.field(2, 5),
        m.encode_varint(7 << 3 | 3) + m.encode_varint(8 << 3 | 4),
        m.encode_varint(7 << 3 | 3),
        m.field(2, m.field(43, m.field(8, b"\x09\x01"))),
        m.field(2, m.field(44, m.field(1, b"\x08"))),
        b"\x08" + b"\xff" * 10 + b"\x01",
        b"\x00\x00",
    ]
    files = {
        "a_1.pb": m.frame_message(full_update)
        + m.frame_message(m.update(position=(10, 20)))
        + m.frame_message(m.encode_destruction()),
        "a_2.PB": m.frame_message(m.update(pertinence=8))
        + m.frame_message(m.encode_destruction(2**32 - 1, 2))
        + b"\0\0",
        "a_3.pb": m.frame_message(m.update(5, position=(91, 0)))
        + bytes(4)
        + m.frame_message(full_update),
        "a_4.pb": m.frame_message(m.update(6, position=(1, 1), height=math.inf))
        + m.frame_message(full_update)[:-1],
        "a_5.pb": b"".join(map(m.framed, bodies)) + (1_000_001).to_bytes(4, "big"),
        "a_6.pb": b"".join(
            m.framed(_corrupt_bytes(m.frame_message(full_update)[4:], n))
            for n in range(300)
        ),
        "a_7.pb": b"",
    }
    objects = [
        lake_object(f"{_EXERCISE_PATH}/simulations/pb/1/{name}", data)
        for name, data in files.items()
    ]
    session_metadata = json.dumps(
        {"protoMsgs": 1, "protoFiles": ["a_1.pb", "a_1.pb", None]}
    ).encode()
    return objects + [
        lake_object(f"{_SESSION_PATH}/ignored_1.pb", m.frame_message(full_update)),
        lake_object("staging/ok/1/a_1.pb", m.frame_message(full_update)),
        lake_object("staging/ok/1/session-metadata.json", session_metadata),
        lake_object("staging/ok/2/session-metadata.json", session_metadata),
        lake_object("staging/ok/3/session-metadata.json", b'{"dir": "\xff"}'),
        lake_object("staging/ok/4/session-metadata.json", b"{}"),
    ]


def _documents() -> list[dict]:
    escaped_page = m.build_pdf_page(
        rb"  Muni\347\343o \(ponte\)\240\\ PONTE-ponte2 ", rb"com\tboio"
    )
    files = {
        "escapes.pdf": m.build_pdf(escaped_page, m.build_pdf_page(b"fim"), flate=True),
        "long.pdf": m.build_pdf(
            *[m.build_pdf_page(b"p%d comboio" % n) for n in range(52)]
        ),
        "blank.PDF": m.build_pdf(m.build_pdf_page(b"  ")),
        "looks-failed.pdf": m.build_pdf(m.build_pdf_page(b"[ERRO] ponte")),
        "cut.pdf": m.build_pdf(escaped_page)[:-20],
        "text.pdf": b"just text",
        "empty.pdf": b"",
        "renamed.dat": m.build_pdf(m.build_pdf_page(b"ponte")),
    }
    objects = [
        lake_object(f"{_EXERCISE_PATH}/documents/{name}", data)
        for name, data in files.items()
    ]
    return objects + [
        lake_object(f"{_EXERCISE_PATH}/documents/huge.pdf", None, size=OVERSIZED_BYTES)
    ]


def _metadata() -> list[dict]:
    renamed_doc = {
        "name": "second name.pdf",
        "path": f"{_EXERCISE_PATH}/documents/renamed.dat",
        "size": 3,
    }
    documents = [obj["object_key"] for obj in _documents()] + [
        renamed_doc,
        None,
        {"name": "a.pdf"},
    ]
    linked_simulation = {
        "path": f"{_EXERCISE_PATH}/simulations/pb//",
        "originalPath": "staging/ok",
    }
    simulations = [
        _SESSION_PATH,
        f"{_EXERCISE_PATH}/simulations",
        linked_simulation,
        None,
        "/",
        "exercises/nowhere",
    ]
    return [
        metadata_file("edge", documents, simulations, name="", createdAt="2026"),
        metadata_file("edge-borrower", [renamed_doc], [_SESSION_PATH]),
        metadata_file("edge-failing", [renamed_doc], ["exercises/nowhere"]),
        metadata_file("edge-bare", body=' {"documents": null} \n'),
        metadata_file("edge-two", body='{"name": "a"} {"name": "b"}'),
        metadata_file("edge-list", body='[{"name": "a"}]'),
    ]


def _requests() -> list[dict]:
    create_fields = {
        "origin": "CA-SUL",
        "simulation_type": "viva",
        "description": "Edge01 x",
    }
    exercise_id = "CA-SUL-viva-Edge01-2026-03-08"
    requests = [
        catalog_request(0, 0, "update", exercise_id, name="too early"),
        catalog_request(1, 0, "create", name="first", **create_fields),
        catalog_request(2, 1, "upload", exercise_id, file="gone.pdf"),
        catalog_request(
            3,
            1,
            "link",
            exercise_id,
            paths=["hollow", "hollow", None, "a/b", "stagingx"],
        ),
        catalog_request(4, 2, "delete", exercise_id),
        catalog_request(5, 3, "link", exercise_id, paths=["fuzz"]),
        catalog_request(6, 90, "create", **create_fields),
        catalog_request(7, 91, "update", exercise_id, name=" ", origin=""),
        catalog_request(8, 91, "update", exercise_id, name="rejected", origin="ca-sul"),
        catalog_request(9, 92, "link", exercise_id, paths=["hollow", "x_2026-02-30"]),
        catalog_request(10, 92, "upload", exercise_id, file="kept.pdf"),
        catalog_request(11, 5, "link", "edge", paths=["staging/ok", "fuzz"]),
        catalog_request(
            12, 6, "link", "edge-bare", paths=["ok", "fuzz", "x_2026-03-01"]
        ),
        catalog_request(13, 4, "delete_staging", "x_2026-03-01"),
        catalog_request(14, 7, "delete_staging", "fuzz"),
        catalog_request(15, 7, "link", None, paths=["ok"]),
        catalog_request(16, 7, "link", "edge", paths=[]),
        catalog_request(17, 7, "upload", "edge", file=""),
        catalog_request(18, 7, "upload", "edge-bare", file="a.pdf", description="b"),
        catalog_request(19, 7, "upload", "edge-bare", file="a.pdf"),
        catalog_request(20, 7, "create", description="abcde\nf"),
        catalog_request(21, 7, "create"),
        catalog_request(22, 7, "delete", "edg"),
        catalog_request(23, 7, "delete", "edge-two"),
        catalog_request(24, 7, "delete"),
        catalog_request(25, 7, "update"),
    ]
    return [
        row | {"request_id": ID_BASE + row["request_id"]}
        for row in requests + requests[1:5]
    ]


def _events() -> list[dict]:
    dis_payload = m.entity_state_pdu(7, marking=b"old")
    protobuf_payload = m.frame_message(m.update(5, pertinence=-3), context=4)
    protobuf_fields = {"port": 3002, "connection": 9, "client_ip": "192.0.2.1"}
    events = [
        feed_event(1, 0, "open"),
        feed_event(2, 0, payload=dis_payload),
        feed_event(3, 10, payload=dis_payload + b"spare", delay=60),
        feed_event(
            4, 20.000001, payload=m.entity_state_pdu(7, clock=1_820_000, marking=b"new")
        ),
        feed_event(5, 15, payload=m.entity_state_pdu(7, marking=b"late"), delay=60.001),
        feed_event(6, 30, payload=dis_payload[:-1]),
        feed_event(7, 30, payload=b""),
        feed_event(8, 30, "close"),
        feed_event(9, 30, "open", connection=2),
        feed_event(10, 40, connection=3),
        feed_event(11, 50.000001, "close", connection=4),
        feed_event(12, 51, payload=m.build_pdu(5, b"x"), connection=4),
        feed_event(13, 52, "close", connection=5),
        feed_event(14, 400, "open", connection=6, client_ip=' a,"b" '),
        feed_event(15, 399.9995, "close", connection=6, client_ip=' a,"b" '),
        feed_event(16, 5000, "open", connection=7),
        feed_event(17, 6000, payload=protobuf_payload, **protobuf_fields),
        feed_event(18, 6001, payload=protobuf_payload, **protobuf_fields),
        feed_event(19, 7000, "error", connection=7),
    ]
    rows = [
        row | {"event_id": ID_BASE + row["event_id"], "collector_id": -1}
        for row in events
    ]
    other_collector_rows = [
        row | {"event_id": -row["event_id"], "collector_id": -2} for row in rows[:2]
    ]
    return rows + rows[1:9] + other_collector_rows


def _csv_logs() -> list[dict]:
    timestamp = "2026-03-08T05:31:00.120Z"
    files = {
        "dis-sender-msg-1.csv": "Force,ID\r\n1, 7 ,1,1,1,1,0,1e3,-.5,+2.\r\n1,7,1,1,1,1,0,0,0,0\n"
        "256,8,1,1,1,1,4294967295,0,0,0\n255,65535,255,255,65535,255,4294967295,0,0,-0.0\n"
        "1,9,1,1,1,1,0,NaN,0,0\n1,9,1,1,1,1,0,1e999,0,0\n1,9.0,1,1,1,1,0,0,0,0\n1,9,1",
        "dis-sender-msg-2.csv": "",
        "proto-sender-msg-1.csv": "4,1,5,1,0,0,0.1,-3\n-2147483648,0,4294967295,0,1,2,3,0\n"
        "0,0,-1,0,0,0,0,0\n4,1,5,1,0,0,0,-3,\n",
        "proto-sender-msg-2.csv": "Context, Client_id\n",
        "dis-sender-metrics-007.csv": "1,5,0.5,160,3\n",
        "proto-sender-metrics-2.csv": "PacketCount\n1,1d,1,1,1\n",
        "reestablishment_time.csv": f"{timestamp}, ::1 ,2\r\n{timestamp}, ,2\n\n"
        f"{timestamp},x,Infinity\n{timestamp},x,3",
        "upload_time.csv": f"2026-02-30T00:00:00.000Z,1\n{timestamp},1\n{timestamp},1\n{timestamp}",
        "my_upload_time.csv": f"{timestamp},1",
    }
    return [
        {"file_path": f"edge/{name}", "host": "192.0.2.1", "content": content}
        for name, content in files.items()
    ]


def _access_log() -> list[dict]:
    line_template = (
        '{"timestamp":"2026-03-08T05:00:00+00:00","remote_addr":"","method":"GET","uri":"%s",'
        '"status":%s,"response_time":0.50,"upstream_response_time":"-","upstream_addr":"-",'
        '"bytes_sent":0,"service":"wiki"}'
    )
    lines = [
        *(
            line_template % (uri, 200)
            for uri in ["/é😀:,", r"/\"quoted\"", r"/\x22", "/\t", '/"']
        ),
        *(line_template % ("/", status) for status in ["000", "2e2", 10**12]),
        '{"status":200,"response_time":1,"timestamp":"2026-03-08T02:30:00-03:30","service":null}',
        '\t{"status":399.0,"response_time":60,"bytes_sent":"5","timestamp":"soon"}\r',
        '{"status":"200","response_time":"0.5","extra":{"status":204}}',
        '{"status":000}',
        '{"status":200}{"status":200}',
        "{'status':200}",
        '{"GET / HTTP/1.1" 302 5 0.25}',
        '"GET /" 2000 "x" 404 1.2.34',
        '{"status":200',
        "0.000",
    ]
    rows = [("edge", line) for line in lines] + [("edge-blank", " \t")]
    rows += [
        ("edge-long", f'"GET /" {200 + n % 300} 5 {n % 70}.5') for n in range(1100)
    ]
    return [
        {
            "line_id": ID_BASE + n,
            "experiment_id": experiment_id,
            "shipped_at": at(n * 60),
            "log_line": line,
        }
        for n, (experiment_id, line) in enumerate(rows)
    ]


def _runs() -> list[dict]:
    midnight_offset = 19 * 3600
    runs = [
        ("success", midnight_offset, duration)
        for duration in (0, -5, 86_400, 86_399, None)
    ]
    runs += [(None, midnight_offset - 0.000001, 60), ("Success", midnight_offset, 60)]
    runs += [("success", midnight_offset + 60 * (n // 2), 90) for n in range(110)]
    rows = [
        {
            "run_id": ID_BASE + n,
            "experiment_id": "edge",
            "dag_id": "d",
            "state": state,
            "execution_date": at(0),
            "start_date": at(start),
            "end_date": None if duration is None else at(start + duration),
        }
        for n, (state, start, duration) in enumerate(runs)
    ]
    return rows + [
        rows[0] | {"run_id": -1, "experiment_id": "edge-unstarted", "start_date": None}
    ]


def _polls() -> list[dict]:
    cutoff_ms = int((at(0) - timedelta(days=7)).timestamp() * 1000)
    string_times = {
        "startTime": "2026-03-07T00:00:00.000GMT",
        "endTime": "2026-03-07T02:00:00.000GMT",
    }
    attempts_by_app = [
        [{"startTime": cutoff_ms}, string_times | {"completed": True}],
        [{"startTime": cutoff_ms - 1}, string_times | {"completed": True}],
        [string_times | {"completed": True}, None],
        [{"startTime": cutoff_ms, "endTime": cutoff_ms + 999, "completed": True}],
        [],
    ]
    jobs = [
        {"jobState": state, "startTime": cutoff_ms, "endTime": cutoff_ms + duration_ms}
        for state, duration_ms in [
            ("completed", 100),
            ("COMPLETED", 99),
            ("CANCELED", 1),
            ("Failed", 1),
        ]
    ]
    containers = [
        {"Name": "SPARK-nginx", "CPUPerc": "--", "MemUsage": "1GB / 2GB"},
        {"Name": "spark", "CPUPerc": "1%", "MemUsage": "1.2.3MiB / 2GB"},
        {"Container": "spark-minio", "CPUPerc": "", "MemUsage": "512kB / 2GiB"},
        {"Name": "nginx", "CPUPerc": "2.5%", "MemUsage": "2048KiB"},
    ]
    responses = [
        (
            "applications",
            json.dumps(
                [{"attempts": attempts} for attempts in attempts_by_app] + [{}, None]
            ),
        ),
        ("applications", json.dumps({"attempts": attempts_by_app[0]})),
        ("jobs", "[]"),
        ("jobs", json.dumps({"jobs": [*jobs, None, {}]})),
        ("cluster", '{"cores": 4, "workers": []} trailing'),
        ("cluster", json.dumps({"cores": -4, "workers": [{"state": "ALIVE"}]})),
        (
            "cluster",
            json.dumps(
                {"cores": 2**31 - 1, "workers": [{"state": "ALIVE"}] * 2 + [None]}
            ),
        ),
        ("containers", "\r\n".join(map(json.dumps, containers))),
    ]
    base_row = {"experiment_id": "edge", "polled_at": at(0)}
    rows = [
        base_row | {"poll_id": ID_BASE + n, "endpoint": endpoint, "body": body}
        for n, (endpoint, body) in enumerate(responses)
    ]
    return rows + [
        rows[-1] | {"poll_id": -1, "experiment_id": "edge-future", "polled_at": at(1e7)}
    ]


def _reports() -> list[dict]:
    raw_values = [
        "1s2%",
        "-0.0000005",
        "999999999.9999995",
        "1e-30",
        "1e30",
        "Infinity",
        "1_0",
        ".5 GB",
    ]
    readings = [
        ("SPARK", [("cpu_usage", "99")]),
        ("Spark", [("cpu_usage", "79.9"), ("cpu_usage", "n/a"), (None, "1"), None]),
        (
            "nginx",
            [("cpu_usage", "0.1"), ("response_success", "70"), ("query_success", "0")],
        ),
        ("airflow", [("proexec_time", value) for value in raw_values]),
        ("minio", []),
        ("other", [("proexec_time", "1"), ("CPU_usage", "2"), ("storage_rate", "3")]),
    ]
    timestamps = {"cycle_at": at(0), "collected_at": at(0.0019), "reported_at": at(2)}
    return [
        {
            "report_id": ID_BASE + n,
            "experiment_id": "edge",
            "component": component,
            "readings": [
                metric and {"metric_name": metric[0], "raw_value": metric[1]}
                for metric in metrics
            ],
            **timestamps,
        }
        for n, (component, metrics) in enumerate(readings)
    ] * 2


def _stored_metrics() -> list[dict]:
    rows = [
        ("edge", 0.001, None),
        ("edge", -5.5 * 3600, "1"),
        ("edge", 3e5, "-999999999"),
    ]
    rows += [("test_experiment", 0, "1"), ("test_experiment ", 0, "1")]
    return [
        {
            "id": ID_BASE + n,
            "experiment_id": experiment_id,
            "component": "airflow",
            "collection_timestamp": at(offset_seconds),
            "metric_name": "proexec_time",
            "metric_value": value and Decimal(value),
            "unit": "",
            "created_at": at(1e6),
        }
        for n, (experiment_id, offset_seconds, value) in enumerate(rows)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    exercise_ids = [
        "edge-borrower",
        "edge-failing",
        "edge",
        "edge-two",
        "edge-unknown",
        "edge",
    ]
    base_upload = {"collector_id": -1, "started_at": at(0), "finished_at": None}
    return {
        "lake_objects": _dis_objects() + _protobuf_objects() + _documents(),
        "exercise_metadata": _metadata(),
        "manifest_entries": [
            manifest_entry(ID_BASE + n, "created", exercise_id)
            for n, exercise_id in enumerate(exercise_ids)
        ]
        + [
            manifest_entry(-2, "processed", "edge", origin=""),
            manifest_entry(-1, "staging", "fuzz", origin="x"),
        ],
        "catalog_requests": _requests(),
        "recording_links": [],
        "collector_events": _events(),
        "upload_attempts": [
            base_upload | {"upload_id": ID_BASE + n, "succeeded": succeeded}
            for n, succeeded in [(3, True), (1, False), (2, None), (3, True)]
        ],
        "csv_logs": _csv_logs(),
        "access_log": _access_log(),
        "dag_runs": _runs(),
        "service_polls": _polls(),
        "metric_reports": _reports(),
        "metrics_collection": _stored_metrics(),
    }
