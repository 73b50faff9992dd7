"""Boundary and edge case tests for each job, with hand-computed expected rows."""

import json
from decimal import Decimal

from sandtable.plans import catalog, loading, monitoring
from tests.support import messages as m
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    at,
    manifest_entry,
    lake_object,
    metadata_file,
    write_tables,
)

NOW_MS = int(at(0).timestamp() * 1000)
WEEK_AGO_MS = NOW_MS - 7 * 86_400_000


def make_polls(endpoint, *bodies):
    common_fields = {"experiment_id": "x", "endpoint": endpoint, "polled_at": at(0)}
    return [
        common_fields | {"poll_id": poll_id, "body": body}
        for poll_id, body in enumerate(bodies, 1)
    ]


def make_report(number, experiment_id, component, reported_seconds=0, **readings):
    return {
        "report_id": number,
        "experiment_id": experiment_id,
        "cycle_at": at(0),
        "component": component,
        "collected_at": at(0.0009),
        "reported_at": at(reported_seconds),
        "readings": [
            {"metric_name": name, "raw_value": raw} for name, raw in readings.items()
        ],
    }


def test_lists_and_audits_inconsistent_catalog(spark, tmp_path):
    documents = ["exercises/a/documents/here", "exercises/a/documents/lost"]
    keys = [
        "documents/here",
        "documents/stray",
        "documents-old/x",
        "simulations/s/1",
        "simulations/s/2",
    ]
    simulations = ["exercises/a/simulations/s/", "exercises/a/simulations/t"]
    input_dir = write_tables(
        tmp_path,
        exercise_metadata=[
            metadata_file("a", documents, simulations, name="", createdAt="2"),
            metadata_file("cut", body="{"),
            metadata_file("unlisted"),
        ],
        manifest_entries=[
            manifest_entry(1, "processed", "a"),
            manifest_entry(2, "created", "a"),
            manifest_entry(3, "created", "cut", origin="", created_at="3"),
            manifest_entry(4, "created", "bare", origin="CA-SUL"),
        ],
        lake_objects=[lake_object(f"exercises/a/{key}", b"") for key in keys]
        + [lake_object(documents[1], b"", bucket="other")],
    )
    blank_metadata = "processado", "Sem nome", "Sem descrição", None, "2", 2, 1
    corrupt_metadata = (
        "erro",
        "Exercício cut",
        "Erro ao carregar metadados",
        "Desconhecida",
        "3",
        0,
        0,
    )
    missing_metadata = (
        "criado",
        "Exercício bare",
        "Metadados não disponíveis",
        "CA-SUL",
        None,
        0,
        0,
    )
    assert_rows_equal(
        catalog.list_exercises(spark, input_dir),
        [
            (3, "cut", *corrupt_metadata, 1, 4),
            (2, "a", *blank_metadata, 2, 4),
            (1, "a", *blank_metadata, 3, 4),
            (4, "bare", *missing_metadata, 4, 4),
        ],
    )
    assert_rows_equal(
        catalog.audit_catalog_objects(spark, input_dir),
        [
            ("bare", "missing_metadata", "bare"),
            ("cut", "unreadable_metadata", "cut"),
            ("unlisted", "unlisted_exercise", "unlisted"),
            ("a", "missing_document", "exercises/a/documents/lost"),
            ("a", "orphan_document", "exercises/a/documents/stray"),
            ("a", "empty_simulation", "exercises/a/simulations/t"),
        ],
    )


def test_parses_each_access_log_format(spark, tmp_path):
    lines = [
        '\t{"status":200,"response_time":"1.5","bytes_sent":1.0,"uri":"/a"}\r',
        '{"timestamp":"2026-03-08T02:00:00-03:00","status":"200","response_time":2,"bytes_sent":7}',
        '{"request":"GET /" 502 ,"status":000, 0.5}',
        '"GET /" 404 12 "agent" 301 10.25',
        " \t",
    ]
    log_rows = [
        {"line_id": n, "experiment_id": "x", "shipped_at": at(0), "log_line": line}
        for n, line in enumerate(lines)
    ]
    parsed_df = monitoring.parse_access_log(
        spark, write_tables(tmp_path, access_log=log_rows)
    )
    assert_rows_equal(
        parsed_df.select(
            "line_id",
            "line_format",
            "status",
            "response_time",
            "logged_at",
            "uri",
            "bytes_sent",
        ),
        [
            (0, "json", 200, None, None, "/a", None),
            (1, "json", None, 2.0, at(0), None, 7),
            (2, "malformed", 502, None, None, None, None),
            (3, "common", 404, 10.25, None, None, None),
        ],
    )


def test_service_poll_metrics_at_range_boundaries(spark, tmp_path):
    def make_run(start_ms, duration_ms, **fields):
        return {"startTime": start_ms, "endTime": start_ms + duration_ms, **fields}

    attempts_by_app = [
        [make_run(WEEK_AGO_MS, 1000, completed=True)],
        [make_run(WEEK_AGO_MS - 1, 1), make_run(NOW_MS, 5000, completed=True)],
        [
            {"startTime": "2026-03-01T05:00:00.000GMT"},
            make_run(NOW_MS, 7_200_000, completed=True),
        ],
        [make_run(NOW_MS, 7_200_001, completed=True)],
        [
            make_run(NOW_MS, 5000, completed=True),
            make_run(NOW_MS, 5000, completed=False),
        ],
        [],
    ]
    duration_by_state = {
        "completed": 100,
        "COMPLETED": 600_000,
        "Completed": 99,
        "cancelled": 1,
        "CANCELED": 1,
    }
    jobs = [
        make_run(WEEK_AGO_MS, duration_ms, jobState=state)
        for state, duration_ms in duration_by_state.items()
    ]
    jobs.append(make_run(WEEK_AGO_MS - 1, 500, jobState="FAILED"))
    containers = [
        {"Name": "NGINX-1", "CPUPerc": "--"},
        {"Name": "nginx-2", "CPUPerc": "1.5%", "MemUsage": "512MiB / 2GiB"},
        {"Container": "minio+spark", "MemUsage": "900kB / 1GB"},
    ]
    polls = make_polls(
        "applications",
        json.dumps([{"attempts": attempts} for attempts in attempts_by_app]),
        "[",
    )
    polls += make_polls("jobs", json.dumps({"jobs": jobs}))
    polls += make_polls("containers", "\n".join(map(json.dumps, containers)))
    input_dir = write_tables(tmp_path, service_polls=polls)

    applications_df = monitoring.application_metrics(spark, input_dir)
    assert_rows_equal(
        applications_df, [(1, "x", 4, 3, 75.0, 3600.5), (2, "x", 0, 0, 0.0, 0.0)]
    )
    assert_rows_equal(
        monitoring.query_job_metrics(spark, input_dir),
        [(1, "x", 5, 3, 1, 60.0, 300.05)],
    )
    assert_rows_equal(
        monitoring.container_metrics(spark, input_dir),
        [
            (1, "nginx", 2, 1.5, 0.5),
            (1, "minio", 3, 0.0, 0.0),
            (1, "spark", 3, 0.0, 0.0),
        ]
        + [(1, "airflow", None, 0.0, 0.0), (1, "dremio", None, 0.0, 0.0)],
    )


def test_hourly_storage_metrics(spark, tmp_path):
    objects = [
        lake_object("a", None, "Raw-Curated", 2**30, modified=2 * 3600),
        lake_object("b", None, "PROCESSED", 20 * 2**30, modified=2 * 3600 + 1),
        lake_object("c", None, "other", 2**40),
    ]
    input_dir = write_tables(tmp_path, lake_objects=objects)
    usage_df = monitoring.storage_metrics(spark, input_dir, as_of=at(3 * 3600), days=1)
    assert_rows_equal(
        usage_df.filter("read_speed > 0"),
        [
            (at(2 * 3600), 1.0, 0.0, 45.0, 22.5),
            (at(3 * 3600), 1.0, 20.0, 3000.0, 1500.0),
        ],
    )


def test_recent_runs_window_ends_at_reporting_time(spark, tmp_path):
    common_fields = {
        "experiment_id": "x",
        "dag_id": "d",
        "execution_date": at(0),
        "end_date": at(60),
    }
    runs = [
        common_fields | {"run_id": start, "state": state, "start_date": at(start)}
        for start, state in [
            (-60, "success"),
            (-7 * 86_400, "failed"),
            (0, "failed"),
            (9, "success"),
        ]
    ]
    metrics_df = monitoring.recent_run_metrics(
        spark, write_tables(tmp_path, dag_runs=runs), at(0)
    )
    assert_rows_equal(metrics_df, [("x", 2, 1, 50.0, 2.0)])


def test_health_status_changes_just_past_each_threshold(spark, tmp_path):
    healthy_readings = {
        "cpu_usage": "80%",
        "memory_usage": "15GB",
        "response_success": "70",
    }
    cases = {
        "SAUDÁVEL": {},
        "CPU CRÍTICO": {"cpu_usage": "80.000001", "memory_usage": "99"},
        "MEMÓRIA ALTA": {"memory_usage": "15.000001", "response_success": "0"},
        "PERFORMANCE BAIXA": {"response_success": "69.999999"},
        "COMPONENTES OFFLINE": {},
    }
    reports = [
        make_report(n, status, "NGINX", **healthy_readings | cases[status])
        for n, status in enumerate(cases)
    ]
    other_components = [
        (status, component)
        for status in cases
        for component in ("minio", "spark", "dremio")
    ]
    reports += [
        make_report(report_id, *pair)
        for report_id, pair in enumerate(other_components[:-1], start=10)
    ]
    health_df = monitoring.system_health_report(
        spark, write_tables(tmp_path, metric_reports=reports)
    )
    assert_rows_equal(
        health_df.select("experiment_id", "health_status"), zip(cases, cases)
    )


def test_upsert_preserves_ids_and_rewrites_only_affected_partitions(
    spark, tmp_path, out_dir
):
    def make_stored_metric(metric_id, name, seconds):
        key = {
            "experiment_id": "x",
            "component": "nginx",
            "collection_timestamp": at(seconds),
        }
        return key | {
            "id": metric_id,
            "metric_name": name,
            "metric_value": 1,
            "created_at": at(99),
        }

    input_dir = write_tables(
        tmp_path,
        metrics_collection=[
            make_stored_metric(1, "a", 0),
            make_stored_metric(2, "b", 0),
            make_stored_metric(3, "a", -86_400),
        ],
        metric_reports=[
            make_report(1, "x", "nginx", 6, a="2"),
            make_report(2, "x", "Nginx", 6, a="3.0000005s", b="n/a", c="1e2"),
            make_report(3, "x", "nginx", 5, a="4"),
        ],
    )
    first_run_df, second_run_df = (
        monitoring.upsert_metrics(spark, input_dir, out_dir) for _ in range(2)
    )
    assert_rows_equal(
        second_run_df.select("stored_id", "metric_name", "metric_value", "created_at"),
        [
            (1, "a", Decimal("3.000001"), at(6)),
            (2, "b", 1, at(99)),
            (3, "a", 1, at(99)),
            (None, "c", 100, at(6)),
        ],
    )
    assert len(set(first_run_df.inputFiles()) & set(second_run_df.inputFiles())) == 1


def test_load_audit_reports_every_type_of_data_loss(spark, tmp_path):
    oversized_bytes = 104_857_601
    message = m.frame_message(m.update())
    # The truncated and invalid bytes are synthetic test data.
    files = {
        "d/mixed.BIN": m.entity_state_pdu()
        + m.fire_pdu(1, 2)
        + m.build_pdu(200)
        + m.build_pdu(1, bytes(8))
        + b"tail",
        "d/clean.bin": m.entity_state_pdu(),
        "d/hidden.pb": message,
        "d/own/read.pb": message + m.framed(b"\xff") + message + bytes(9),
        "broken.pdf": b"%PDF-",
        "empty.pdf": b"",
        "long.pdf": m.build_pdf(*[m.build_pdf_page(b"x" * 20_000)] * 53, flate=True),
    }
    objects = [lake_object(key, content) for key, content in files.items()]
    objects += [
        lake_object(key, None, size=oversized_bytes)
        for key in ("d/own/huge.bin", "huge.pdf")
    ]
    metadata = metadata_file(
        "e", [row["object_key"] for row in objects] * 2, ["d", "d/", "d/own"]
    )
    input_dir = write_tables(
        tmp_path, lake_objects=objects, exercise_metadata=[metadata]
    )
    assert_rows_equal(
        loading.audit_load_losses(spark, input_dir),
        [
            ("e", "recording", "d/mixed.BIN", "damaged", 12 + 20 + 4, "bytes"),
            ("e", "recording", "d/mixed.BIN", "other_types", 96, "bytes"),
            ("e", "recording", "d/hidden.pb", "shadowed", len(message), "bytes"),
            ("e", "recording", "d/own/read.pb", "damaged", 5 + 9, "bytes"),
            ("e", "recording", "d/own/huge.bin", "oversized", oversized_bytes, "bytes"),
            ("e", "document", "huge.pdf", "oversized", oversized_bytes, "bytes"),
            ("e", "document", "broken.pdf", "unreadable", 5, "bytes"),
            ("e", "document", "long.pdf", "page_limit", 3, "pages"),
            ("e", "document", "long.pdf", "text_limit", 49, "characters"),
        ],
    )
