"""Tests with small inputs and hand-computed results for jobs that also have a SQL implementation."""

import json
import math
from datetime import date, datetime, timezone
from decimal import Decimal

from sandtable.plans import catalog, lake, monitoring
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    at,
    manifest_entry,
    lake_object,
    metadata_file,
    catalog_request,
    write_tables,
)
from tests.test_boundaries import make_polls, make_report

SECONDS_PER_DAY = 86_400


def named(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_metric(metric_id, value, seconds=0, experiment_id="x"):
    return {
        "id": metric_id,
        "experiment_id": experiment_id,
        "component": "spark",
        "collection_timestamp": at(seconds),
        "metric_name": "cpu_usage",
        "metric_value": None if value is None else Decimal(value),
        "unit": None,
        "created_at": None,
    }


def test_ready_exercise_requires_valid_metadata_with_documents_and_simulations(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        exercise_metadata=[
            metadata_file(
                "full", [{"size": 3}, {"size": 3}, {}], [{}], name="", id="other"
            ),
            metadata_file("half", ["a.pdf"], name="Half"),
            metadata_file(
                "cut", body='{"name": "Cut", "documents": [{}], "simulations": [{}]'
            ),
        ],
        manifest_entries=[
            manifest_entry(entry_no, "created", name)
            for entry_no, name in enumerate(
                ["full", "half", "full", "cut", "absent"], 1
            )
        ]
        + [manifest_entry(6, "processed", "full")],
    )
    columns = (
        "exercise_id",
        "readable",
        "name",
        "documents",
        "simulations",
        "document_bytes",
    )
    assert_rows_equal(
        catalog.read_exercise_metadata(spark, input_dir).select(*columns),
        [
            ("full", True, "", 3, 1, 6),
            ("half", True, "Half", 1, 0, 0),
            ("cut", False, *[None] * 4),
        ],
    )
    assert_rows_equal(
        catalog.list_ready_exercises(spark, input_dir),
        [(1, "full", 3, 1, False, 2), (3, "full", 3, 1, True, 2)],
    )


def test_request_validation_returns_first_error_or_exercise_id(spark, tmp_path):
    valid_request = catalog_request(
        1, 0, "create", origin="CA-SUL", simulation_type="viva", description="Alpha1 !"
    )
    requests = [
        valid_request,
        valid_request,
        catalog_request(2, 0, "create"),
        catalog_request(3, 0, "create", origin="ca-sul", simulation_type="other"),
        catalog_request(4, 0, "create", description="Alpha\n"),
        catalog_request(5, 0, "update", "a", origin="", description="a b"),
        catalog_request(6, 0, "delete", "a"),
    ]
    input_dir = write_tables(tmp_path, catalog_requests=requests)
    assert_rows_equal(
        catalog.validate_exercise_requests(spark, input_dir),
        [
            (1, "create", None, "CA-SUL-viva-Alpha1-2026-03-08"),
            (2, "create", None, "undefined-undefined--2026-03-08"),
            (3, "create", "Invalid origin. Use CA-SUL or CA-LESTE", None),
            (
                4,
                "create",
                "Invalid short description. Use only letters and numbers",
                None,
            ),
            (5, "update", None, "a"),
        ],
    )


def test_staging_folders_are_deleted_by_exact_name_match(spark, tmp_path):
    targets = ["a", "B", None]
    input_dir = write_tables(
        tmp_path,
        catalog_requests=[
            catalog_request(n, 0, "delete_staging", name)
            for n, name in enumerate(targets)
        ],
        lake_objects=[
            lake_object(f"staging/{key}", b"123")
            for key in ("a/1", "ab/1", "ab/2", "c")
        ],
        manifest_entries=[
            manifest_entry(1, "staging", "a"),
            manifest_entry(2, "staging", "b", origin="old"),
            manifest_entry(3, "staging", "b", origin="new", created_at="3"),
        ],
        exercise_metadata=[],
    )
    assert_rows_equal(
        catalog.delete_staging_folders(spark, input_dir),
        [("ab", 0, None, None, 2, 6), ("b", 2, "new", "3", 0, 0)],
    )


def test_truncated_session_metadata_is_not_partially_parsed(spark, tmp_path):
    metadata = {
        "sessionStart": "2026-03-08T05:00:00.000Z",
        "protoMsgs": 4,
        "protoFiles": ["1.pb"],
    }
    body = json.dumps(metadata).encode()
    objects = [
        lake_object("staging/a/session-metadata.json", body),
        lake_object("staging/b/session-metadata.json", body[:-1]),
        lake_object("staging/c/old-session-metadata.json", body),
    ]
    metadata_df = lake.read_session_metadata(
        spark, write_tables(tmp_path, lake_objects=objects)
    )
    assert_rows_equal(
        metadata_df.select(
            "session_folder", "readable", "session_start", "declared_messages", "files"
        ),
        [
            ("staging/a", True, at(0), 4, ["1.pb"]),
            ("staging/b", False, None, None, None),
        ],
    )


def test_access_metrics_at_status_and_response_time_boundaries(spark, tmp_path):
    responses = [(199, 1.0), (200, 0.0), (399, 60.0), (400, 3.0)]
    json_lines = [
        json.dumps({"status": status, "response_time": time})
        for status, time in responses
    ]
    lines = [("x", text) for text in [*json_lines, "noise", " "]] + [("idle", "")]
    rows = [(line_id, *line, at(0)) for line_id, line in enumerate(lines)]
    log_rows = named("line_id experiment_id log_line shipped_at", *rows)
    assert_rows_equal(
        monitoring.access_metrics(spark, write_tables(tmp_path, access_log=log_rows)),
        [("x", 5, 2, 40.0, 2, 2.0, 1.0, 3.0), ("idle", 0, 0, 0.0, 0, 0.0, None, None)],
    )


def test_backfill_counts_midnight_run_in_following_seven_days(spark, tmp_path):
    start = -5 * 3600
    outcomes = [
        ("success", 600),
        ("success", SECONDS_PER_DAY),
        ("success", 0),
        (None, 60),
    ]
    runs = named(
        "run_id experiment_id dag_id state execution_date start_date end_date",
        *[
            (n, "x", "d", state, at(0), at(start), at(start + duration))
            for n, (state, duration) in enumerate(outcomes)
        ],
    )
    assert_rows_equal(
        monitoring.run_metrics_backfill(spark, write_tables(tmp_path, dag_runs=runs)),
        [
            ("x", datetime(2026, 3, day, tzinfo=timezone.utc))
            + ((4, 3, 75.0, 10.0) if 9 <= day <= 15 else (0, 0, 0.0, 0.0))
            for day in range(3, 17)
        ],
    )


def test_cluster_capacity_requires_cores_and_alive_workers(spark, tmp_path):
    workers = [{"state": "ALIVE"}, {"state": "alive"}, {"state": "ALIVE"}]
    bodies = [json.dumps({"cores": cores, "workers": workers}) for cores in (4, -1)]
    input_dir = write_tables(
        tmp_path, service_polls=make_polls("cluster", *bodies, bodies[0][:-1])
    )
    assert_rows_equal(
        monitoring.cluster_capacity(spark, input_dir).drop("experiment_id"),
        [(1, 4, 3, 2, 400.0, 200.0), (2, -1, 3, 2, 0.0, 0.0), (3, 0, 0, 0, 0.0, 0.0)],
    )


def test_unpivot_assigns_units_and_duplicate_report_is_not_a_key_conflict(
    spark, tmp_path
):
    duplicate_report = make_report(
        1, "x", "Airflow", state="up", proexec_time="1.0000005s", read_speed="2e1 MB/s"
    )
    input_dir = write_tables(
        tmp_path,
        metric_reports=[
            duplicate_report,
            duplicate_report,
            make_report(2, "x", "spark", cpu_usage="7%"),
        ],
        metrics_collection=[make_metric(1, 5)],
    )
    columns = (
        "report_id",
        "reading_no",
        "component",
        "collection_timestamp",
        "metric_value",
        "unit",
    )
    assert_rows_equal(
        monitoring.unpivot_metric_reports(spark, input_dir).select(*columns),
        [
            (1, 2, "airflow", at(0), Decimal("1.000001"), "min"),
            (1, 3, "airflow", at(0), Decimal("20.000000"), "MB/s"),
            (2, 1, "spark", at(0), Decimal("7.000000"), "%"),
        ],
    )
    assert_rows_equal(
        monitoring.metric_key_conflicts(spark, input_dir),
        [("x", "spark", at(0), "cpu_usage", 1, 1, 2, Decimal(5), Decimal(7))],
    )


def test_probe_metrics_are_deleted_by_exact_experiment_id_match(spark, tmp_path):
    names = ["test_experiment", "Test_Experiment", "test_experiment "]
    rows = [
        make_metric(metric_id, None, metric_id * SECONDS_PER_DAY, name)
        for metric_id, name in enumerate(names)
    ]
    assert_rows_equal(
        monitoring.delete_probe_metrics(
            spark, write_tables(tmp_path, metrics_collection=rows)
        ),
        [tuple(row.values()) for row in rows[1:]],
    )


def test_daily_change_skips_days_without_values(spark, tmp_path):
    rows = [
        make_metric(1, 4),
        make_metric(2, 1, 60),
        make_metric(3, None, SECONDS_PER_DAY),
        make_metric(4, 6, 3 * SECONDS_PER_DAY - 5 * 3600),
    ]
    trends_df = monitoring.metric_daily_trends(
        spark, write_tables(tmp_path, metrics_collection=rows)
    )
    assert_rows_equal(
        trends_df.drop("experiment_id", "component", "metric_name"),
        [
            (date(2026, 3, 8), 2, 1, 4, 2.5, 1, None),
            (date(2026, 3, 11), 1, 6, 6, 6.0, 6, 5),
        ],
    )
