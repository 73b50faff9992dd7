"""Tests that the CLI options match the job parameters."""

from datetime import datetime

import pytest

from sandtable import cli
from sandtable.operators.limits import Limits


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_options_are_parsed_to_parameter_types():
    backfill_args = parse(
        "run-metrics-backfill --data-dir d --as-of 2026-03-01T10:00 --days 3"
    )
    assert (backfill_args.as_of, backfill_args.days) == (datetime(2026, 3, 1, 10), 3)
    assert parse("search-documents --data-dir d --terms a b").terms == ["a", "b"]
    assert (
        parse("close-encounters --data-dir d --max-distance-m 2.5").max_distance_m
        == 2.5
    )
    assert parse("reset-lake-layers --data-dir d --out-dir o").confirm is False
    assert parse("recording-to-tables --data-dir d --no-adopt").adopt is False
    ingest_args = parse(
        "ingest-pdf-documents --data-dir d --limits pages=9 --extractor builtins:list"
    )
    assert (ingest_args.limits, ingest_args.extractor) == (Limits(pages=9), list)
    assert parse("audit-load-losses --data-dir d --limits none").limits == Limits()


def test_collect_platform_metrics_requires_timestamp():
    with pytest.raises(SystemExit, match="2"):
        parse("collect-platform-metrics --data-dir d")


def test_help_lists_every_job():
    assert set(cli.JOBS) <= set(cli.build_parser().format_help().split())


def test_save_to_writes_result_as_parquet(spark, data_dir, tables, out_dir):
    assert (
        cli.main(["file-inventory", "--data-dir", data_dir, "--save-to", out_dir]) == 0
    )
    bronze_count = sum(row["bucket_name"] == "bronze" for row in tables["lake_objects"])
    assert spark.read.parquet(out_dir).count() == bronze_count
