"""Tests for the versioned table store, the metric table and landed file sources."""

import json
import os
import shutil
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from sandtable.plans import catalog, lake, messages, monitoring
from sandtable.session import empty_table, create_literal_df
from sandtable.sources.inputs import read_table
from sandtable.sources.metric_table import MetricTable
from sandtable.sources.scratch import materialize, new_scratch_path, temporary
from sandtable.sources.store import Store
from sandtable.sources.warehouse import Warehouse
from sandtable.sources.workspace import Workspace
from tests.support import messages as m
from tests.support.compare import assert_rows_equal, get_physical_plan, to_tuples
from tests.support.faults import InjectedFailure
from tests.support.tables import (
    at,
    lake_object,
    write_files,
    metadata_file,
    write_tables,
)


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key int, value string")


def test_upserts_and_deletes_rewrite_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name]"))
    partition_expr = F.floor(F.col("key") / 10)
    with store.change() as version:
        version.upsert(
            "t",
            pairs(spark, (1, "a"), (2, "b"), (13, None), (-5, "x")),
            ["key"],
            partition_expr,
        )
    untouched_partition = store.latest().partitions("t")[1]
    with store.change() as version:
        stale_df = pairs(spark, (1, ""), (2, ""), (-5, ""))
        version.upsert("t", pairs(spark, (1, "c")), ["key"], partition_expr, stale_df)
        version.upsert("t", pairs(spark, (1, "d"), (4, "e")), ["key"], partition_expr)
    assert_rows_equal(store.read("t"), [(1, "d"), (13, None), (4, "e")])
    with store.change() as version:
        version.append("t", pairs(spark, (22, "f")))
        version.delete_where("t", F.col("value") == "e", partition_expr)
    unused_folders = store.unused_folders()
    assert len(unused_folders) == len(list(tmp_path.glob("*/t/*/part=*"))) - 3
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert_rows_equal(store.read("t"), [(1, "d"), (22, "f"), (13, None)])
    assert store.latest().partitions("t")[
        1
    ] == untouched_partition and "Join" not in get_physical_plan(store.read("t"))


def test_failed_or_conflicting_transaction_commits_nothing(spark, out_dir):
    store = Store(spark, out_dir)
    with pytest.raises(InjectedFailure), store.change() as version:
        version.replace("t", pairs(spark, (1, "stopped")))
        raise InjectedFailure
    assert not store.has("t")
    with pytest.raises(FileExistsError), store.change() as slow_writer:
        slow_writer.replace("t", pairs(spark, (1, "slow")))
        with store.change() as fast_writer:
            fast_writer.replace("t", pairs(spark, (1, "fast")))
    assert_rows_equal(store.read("t"), [(1, "fast")])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_scope_removes_only_its_own_results(spark):
    retained_df = materialize(spark.range(1))
    with temporary(spark):
        temp_file, *_ = materialize(spark.range(1)).inputFiles()
    assert retained_df.count() == 1 and not os.path.exists(
        temp_file.removeprefix("file:")
    )


def test_metric_collection_tolerates_broken_sources_and_is_idempotent(
    spark, tmp_path, out_dir
):
    log_lines = (
        b'{"status":200,"response_time":0.123456}\n{"status":500}\n{"status":500}\n'
    )
    cluster_body = json.dumps({"cores": 2, "workers": [{"state": "ALIVE"}]}).encode()
    # The run history is deliberately not Parquet, and the object store is missing.
    files = {"access_logs/a+b c/1.log": log_lines, "dag_runs.parquet": b"broken"}
    input_dir = write_files(
        tmp_path / "data", files | {"service_polls/a+b c/cluster/1.json": cluster_body}
    )
    os.utime(f"{input_dir}/service_polls/a+b c/cluster/1.json", (0, at(0).timestamp()))

    for _ in range(2):
        monitoring.collect_platform_metrics(spark, input_dir, out_dir, as_of=at(60))

    workspace = Workspace(spark, input_dir, out_dir)
    metrics_df = MetricTable(workspace).read()
    assert metrics_df.count() == 29
    assert dict(
        to_tuples(
            metrics_df.filter("metric_value > 0").select("metric_name", "metric_value")
        )
    ) == {
        "response_success": Decimal("33.33"),
        "response_time": Decimal("0.1235"),
        "read_speed": 100,
        "write_speed": 50,
        "avg_success_rate": Decimal("8.333333"),
        "active_components": 5,
    }
    health_df = workspace.store.read(monitoring.EXPERIMENT_HEALTH).select(
        "experiment_id", "health_status"
    )
    assert to_tuples(health_df) == [("a+b c", "PERFORMANCE BAIXA")]
    rows_before_retry = to_tuples(metrics_df)
    write_files(tmp_path / "data", {"access_log.parquet": b"broken"})
    retry_df = monitoring.collect_platform_metrics(
        spark, input_dir, out_dir, as_of=at(60)
    )
    assert retry_df.filter("component = 'nginx' AND metric_value > 0").isEmpty()
    assert_rows_equal(MetricTable(workspace).read(), rows_before_retry)
    failure_counts_df = (
        workspace.store.read(monitoring.COLLECTION_FAILURES).groupBy("source").count()
    )
    assert_rows_equal(
        failure_counts_df, [("dag_runs", 3), ("lake_objects", 3), ("access_log", 1)]
    )
    with pytest.raises(ValueError, match="unique"):
        MetricTable(workspace).upsert(metrics_df.union(metrics_df).drop("id"))


def test_missing_metric_table_is_logged(spark, tmp_path, caplog):
    assert monitoring.profile_metrics_table(spark, str(tmp_path)).isEmpty()
    assert "does not exist" in caplog.text


def test_directory_source_includes_empty_hidden_and_deeply_nested_files(
    spark, tmp_path
):
    files = {
        "exercises/e/simulations/s/t/session-pdus_1.bin": b"",
        "exercises/e/simulations/s/t/session-proto_1.pb": m.frame_message(m.update()),
        "exercises/e/documents/_plan.pdf": b"x",
        "staging/__1_2026-03-08/05-00.00/session-pdus_1.bin": m.entity_state_pdu(),
        ".a/b/c/d/e/f/g/h/i/.j.bin": m.entity_state_pdu(),
    }
    metadata = metadata_file("e", simulations=["exercises/e/simulations/s"])
    objects = [lake_object(key, content) for key, content in files.items()]
    table_dir = write_tables(
        tmp_path / "table", lake_objects=objects, exercise_metadata=[metadata]
    )
    files["exercises/e/exercise-metadata.json"] = metadata["body"].encode()
    write_files(tmp_path / "tree/objects/bronze", files)
    for job in (
        lake.file_inventory,
        catalog.simulation_dataset_kinds,
        messages.dis_frame_headers,
    ):
        assert_rows_equal(
            job(spark, str(tmp_path / "tree")), to_tuples(job(spark, table_dir))
        )


def test_job_does_not_open_unneeded_landed_files(spark, tmp_path):
    unneeded_files = {"objects/bronze/a/b.pdf": b"x", "objects/warehouse/a/b.bin": b"x"}
    input_dir = write_files(
        tmp_path / "a lake",
        {"objects/bronze/a/100% b+c.bin": m.entity_state_pdu(), **unneeded_files},
    )
    headers_df = messages.dis_frame_headers(spark, input_dir)
    for name in unneeded_files:
        Path(input_dir, name).unlink()
    assert to_tuples(headers_df.select("object_key")) == [("a/100% b+c.bin",)]


def test_namespace_cannot_be_reused_for_another_directory(spark, tmp_path):
    warehouse_dir = str(tmp_path / "the team's tables")
    Warehouse(spark, warehouse_dir, "taken")
    assert (
        Warehouse(spark, warehouse_dir, "taken")
        .sql("SELECT * FROM dis_messages")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "other"), "taken")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "run")


def test_health_totals_are_stored_as_metrics(spark, data_dir, out_dir):
    report_df = monitoring.system_health_report(spark, data_dir, out_dir)
    metrics_df = MetricTable(Workspace(spark, data_dir, out_dir)).read()
    totals_df = metrics_df.filter(
        "component = 'system_aggregate' AND created_at = collection_timestamp"
    )
    assert totals_df.count() == 5 * report_df.count()
    assert_rows_equal(
        totals_df.filter("metric_name = 'cpu_total'").selectExpr(
            "experiment_id", "collection_timestamp", "double(metric_value)"
        ),
        to_tuples(report_df.select("experiment_id", "cycle_at", "cpu_total")),
    )
