"""Jobs that collect platform metrics and maintain the metric table."""

import logging
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions.times import epoch_day, timestamp_literal
from sandtable.operators.monitoring import (
    access_log,
    collection,
    health,
    metric_rows,
    polls,
    runs,
    storage,
)
from sandtable.operators.monitoring.metric_rows import METRIC_KEY
from sandtable.operators.profile import PROFILE_SCHEMA, profile_columns
from sandtable.plans import DEFAULT_AS_OF
from sandtable.session import run_concurrently, empty_table, create_literal_df
from sandtable.sources import metric_table
from sandtable.sources.inputs import has_table, read_table
from sandtable.sources.metric_table import MetricTable
from sandtable.sources.scratch import materialize
from sandtable.sources.workspace import Workspace, read_lake

log = logging.getLogger(__name__)

BACKFILL_DAYS = 14
EXPERIMENT_HEALTH = "experiment_health"
COLLECTION_FAILURES = "collection_failures"

# One lookup for each access pattern that the metric table layout is optimized for.
STANDARD_LOOKUPS = {
    "experiment_component": {"experiment_id": "trial_main", "component": "spark"},
    "period": {"since": datetime(2026, 3, 12), "until": datetime(2026, 3, 13)},
    "component_metric": {"component": "nginx", "metric_name": "response_time"},
    "experiment_period": {
        "experiment_id": "trial_main",
        "since": datetime(2026, 3, 5),
        "until": datetime(2026, 3, 12),
    },
}

_METRIC_COLLECTORS = {
    "access_log": collection.measure_access_log,
    "dag_runs": collection.measure_runs,
    "service_polls": collection.measure_polls,
    "lake_objects": collection.measure_objects,
}


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format proxy log lines into typed request rows."""
    return access_log.parse(read_table(spark, data_dir, "access_log"))


def access_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proxy success rate and trimmed response time over each experiment's full log."""
    return access_log.summarize(
        read_table(spark, data_dir, "access_log"), "experiment_id"
    )


def recent_access_metrics(
    spark: SparkSession, data_dir: str, lines: int = access_log.RECENT_LINES
) -> DataFrame:
    """Compute proxy health metrics from the most recent lines of each experiment's log."""
    return access_log.summarize_recent(read_table(spark, data_dir, "access_log"), lines)


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail response times for each service behind the proxy."""
    return access_log.compute_service_quantiles(
        read_table(spark, data_dir, "access_log")
    )


def run_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill the daily scheduler success rate and mean run time over the lookback window."""
    return runs.compute_lookback_metrics(
        read_table(spark, data_dir, "dag_runs"), as_of, days
    )


def latest_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each experiment's 100 most recent scheduler runs from the past week."""
    return runs.latest(read_table(spark, data_dir, "dag_runs"), as_of)


def recent_run_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute scheduler health metrics from each experiment's 100 most recent runs."""
    return runs.compute_recent_metrics(read_table(spark, data_dir, "dag_runs"), as_of)


def application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rate and mean duration of cluster applications from polled histories."""
    return polls.compute_application_metrics(
        read_table(spark, data_dir, "service_polls")
    )


def query_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, failure count and mean duration from polled SQL engine job lists."""
    return polls.compute_query_job_metrics(read_table(spark, data_dir, "service_polls"))


def cluster_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live workers and estimate read and write throughput from polled cluster status."""
    return polls.compute_cluster_capacity(read_table(spark, data_dir, "service_polls"))


def container_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory usage per component from container statistics with mixed units."""
    return polls.compute_container_metrics(
        read_table(spark, data_dir, "service_polls")
    ).drop("experiment_id")


def storage_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Compute the exact hourly size of the bronze and warehouse storage classes."""
    return storage.compute_hourly_usage(
        read_lake(spark, data_dir, out_dir), as_of, days * 24
    )


def storage_sample_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each bucket's size by sampling its first keys, and include the exact size."""
    return storage.estimate_bucket_sizes(read_lake(spark, data_dir, out_dir))


def _load_numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_rows.extract_numeric_readings(
        read_table(spark, data_dir, "metric_reports")
    )


def unpivot_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot component reports into numeric metric rows with units."""
    return _load_numeric_readings(spark, data_dir).drop("reported_at")


def metric_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the metric keys that would be duplicated by appending the new reports."""
    stored_df = read_table(spark, data_dir, metric_table.NAME)
    return metric_rows.find_key_conflicts(
        stored_df, _load_numeric_readings(spark, data_dir)
    )


def upsert_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the reported metrics on the metric key and return the updated metric table."""
    table = MetricTable(Workspace(spark, data_dir, out_dir))
    table.upsert(
        materialize(
            metric_rows.get_latest_readings(_load_numeric_readings(spark, data_dir))
        )
    )
    return table.read().selectExpr(
        *METRIC_KEY, "metric_value", "unit", "created_at", "id AS stored_id"
    )


def delete_probe_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the metric table's self-check: insert a probe row, then delete all probe rows."""
    table = MetricTable(Workspace(spark, data_dir, out_dir))
    table.self_check()
    return table.read()


def find_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    experiment_id: str | None = None,
    component: str | None = None,
    metric_name: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the stored metrics matching the given filters in the range ``[since, until)``."""
    table = MetricTable(Workspace(spark, data_dir, out_dir))
    table.create()
    return table.look_up(experiment_id, component, metric_name, since, until)


def lookup_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each of the ``STANDARD_LOOKUPS`` against the metric table and union the results."""
    run_lookup = partial(
        find_metrics, spark, data_dir, Workspace(spark, data_dir, out_dir).store.path
    )
    result_dfs = [
        run_lookup(**filters).select(F.lit(name).alias("lookup_name"), "*")
        for name, filters in STANDARD_LOOKUPS.items()
    ]
    return reduce(DataFrame.union, result_dfs)


def _load_stored_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame | None:
    store = Workspace(spark, data_dir, out_dir).store
    if store.has(metric_table.NAME):
        return store.read(metric_table.NAME)
    if has_table(spark, data_dir, metric_table.NAME):
        return read_table(spark, data_dir, metric_table.NAME)
    return None


def profile_metrics_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return null and distinct counts per metric table column, or no rows if it doesn't exist."""
    stored_df = _load_stored_metrics(spark, data_dir, out_dir)
    if stored_df is None:
        log.warning("the table %s does not exist", metric_table.NAME)
        return empty_table(spark, PROFILE_SCHEMA)
    return profile_columns(stored_df)


def metric_daily_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily aggregates and the change in every stored metric, for dashboards."""
    stored_df = _load_stored_metrics(spark, data_dir, out_dir)
    if stored_df is None:
        raise LookupError(f"the table {metric_table.NAME} does not exist")
    return metric_rows.compute_daily_trends(stored_df)


def system_health_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return system totals and health status per cycle, and upsert the totals as metrics."""
    cycle_values_df = health.get_latest_cycle_values(
        read_table(spark, data_dir, "metric_reports")
    )
    report_df = materialize(
        health.compute_system_totals(cycle_values_df, ["experiment_id", "cycle_at"])
    )
    metrics_df = collection.build_system_metric_rows(
        report_df, "experiment_id", "cycle_at"
    )
    metrics_df = collection.to_metric_table_rows(
        metrics_df.withColumnRenamed("cycle_at", "collection_timestamp")
    )
    MetricTable(Workspace(spark, data_dir, out_dir)).upsert(metrics_df)
    return report_df


def collect_platform_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Collect metrics for all five components, add system totals, and upsert the metric table.

    An unreadable source is recorded in the ``collection_failures`` table, and the other sources
    are still collected. Its metrics default to 0, but neither those placeholders nor the totals
    overwrite stored values. Each experiment's health status is written to ``experiment_health``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    failures = {}

    def collect_source_metrics(source: str) -> DataFrame:
        try:
            source_df = (
                workspace.listing()
                if source == "lake_objects"
                else workspace.input(source)
            )
            return materialize(_METRIC_COLLECTORS[source](source_df, as_of))
        except (PySparkException, Py4JJavaError) as error:
            log.exception("could not measure %s", source)
            failures[source] = str(error).partition("\n")[0]
            return empty_table(spark, collection.MEASUREMENT_SCHEMA)

    metrics_by_source = run_concurrently(
        spark,
        {
            source: partial(collect_source_metrics, source)
            for source in _METRIC_COLLECTORS
        },
    )
    component_metrics_df = materialize(
        collection.fill_missing_metrics(
            reduce(DataFrame.unionByName, metrics_by_source.values())
        )
    )
    totals_df = health.compute_system_totals(component_metrics_df, ["experiment_id"])
    metrics_df = component_metrics_df.unionByName(
        collection.build_system_metric_rows(totals_df, "experiment_id")
    )
    metrics_df = materialize(collection.add_timestamp_and_unit(metrics_df, as_of))

    is_placeholder = collection.depends_on_sources(failures) if failures else None
    MetricTable(workspace).upsert(
        collection.to_metric_table_rows(metrics_df), is_placeholder
    )
    with workspace.store.change() as version:
        key_cols, health_df = ["experiment_id", "as_of"], totals_df.withColumn(
            "as_of", timestamp_literal(as_of)
        )
        if failures:
            failures_df = create_literal_df(
                spark, sorted(failures.items()), "source string, error string"
            )
            version.append(
                COLLECTION_FAILURES,
                failures_df.withColumn("as_of", timestamp_literal(as_of)),
            )
            if version.has(EXPERIMENT_HEALTH):
                health_df = health_df.join(
                    version.read(EXPERIMENT_HEALTH), key_cols, "left_anti"
                )
        version.upsert(EXPERIMENT_HEALTH, health_df, key_cols, epoch_day("as_of"))
    return metrics_df
