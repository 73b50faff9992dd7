"""Collect a snapshot of all platform metrics.

Each source independently produces rows of ``MEASUREMENT_SCHEMA``. ``fill_missing_metrics`` then
fills the gaps, so the snapshot has the same set of metrics regardless of which sources responded.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.times import timestamp_literal
from sandtable.operators.monitoring import access_log, polls, runs, storage
from sandtable.operators.monitoring.components import (
    CLUSTER,
    CONTAINER_METRICS,
    OBJECT_STORE,
    METRICS_BY_COMPONENT,
    PROXY,
    SCHEDULER,
    SQL_ENGINE,
    STORAGE_METRICS,
    SYSTEM_COMPONENT,
    SYSTEM_METRICS,
    infer_unit,
)
from sandtable.operators.monitoring.metric_rows import METRIC_TYPE, melt

# A null ``experiment_id`` marks a measurement that applies to all experiments.
MEASUREMENT_SCHEMA = """
    experiment_id string, component string, metric_name string, metric_value double"""

# Number of decimal places that stored metrics are rounded to.
DEFAULT_DECIMAL_PLACES = 2
METRICS_BY_DECIMAL_PLACES = {
    3: ("memory_usage", "query_time"),
    4: ("response_time",),
    6: (*STORAGE_METRICS, *SYSTEM_METRICS),
}


def _to_metric_rows(
    wide_df: DataFrame, component: str, metrics: Sequence[str] = ()
) -> DataFrame:
    labelled_df = wide_df.withColumn("component", F.lit(component))
    return melt(
        labelled_df,
        ["experiment_id", "component"],
        metrics or METRICS_BY_COMPONENT[component],
    )


def measure_access_log(log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the proxy's metrics over its entire log, ignoring ``as_of``."""
    return _to_metric_rows(access_log.summarize(log, "experiment_id"), PROXY)


def measure_runs(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the scheduler's metrics from its run history."""
    return _to_metric_rows(runs.compute_lookback_metrics(history, as_of), SCHEDULER)


def measure_objects(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the object store's metrics, which are shared by all experiments."""
    usage_df = storage.compute_hourly_usage(objects, as_of)
    return _to_metric_rows(
        usage_df.withColumn("experiment_id", F.lit(None).cast("string")), OBJECT_STORE
    )


def measure_polls(answers: DataFrame, as_of: datetime) -> DataFrame:
    """Compute metrics from the latest polls, plus a placeholder row for each polled experiment."""
    latest_polls_df = polls.latest(answers, as_of)
    metric_dfs = [
        _to_metric_rows(
            polls.compute_cluster_capacity(latest_polls_df),
            CLUSTER,
            ["read_speed", "write_speed"],
        ),
        _to_metric_rows(
            polls.compute_application_metrics(latest_polls_df),
            CLUSTER,
            ["proexecjob_success", "proexec_job_time"],
        ),
        _to_metric_rows(polls.compute_query_job_metrics(latest_polls_df), SQL_ENGINE),
        melt(
            polls.compute_container_metrics(latest_polls_df),
            ["experiment_id", "component"],
            CONTAINER_METRICS,
        ),
    ]
    experiments_df = answers.select("experiment_id").distinct()
    return reduce(DataFrame.union, metric_dfs).unionByName(
        experiments_df, allowMissingColumns=True
    )


def depends_on_sources(source_tables: Collection[str]) -> Column:
    """Return whether a metric row depends on any of these tables. System totals always match."""
    component = F.col("component")
    source_table = (
        F.when(F.col("metric_name").isin(*CONTAINER_METRICS), "service_polls")
        .when(component == PROXY, "access_log")
        .when(component == SCHEDULER, "dag_runs")
        .when(component == OBJECT_STORE, "lake_objects")
        .otherwise("service_polls")
    )
    return source_table.isin(*source_tables) | (component == SYSTEM_COMPONENT)


def fill_missing_metrics(measurements_df: DataFrame) -> DataFrame:
    """Return every component metric for each observed experiment, filling missing values with 0."""
    metric_key = F.concat_ws("/", "component", "metric_name")
    entries = F.collect_list(
        F.when(F.isnotnull("metric_name"), F.struct(metric_key, "metric_value"))
    )
    metric_map = F.map_from_entries(entries)
    shared_metrics = (
        measurements_df.filter(F.isnull("experiment_id")).agg(metric_map).scalar()
    )
    expected_metrics = [
        F.struct(F.lit(component).alias("component"), F.lit(name).alias("metric_name"))
        for component, component_metrics in METRICS_BY_COMPONENT.items()
        for name in (*component_metrics, *CONTAINER_METRICS)
    ]
    value = F.coalesce(
        F.try_element_at("own", metric_key),
        F.try_element_at("shared", metric_key),
        F.lit(0.0),
    )
    return (
        measurements_df.filter(F.isnotnull("experiment_id"))
        .groupBy("experiment_id")
        .agg(metric_map.alias("own"))
        .select(
            "*", shared_metrics.alias("shared"), F.inline(F.array(*expected_metrics))
        )
        .select(
            "experiment_id", "component", "metric_name", value.alias("metric_value")
        )
    )


def build_system_metric_rows(totals_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot system totals into metric rows under ``SYSTEM_COMPONENT``."""
    return melt(
        totals_df.withColumn("component", F.lit(SYSTEM_COMPONENT)),
        [*id_cols, "component"],
        SYSTEM_METRICS,
    )


def add_timestamp_and_unit(metrics_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the collection timestamp and unit to each metric row."""
    return metrics_df.select(
        "experiment_id",
        "component",
        "metric_name",
        timestamp_literal(as_of).alias("collection_timestamp"),
        "metric_value",
        infer_unit("component", "metric_name").alias("unit"),
    )


def to_metric_table_rows(metrics_df: DataFrame) -> DataFrame:
    """Convert rows to the metric table's format, with ``created_at`` set to the collection time."""
    rounding_overrides = [
        F.when(
            F.col("metric_name").isin(*metric_names),
            F.round("metric_value", decimal_places),
        )
        for decimal_places, metric_names in METRICS_BY_DECIMAL_PLACES.items()
    ]
    rounded_value = F.coalesce(
        *rounding_overrides, F.round("metric_value", DEFAULT_DECIMAL_PLACES)
    )
    return metrics_df.withColumns(
        {
            "metric_value": rounded_value.try_cast(METRIC_TYPE),
            "unit": infer_unit("component", "metric_name"),
            "created_at": F.col("collection_timestamp"),
        }
    )
