"""Definitions of the monitored components, their metrics and the rules they share."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column

LOOKBACK = timedelta(days=7)

# Component names as they appear in container names and in the metric table.
PROXY = "nginx"
SCHEDULER = "airflow"
OBJECT_STORE = "minio"
CLUSTER = "spark"
SQL_ENGINE = "dremio"
COMPONENTS = (PROXY, SCHEDULER, OBJECT_STORE, CLUSTER, SQL_ENGINE)
SYSTEM_COMPONENT = "system_aggregate"

# Metrics common to all containers, followed by component-specific and system-wide metrics.
CONTAINER_METRICS = ("cpu_usage", "memory_usage")
STORAGE_METRICS = ("bronze_storage_used", "warehouse_storage_used")
METRICS_BY_COMPONENT = {
    PROXY: ("response_success", "response_time"),
    SCHEDULER: ("proexec_success", "proexec_time"),
    OBJECT_STORE: (*STORAGE_METRICS, "read_speed", "write_speed"),
    CLUSTER: ("read_speed", "write_speed", "proexecjob_success", "proexec_job_time"),
    SQL_ENGINE: ("query_success", "query_time"),
}
SYSTEM_METRICS = (
    "cpu_total",
    "memory_total",
    "storage_total",
    "avg_success_rate",
    "active_components",
)
SUCCESS_METRICS = {
    PROXY: "response_success",
    SCHEDULER: "proexec_success",
    CLUSTER: "proexecjob_success",
    SQL_ENGINE: "query_success",
}


def infer_unit(component: ColumnOrName, metric_name: ColumnOrName) -> Column:
    """Infer a metric's unit from its name, using the first matching rule."""
    name_contains = to_column(metric_name).contains
    return (
        F.when(name_contains("cpu") & name_contains("usage"), "%")
        .when(name_contains("memory") & name_contains("usage"), "GB")
        .when(name_contains("speed"), "MB/s")
        .when(
            name_contains("proexec_time") & (to_column(component) == SCHEDULER), "min"
        )
        .when(name_contains("time"), "s")
        .when(name_contains("success") | name_contains("rate"), "%")
        .when(name_contains("storage"), "GB")
        .otherwise("")
    )
