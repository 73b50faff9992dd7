"""System-wide metric totals and the health status derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import last_non_null, fill_null, safe_divide
from sandtable.operators.monitoring.components import (
    COMPONENTS,
    CONTAINER_METRICS,
    OBJECT_STORE,
    STORAGE_METRICS,
    SUCCESS_METRICS,
)
from sandtable.operators.monitoring.metric_rows import reading_value

MAX_CPU_PERCENT = 80
MAX_MEMORY_GB = 15
MIN_SUCCESS_PERCENT = 70
MIN_ACTIVE_COMPONENTS = 4

# Health statuses, in descending order of severity.
CPU_CRITICAL = "CPU CRÍTICO"
MEMORY_HIGH = "MEMÓRIA ALTA"
PERFORMANCE_LOW = "PERFORMANCE BAIXA"
COMPONENTS_OFFLINE = "COMPONENTES OFFLINE"
HEALTHY = "SAUDÁVEL"


def get_latest_cycle_values(reports: DataFrame) -> DataFrame:
    """Return the metric values from each component's latest report in each cycle.

    A report with no valid readings still produces a row, since it shows the component is active.
    """
    report_key = ("experiment_id", "cycle_at", "component")
    latest_reports = (
        reports.withColumn("component", F.lower("component"))
        .filter(F.col("component").isin(*COMPONENTS))
        .groupBy(*report_key)
        .agg(
            F.max_by("readings", F.struct("reported_at", "report_id")).alias("readings")
        )
    )
    metric_name = F.col("reading.metric_name")
    is_tracked = metric_name.isin(
        *CONTAINER_METRICS, *STORAGE_METRICS, *SUCCESS_METRICS.values()
    )
    return (
        latest_reports.select(
            *report_key, F.posexplode_outer("readings").alias("place", "reading")
        )
        .withColumn("value", F.when(is_tracked, reading_value("reading.raw_value")))
        .groupBy(*report_key, F.when(is_tracked, metric_name).alias("metric_name"))
        .agg(last_non_null("value", "place").alias("metric_value"))
    )


def compute_system_totals(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``component``, ``metric_name``, ``metric_value`` rows into totals and a status.

    Thresholds are checked before the cast to double, so decimal inputs are compared exactly.
    """
    component = F.col("component")
    metric_name = F.col("metric_name")
    success_metric = F.coalesce(
        *[F.when(component == c, m) for c, m in SUCCESS_METRICS.items()]
    )

    def value_if(condition: Column) -> Column:
        return F.when(condition, F.col("metric_value"))

    is_storage = (component == OBJECT_STORE) & metric_name.isin(*STORAGE_METRICS)
    totals = metrics.groupBy(*group_cols).agg(
        fill_null(F.sum(value_if(metric_name == "cpu_usage")), 0).alias("cpu"),
        fill_null(F.sum(value_if(metric_name == "memory_usage")), 0).alias("memory"),
        fill_null(F.sum(value_if(is_storage)), 0).alias("storage"),
        fill_null(F.sum(value_if(metric_name == success_metric)), 0).alias("success"),
        F.count(value_if(metric_name == success_metric)).alias("rates"),
        F.size(F.collect_set(component)).alias("active_components"),
    )
    status = (
        F.when(F.col("cpu") > MAX_CPU_PERCENT, CPU_CRITICAL)
        .when(F.col("memory") > MAX_MEMORY_GB, MEMORY_HIGH)
        .when(
            F.col("success") < MIN_SUCCESS_PERCENT * F.greatest("rates", F.lit(1)),
            PERFORMANCE_LOW,
        )
        .when(F.col("active_components") < MIN_ACTIVE_COMPONENTS, COMPONENTS_OFFLINE)
        .otherwise(HEALTHY)
    )
    return totals.select(
        *group_cols,
        F.col("cpu").cast("double").alias("cpu_total"),
        F.col("memory").cast("double").alias("memory_total"),
        F.col("storage").cast("double").alias("storage_total"),
        safe_divide(F.col("success").cast("double"), "rates").alias("avg_success_rate"),
        "active_components",
        status.alias("health_status"),
    )
