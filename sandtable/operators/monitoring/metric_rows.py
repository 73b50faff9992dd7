"""Build metric table rows from component reports, then validate and aggregate them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column
from sandtable.functions.text import strip, to_number
from sandtable.functions.times import floor_time, utc_date
from sandtable.operators.hints import with_pushdown_barrier
from sandtable.operators.monitoring.components import infer_unit

METRIC_KEY = ["experiment_id", "component", "collection_timestamp", "metric_name"]
METRIC_TYPE = "decimal(15,6)"

# Unit suffixes to strip from reported values, in removal order.
UNIT_SUFFIXES = ("%", "GB", "MB/s", "s")


def reading_value(raw: ColumnOrName) -> Column:
    """Parse a raw reading as ``METRIC_TYPE``; return null if it is non-numeric or overflows."""
    text = to_column(raw)
    for unit in UNIT_SUFFIXES:
        text = F.replace(text, F.lit(unit))
    magnitude = F.abs(to_number(text))
    # Range-check as a double first: casting extreme exponents to decimal would take minutes.
    bounded_text = F.when(magnitude < 1e-7, "0").when(magnitude < 1e10, strip(text))
    return bounded_text.try_cast(METRIC_TYPE)


def extract_numeric_readings(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and return one row per numeric reading, with its metric key and unit."""
    readings = (
        reports.distinct()
        .select("*", F.posexplode("readings").alias("place", "reading"))
        .filter(F.isnotnull("reading.metric_name"))
    )
    return (
        with_pushdown_barrier(
            readings, "metric_value", reading_value("reading.raw_value")
        )
        .filter(F.isnotnull("metric_value"))
        .select(
            "report_id",
            (F.col("place") + 1).alias("reading_no"),
            "experiment_id",
            F.lower("component").alias("component"),
            floor_time("collected_at", timedelta(milliseconds=1)).alias(
                "collection_timestamp"
            ),
            "reading.metric_name",
            "metric_value",
            infer_unit(F.lower("component"), "reading.metric_name").alias("unit"),
            "reported_at",
        )
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently reported reading per metric key, in the metric table schema."""
    row = F.struct("metric_value", "unit", F.col("reported_at").alias("created_at"))
    latest_row = F.max_by(row, F.struct("reported_at", "report_id", "reading_no"))
    return (
        readings.groupBy(*METRIC_KEY)
        .agg(latest_row.alias("row"))
        .select(*METRIC_KEY, "row.*")
    )


def melt(
    df: DataFrame, id_cols: Sequence[ColumnOrName], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric_name`` and ``metric_value`` rows."""
    return df.unpivot(list(id_cols), list(metric_cols), "metric_name", "metric_value")


def find_key_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the metric keys that would have duplicates after appending ``incoming``."""
    combined = stored.select(
        *METRIC_KEY, "metric_value", F.lit(True).alias("is_stored")
    ).union(incoming.select(*METRIC_KEY, "metric_value", F.lit(False)))
    return (
        combined.groupBy(*METRIC_KEY)
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("incoming_rows"),
            F.count_distinct("metric_value").alias("distinct_values"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
        .filter("stored_rows + incoming_rows > 1")
    )


def compute_daily_trends(stored: DataFrame) -> DataFrame:
    """Compute daily stats per series and the change in last value from the prior day with data."""
    series_key = ("experiment_id", "component", "metric_name")
    value = F.col("metric_value")
    daily_stats = (
        stored.filter(value.isNotNull())
        .groupBy(*series_key, utc_date("collection_timestamp").alias("metric_day"))
        .agg(
            F.count("*").alias("samples"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value).cast("double") / F.count("*")).alias("mean_value"),
            F.max_by(value, "collection_timestamp").alias("last_value"),
        )
    )
    prev_value = F.lag("last_value").over(
        Window.partitionBy(*series_key).orderBy("metric_day")
    )
    return daily_stats.withColumn("last_change", F.col("last_value") - prev_value)
