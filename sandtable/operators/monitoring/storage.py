"""Object store usage metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions.times import as_utc, floor_div, timestamp_literal, to_micros
from sandtable.operators.ordered import top_n_per_key

BYTES_PER_GB = 1024**3

# Bucket name keywords for each storage class; the first matching class is used.
STORAGE_CLASS_KEYWORDS = {
    "bronze": ("bronze", "raw", "landing"),
    "warehouse": ("warehouse", "processed", "curated"),
}

# Speed estimate parameters: MB/s per stored GB, its cap, and activity multipliers by UTC hour.
READ_SPEED_PER_GB = 150
MAX_READ_SPEED = 2000.0
ACTIVITY_BY_HOURS = {(8, 18): 1.5, (19, 23): 1.0, (0, 7): 0.3}

# Bucket size estimate parameters: how many keys to list, and how many of those to sample.
MAX_LISTED_KEYS = 50
MAX_SAMPLED_KEYS = 10


def _add_storage_class(objects: DataFrame) -> DataFrame:
    bucket = F.lower("bucket_name")
    matches = [
        F.when(bucket.rlike("|".join(keywords)), name)
        for name, keywords in STORAGE_CLASS_KEYWORDS.items()
    ]
    return objects.withColumn("storage_class", F.coalesce(*matches)).dropna(
        subset="storage_class"
    )


def compute_hourly_usage(
    objects: DataFrame, as_of: datetime, hours: int = 1
) -> DataFrame:
    """Compute exact gigabytes used per storage class, with estimated read and write speeds.

    Returns ``hours`` hourly snapshots ending at ``as_of``. Objects are pre-aggregated by the first
    snapshot that includes them, so the running sum covers at most ``hours`` rows per class.
    """
    micros_per_hour = to_micros(timedelta(hours=1))
    hours_ago = floor_div(
        to_micros(as_of) - F.unix_micros("modified_at"), micros_per_hour
    )
    hourly_increments = (
        objects.filter(F.col("modified_at") <= timestamp_literal(as_of))
        .groupBy("bucket_name", F.least(hours_ago, F.lit(hours - 1)).alias("hours_ago"))
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    hour_spine = objects.sparkSession.range(0, hours, 1, 1).select(
        F.explode(F.lit(list(STORAGE_CLASS_KEYWORDS))), "id", F.lit(0)
    )
    running_window = Window.partitionBy("storage_class").orderBy(F.desc("hours_ago"))
    usage = (
        _add_storage_class(hourly_increments)
        .select("storage_class", "hours_ago", "size_bytes")
        .union(hour_spine)
        .groupBy("storage_class", "hours_ago")
        .agg(
            (F.sum(F.sum("size_bytes")).over(running_window) / BYTES_PER_GB).alias(
                "gigabytes"
            )
        )
        .groupBy("hours_ago")
        .agg(
            *[
                F.sum(F.when(F.col("storage_class") == name, F.col("gigabytes"))).alias(
                    name
                )
                for name in STORAGE_CLASS_KEYWORDS
            ]
        )
    )
    hour_of_day = F.pmod(as_utc(as_of).hour - F.col("hours_ago"), F.lit(24))
    activity_factor = F.coalesce(
        *[
            F.when(hour_of_day.between(*hour_range), factor)
            for hour_range, factor in ACTIVITY_BY_HOURS.items()
        ]
    )
    base_speed = (F.col("bronze") + F.col("warehouse")) * READ_SPEED_PER_GB
    read_speed = F.least(base_speed, F.lit(MAX_READ_SPEED)) * activity_factor
    return usage.select(
        F.timestamp_micros(
            to_micros(as_of) - F.col("hours_ago") * micros_per_hour
        ).alias("as_of"),
        F.col("bronze").alias("bronze_storage_used"),
        F.col("warehouse").alias("warehouse_storage_used"),
        read_speed.alias("read_speed"),
        (read_speed / 2).alias("write_speed"),
    )


def compute_bucket_totals(objects: DataFrame) -> DataFrame:
    """Return the object count (``objects``) and total size (``bytes``) of each bucket."""
    return objects.groupBy("bucket_name").agg(
        F.count("*").alias("objects"), F.sum("size_bytes").alias("bytes")
    )


def estimate_bucket_sizes(objects: DataFrame) -> DataFrame:
    """Estimate each classified bucket's size from its first keys, alongside its exact size."""
    listed_objects = top_n_per_key(
        objects, ["bucket_name"], ["object_key"], MAX_LISTED_KEYS, "place"
    )
    sampled_size = F.when(F.col("place") <= MAX_SAMPLED_KEYS, F.col("size_bytes"))
    estimates = listed_objects.groupBy("bucket_name").agg(
        F.max("place").alias("listed_objects"),
        F.count(sampled_size).cast("int").alias("sampled_objects"),
        (F.avg(sampled_size) * F.count("*") / BYTES_PER_GB).alias("estimated_gb"),
    )
    return _add_storage_class(
        estimates.join(compute_bucket_totals(objects), "bucket_name")
    ).select(
        "bucket_name",
        "storage_class",
        "listed_objects",
        "sampled_objects",
        "estimated_gb",
        "objects",
        (F.col("bytes") / BYTES_PER_GB).alias("exact_gb"),
    )
