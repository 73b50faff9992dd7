"""Metrics from monitoring endpoint responses, computed per poll without a shuffle.

A missing, truncated or non-JSON body is treated as an empty response and never raises an error.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import strict_json
from sandtable.functions.columns import (
    ColumnOrName,
    fill_null,
    safe_percent,
    safe_divide,
)
from sandtable.functions.text import null_if_empty, to_number
from sandtable.functions.times import timestamp_literal, to_micros
from sandtable.operators.monitoring.components import COMPONENTS, LOOKBACK

APPLICATIONS = "applications"
JOBS = "jobs"
CLUSTER = "cluster"
CONTAINERS = "containers"

# Valid duration ranges in milliseconds (inclusive).
APPLICATION_DURATION_RANGE_MS = (1_000, 7_200_000)
QUERY_DURATION_RANGE_MS = (100, 600_000)

# Estimated MB/s per core and live worker.
READ_SPEED_FACTOR = 50.0
WRITE_SPEED_FACTOR = 25.0

# Pairs of (memory unit regex, units per gigabyte).
MEMORY_UNITS = (("Gi?B", 1), ("Mi?B", 1024), ("Ki?B", 1024 * 1024))

_GMT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?GMT\z"


def latest(polls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest poll per experiment and endpoint up to ``as_of``, even if it is invalid."""
    latest_poll = F.max_by(
        F.struct("poll_id", "polled_at", "body"), F.struct("polled_at", "poll_id")
    )
    return (
        polls.filter(F.col("polled_at") <= timestamp_literal(as_of))
        .groupBy("experiment_id", "endpoint")
        .agg(latest_poll.alias("last"))
        .select("experiment_id", "endpoint", "last.*")
    )


def _filter_by_endpoint(polls: DataFrame, endpoint: str) -> DataFrame:
    return polls.filter(F.col("endpoint") == endpoint)


def _count(items: ColumnOrName) -> Column:
    return fill_null(F.array_size(items), 0).cast("bigint")


def _in_lookback(start_ms: Column) -> Column:
    return start_ms >= (F.unix_micros("polled_at") - to_micros(LOOKBACK)) / 1000


def _mean_seconds(durations_ms: Column, valid_range: tuple[int, int]) -> Column:
    valid_ms = F.filter(durations_ms, lambda ms: ms.between(*valid_range))
    return safe_divide(
        F.aggregate(valid_ms, F.lit(0.0), lambda acc, ms: acc + ms) / 1000,
        _count(valid_ms),
    )


def _parse_epoch_ms(raw_time: Column) -> Column:
    """Parse a numeric string or a GMT timestamp string into epoch milliseconds."""
    gmt_ms = F.when(
        raw_time.rlike(_GMT_TIMESTAMP_PATTERN),
        F.unix_millis(raw_time.try_cast("timestamp")),
    )
    return F.when(raw_time.endswith("GMT"), gmt_ms).otherwise(to_number(raw_time))


def compute_application_metrics(polls: DataFrame) -> DataFrame:
    """Compute the completion rate and mean duration of recent cluster applications per poll.

    The lookback filter uses an application's first attempt; completion uses its last attempt.
    """
    schema = (
        "attempts:array<struct<startTime:string, endTime:string, completed:boolean>>"
    )
    attempts_by_app = strict_json.parse_array("body", schema)["attempts"]
    recent_apps = F.filter(
        attempts_by_app,
        lambda attempts: _in_lookback(_parse_epoch_ms(F.get(attempts, 0)["startTime"])),
    )
    last_attempts = F.transform("recent", lambda attempts: F.element_at(attempts, -1))
    durations = F.transform(
        "done",
        lambda a: _parse_epoch_ms(a["endTime"]) - _parse_epoch_ms(a["startTime"]),
    )
    return (
        _filter_by_endpoint(polls, APPLICATIONS)
        .withColumn("recent", recent_apps)
        .withColumn(
            "done", F.filter(last_attempts, lambda attempt: attempt["completed"])
        )
        .select(
            "poll_id",
            "experiment_id",
            _count("recent").alias("applications"),
            _count("done").alias("completed"),
            safe_percent(_count("done"), _count("recent")).alias("proexecjob_success"),
            _mean_seconds(durations, APPLICATION_DURATION_RANGE_MS).alias(
                "proexec_job_time"
            ),
        )
    )


def compute_query_job_metrics(polls: DataFrame) -> DataFrame:
    """Compute job counts, success rate and mean duration of recent SQL engine jobs per poll."""
    schema = "jobs:array<struct<jobState:string, startTime:double, endTime:double>>"
    jobs = strict_json.parse_object("body", schema)["jobs"]

    def filter_by_state(*states: str) -> Column:
        return F.filter("recent", lambda job: F.upper(job["jobState"]).isin(*states))

    durations = F.transform("done", lambda job: job["endTime"] - job["startTime"])
    return (
        _filter_by_endpoint(polls, JOBS)
        .withColumn(
            "recent", F.filter(jobs, lambda job: _in_lookback(job["startTime"]))
        )
        .withColumn("done", filter_by_state("COMPLETED"))
        .select(
            "poll_id",
            "experiment_id",
            _count("recent").alias("jobs"),
            _count("done").alias("completed"),
            _count(filter_by_state("FAILED", "CANCELLED")).alias("failed"),
            safe_percent(_count("done"), _count("recent")).alias("query_success"),
            _mean_seconds(durations, QUERY_DURATION_RANGE_MS).alias("query_time"),
        )
    )


def compute_cluster_capacity(polls: DataFrame) -> DataFrame:
    """Return core and worker counts per poll, with read and write speeds estimated from them."""
    status = strict_json.parse_object(
        "body", "cores:int, workers:array<struct<state:string>>"
    )
    alive_workers = F.filter(
        "status.workers", lambda worker: worker["state"] == "ALIVE"
    )
    capacity = F.greatest("cores", F.lit(0)).cast("double") * F.col("alive_workers")
    return (
        _filter_by_endpoint(polls, CLUSTER)
        .withColumn("status", status)
        .select(
            "poll_id",
            "experiment_id",
            fill_null("status.cores", 0).alias("cores"),
            _count("status.workers").cast("int").alias("workers"),
            _count(alive_workers).cast("int").alias("alive_workers"),
        )
        .withColumn("read_speed", capacity * READ_SPEED_FACTOR)
        .withColumn("write_speed", capacity * WRITE_SPEED_FACTOR)
    )


def _parse_container_usage(line: Column, index: Column) -> Column:
    """Extract CPU and memory from a stats line. Missing values are 0; malformed numbers are null."""
    cpu_text = null_if_empty(F.replace(line["CPUPerc"], F.lit("%")))
    memory_text = F.substring_index(line["MemUsage"], " / ", 1)
    memory_amount = to_number(F.regexp_replace(memory_text, r"[^\d.]", ""))
    memory_gb = F.when(memory_text.isNull(), 0.0)
    for unit_pattern, units_per_gb in MEMORY_UNITS:
        memory_gb = memory_gb.when(
            memory_text.rlike(unit_pattern), memory_amount / units_per_gb
        )
    return F.struct(
        F.lower(F.concat_ws("\n", line["Container"], line["Name"])).alias("names"),
        (index + 1).alias("line_no"),
        F.when(cpu_text.isNull(), 0.0).otherwise(to_number(cpu_text)).alias("cpu"),
        memory_gb.otherwise(0.0).alias("memory"),
    )


def compute_container_metrics(polls: DataFrame) -> DataFrame:
    """Return CPU and memory usage per poll and component, from the first valid matching line."""
    schema = "Container:string, Name:string, CPUPerc:string, MemUsage:string"
    lines = F.transform(
        F.split("body", "\n"), lambda line: strict_json.parse_object(line, schema)
    )

    def matches_component(usage: Column) -> Column:
        is_valid = usage["cpu"].isNotNull() & usage["memory"].isNotNull()
        return is_valid & usage["names"].contains(F.col("component"))

    return (
        _filter_by_endpoint(polls, CONTAINERS)
        .withColumn("usages", F.transform(lines, _parse_container_usage))
        .withColumn("component", F.explode(F.lit(list(COMPONENTS))))
        .withColumn("usage", F.get(F.filter("usages", matches_component), 0))
        .select(
            "poll_id",
            "experiment_id",
            "component",
            "usage.line_no",
            fill_null("usage.cpu", 0.0).alias("cpu_usage"),
            fill_null("usage.memory", 0.0).alias("memory_usage"),
        )
    )
