"""Metrics computed from the scheduler's run history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import fill_null, safe_percent, safe_divide
from sandtable.functions.times import (
    MICROS_PER_DAY,
    floor_div,
    timestamp_literal,
    to_micros,
    seconds_between,
)
from sandtable.operators.monitoring.components import LOOKBACK
from sandtable.operators.ordered import top_n_per_key

MAX_RUN_MINUTES = 1440
RECENT_RUNS_LIMIT = 100


def _is_successful() -> Column:
    return F.col("state") == "success"


def _run_duration_minutes() -> Column:
    """Return the run duration in minutes, or null if unsuccessful or out of range."""
    minutes = seconds_between("start_date", "end_date") / 60
    return F.when(
        _is_successful() & (minutes > 0) & (minutes < MAX_RUN_MINUTES), minutes
    )


def compute_lookback_metrics(
    runs: DataFrame, as_of: datetime, days: int = 1
) -> DataFrame:
    """Compute success rate and mean duration in minutes over the lookback window.

    Returns ``days`` daily snapshots ending at ``as_of``. Runs are pre-aggregated by day, so only
    the daily totals are replicated for each snapshot.
    """
    day_offset = floor_div(
        F.unix_micros("start_date") - to_micros(as_of), MICROS_PER_DAY
    )
    daily_totals = runs.groupBy("experiment_id", day_offset.alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(_is_successful()).alias("successes"),
        F.count(_run_duration_minutes()).alias("timed"),
        F.sum(_run_duration_minutes()).alias("minutes"),
    )
    report_day = F.col("report_day")
    in_lookback = F.col("day").between(report_day - LOOKBACK.days, report_day - 1)

    def sum_lookback(col_name: str) -> Column:
        return F.sum(F.when(in_lookback, F.col(col_name)).otherwise(0))

    report_time = F.timestamp_micros(report_day * MICROS_PER_DAY + to_micros(as_of))
    return (
        daily_totals.withColumn(
            "report_day", F.explode(F.sequence(F.lit(1 - days), F.lit(0)))
        )
        .groupBy("experiment_id", report_time.alias("as_of"))
        .agg(
            sum_lookback("runs").alias("runs"),
            sum_lookback("successes").alias("successful_runs"),
            safe_percent(sum_lookback("successes"), sum_lookback("runs")).alias(
                "proexec_success"
            ),
            safe_divide(sum_lookback("minutes"), sum_lookback("timed")).alias(
                "proexec_time"
            ),
        )
    )


def compute_recent_metrics(
    runs: DataFrame, as_of: datetime, limit: int = RECENT_RUNS_LIMIT
) -> DataFrame:
    """Compute success rate and mean duration of each experiment's latest runs before ``as_of``."""
    return (
        latest(
            runs.filter(F.col("start_date") < timestamp_literal(as_of)), as_of, limit
        )
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(_is_successful()).alias("successful_runs"),
            safe_percent(F.count_if(_is_successful()), F.count("*")).alias(
                "proexec_success"
            ),
            fill_null(F.avg("duration_minutes"), 0.0).alias("proexec_time"),
        )
    )


def latest(
    runs: DataFrame, as_of: datetime, limit: int = RECENT_RUNS_LIMIT
) -> DataFrame:
    """Return each experiment's latest ``limit`` runs started in or after the lookback window."""
    candidates = runs.filter(F.col("start_date") >= timestamp_literal(as_of - LOOKBACK))
    newest_first = [F.desc("start_date"), F.desc("run_id")]
    return top_n_per_key(
        candidates, ["experiment_id"], newest_first, limit, "run_rank"
    ).select(
        "experiment_id",
        "run_rank",
        "run_id",
        "dag_id",
        "state",
        "start_date",
        _run_duration_minutes().alias("duration_minutes"),
    )
