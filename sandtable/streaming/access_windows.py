"""Streaming aggregation of the proxy's success rate and response time per collection interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions.times import epoch_day
from sandtable.operators.monitoring import access_log
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store, Version
from sandtable.streaming import runner

COLLECTION_INTERVAL = "20 minutes"
WINDOWS_TABLE = "access_windows"

_SCHEMA = """
    experiment_id string, window_start timestamp, requests bigint, response_success double,
    response_time double"""


def start(
    log_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    lateness: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that upserts the windows updated by each micro-batch.

    The state holds five numbers per experiment and window. By default it never expires, so all
    late log lines are counted. A ``lateness`` such as ``7 days`` sets a watermark that evicts the
    state of older windows.
    """
    if lateness:
        log_df = log_df.withWatermark("shipped_at", lateness)
    windows_df = (
        access_log.summarize(
            log_df, "experiment_id", F.window("shipped_at", COLLECTION_INTERVAL)
        )
        .filter("requests > 0")
        .selectExpr(
            "experiment_id",
            "window.start AS window_start",
            "requests",
            "response_success",
            "response_time",
        )
    )
    return [
        runner.apply_batches(
            windows_df, store, WINDOWS_TABLE, _upsert_windows, trigger_interval
        )
    ]


def result(store: Store) -> DataFrame:
    """Read the window aggregates committed so far."""
    return store.read(WINDOWS_TABLE, _SCHEMA)


def _upsert_windows(version: Version, changed: DataFrame, batch_id: int) -> None:
    key_cols = ["experiment_id", "window_start"]
    version.upsert(
        WINDOWS_TABLE, materialize(changed), key_cols, epoch_day("window_start")
    )
