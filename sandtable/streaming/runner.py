"""Helpers for starting streaming queries and applying each micro-batch to a store exactly once."""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sandtable.session import overriding
from sandtable.sources.scratch import temporary
from sandtable.sources.store import Store, Version

log = logging.getLogger(__name__)

# Store keyed state in RocksDB with changelog checkpointing, so only each batch's changes are saved.
KEYED_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_ATTEMPTS = 5

_CHECKPOINTS_DIR = "_checkpoints"
_start_lock = threading.Lock()


def checkpoint_path(store: Store, name: str) -> str:
    """Return a stream's checkpoint location, which is alongside the tables it writes."""
    return f"{store.path}/{_CHECKPOINTS_DIR}/{name}"


def was_interrupted(store: Store, name: str) -> bool:
    """Return whether a stream's last run started a batch without committing it."""
    started, committed = (
        {path.rpartition("/")[2] for path in store.folder.matching(pattern)}
        for pattern in (
            f"{_CHECKPOINTS_DIR}/{name}/{log_dir}/[0-9]*"
            for log_dir in ("offsets", "commits")
        )
    )
    return bool(started - committed)


def start_query(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    every: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming query.

    ``every`` is the trigger interval, such as ``30 seconds``. Without it, the query processes all
    available data and stops. A query copies the session config when it starts, so ``settings``
    only need to be applied during startup.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_path(store, name))
    with _start_lock, ExitStack() as conf_overrides:
        for setting in (settings or {}).items():
            conf_overrides.enter_context(overriding(store.spark, *setting))
        return writer.trigger(**trigger).start()


def apply_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    step: Callable[[Version, DataFrame, int], object],
    every: str | None,
    settings: Mapping[str, str] | None = None,
    results: Store | None = None,
) -> StreamingQuery:
    """Run ``step`` on each micro-batch and commit its changes together with the batch ID.

    A dedicated ``results`` store avoids conflicts with other writers. Writes are idempotent: a
    batch that Spark replays after a restart is detected by its ID and changes nothing.
    """
    results = results or store

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id in get_published_batch_ids(results, name):
            # Stateful operators upstream still have to run to save their state.
            batch.write.format("noop").mode("append").save()
            return
        with results.change() as version:
            step(version, batch, batch_id)
            version.marks[name] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(
        partial(insisting, apply_once)
    )
    return start_query(writer, store, name, every, settings)


def get_published_batch_ids(store: Store, name: str) -> range:
    """Return the IDs of the batches that a stream has published."""
    return range(store.latest().marks.get(name, -1) + 1)


def insisting(
    apply: Callable[[DataFrame, int], None], batch: DataFrame, batch_id: int
) -> None:
    """Apply a batch, retrying on commit conflicts and removing scratch files after each attempt."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            with temporary(batch.sparkSession):
                return apply(batch, batch_id)
        except FileExistsError as conflict:
            if attempt == MAX_ATTEMPTS:
                raise
            log.warning("applying batch %d again: %s", batch_id, conflict)


def start_chained_streams(
    every: str | None, *start_fns: Callable[[], list[StreamingQuery]]
) -> list[StreamingQuery]:
    """Start streams that each read the previous one's output. With a trigger interval they run
    concurrently; otherwise each starts after the previous one has processed all available data.
    """
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            if not every:
                await_all(queries)
            for query in start_fn():
                on_failure.callback(query.stop)
                queries.append(query)
        on_failure.pop_all()
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
