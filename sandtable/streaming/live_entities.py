"""Maintain the latest reported state of each entity per collector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions.dis_text import id_text, marking_text
from sandtable.operators.collectors import feed
from sandtable.operators.collectors.feed import EVENT_ORDER
from sandtable.sources.store import Store, Version
from sandtable.streaming import runner
from sandtable.streaming.folded import MergeOnReadTable
from sandtable.streaming.journal import EventJournal

JOURNAL_TABLE = "live_states"
LIVE_ENTITIES_TABLE = "live_picture"

_ENTITY_KEY = ["collector_id", "entity"]
_STATE_COLUMNS = ["force_id", "marking", "x", "y", "z"]
_SCHEMA = """
    collector_id bigint, entity string, states bigint, first_seen timestamp, last_seen timestamp,
    event_id bigint, force_id int, marking string, x double, y double, z double"""


def start(
    events: DataFrame, store: Store, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start upserting entity states. A late state is counted but never overwrites a newer one."""
    states = feed.decode_live_states(
        events, ["collector_id", *EVENT_ORDER], ["entity", *_STATE_COLUMNS]
    )
    states = states.withColumns(
        {"entity": id_text("entity"), "marking": marking_text("marking")}
    )
    output_store = store.inner(LIVE_ENTITIES_TABLE)
    return [
        runner.apply_batches(
            states,
            store,
            LIVE_ENTITIES_TABLE,
            _upsert_entities,
            trigger_interval,
            results=output_store,
        )
    ]


def result(store: Store) -> DataFrame:
    """Return the latest state of each entity per collector."""
    return (
        _live_entities_table().read(store.inner(LIVE_ENTITIES_TABLE)).drop("event_id")
    )


def _live_entities_table() -> MergeOnReadTable:
    def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
        return _merge_entity_states(base.unionByName(changes.drop("batch")))

    return MergeOnReadTable(
        LIVE_ENTITIES_TABLE, _ENTITY_KEY, _SCHEMA, _SCHEMA, apply_changes
    )


def _upsert_entities(version: Version, batch: DataFrame, batch_id: int) -> None:
    new_states, _ = EventJournal(version.store, JOURNAL_TABLE, batch.schema).record(
        batch, batch_id
    )
    timestamp_columns = {
        "first_seen": F.col("received_at"),
        "last_seen": F.col("received_at"),
    }
    entity_states = new_states.withColumns(timestamp_columns | {"states": F.lit(1)})
    _live_entities_table().upsert(
        version, _merge_entity_states(entity_states), batch_id
    )


def _merge_entity_states(entity_states: DataFrame) -> DataFrame:
    merged = entity_states.groupBy(*_ENTITY_KEY).agg(
        F.sum("states").alias("states"),
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", "event_id", *_STATE_COLUMNS)).alias("latest"),
    )
    return merged.select(*_ENTITY_KEY, "states", "first_seen", "latest.*")
