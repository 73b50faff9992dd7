"""Maintain the current exercise catalog from a stream of requests.

The state of an exercise is its latest create or delete request, plus the latest updated value of
each field. These are all max aggregates over request order, so out-of-order and duplicate requests
do not affect the result, and the state stays at one small row per exercise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions.columns import fill_null
from sandtable.operators.catalog import requests
from sandtable.operators.catalog.requests import CREATE, DELETE, UPDATE, is_kind
from sandtable.sources import batch_log
from sandtable.sources.store import Store
from sandtable.streaming import runner
from sandtable.streaming.folded import MergeOnReadTable

CATALOG_TABLE = "current_catalog"
FIELDS = ("name", "origin", "simulation_type")


def start(
    request_log: DataFrame,
    exercises: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Apply requests to the catalog table, seeding it from ``exercises`` on the first run."""
    output_store = store.inner(CATALOG_TABLE)
    if not output_store.has(CATALOG_TABLE):
        null_request_id = F.lit(None).cast("bigint").alias("last_request_id")
        with output_store.change() as version:
            initial_catalog = exercises.select("exercise_id", *FIELDS, null_request_id)
            version.replace(CATALOG_TABLE, initial_catalog)

    def latest_where(condition: Column, *columns: str) -> Column:
        return F.max(F.when(condition, F.struct("position", *columns)))

    exercise_states = (
        requests.filter_accepted(
            requests.validate_forms(request_log), CREATE, UPDATE, DELETE
        )
        .filter(F.isnotnull("exercise_id"))
        .groupBy("exercise_id")
        .agg(
            latest_where(is_kind(CREATE, DELETE), "request_kind", *FIELDS).alias(
                "base"
            ),
            latest_where(is_kind(UPDATE)).alias("any_update"),
            *[
                latest_where(is_kind(UPDATE) & (F.col(f) != ""), f).alias(f"new_{f}")
                for f in FIELDS
            ],
        )
    )
    upsert = _catalog_table().upsert
    return [
        runner.apply_batches(
            exercise_states,
            store,
            CATALOG_TABLE,
            upsert,
            trigger_interval,
            runner.KEYED_STATE_CONF,
            output_store,
        )
    ]


def result(store: Store) -> DataFrame:
    """Return the exercises that currently exist."""
    return _catalog_table().read(store.inner(CATALOG_TABLE))


def _catalog_table() -> MergeOnReadTable:
    def build_struct_type(*names: str) -> str:
        extra_fields = "".join(f", {name}:string" for name in names)
        return f"struct<position:struct<requested_at:timestamp, request_id:bigint>{extra_fields}>"

    fields = ", ".join(f"{name} string" for name in FIELDS)
    state_columns = [
        f"base {build_struct_type('request_kind', *FIELDS)}",
        f"any_update {build_struct_type()}",
    ]
    state_columns += [f"new_{name} {build_struct_type(name)}" for name in FIELDS]
    schemas = f"{fields}, last_request_id bigint", ", ".join(state_columns)
    schema, change_schema = (f"exercise_id string, {columns}" for columns in schemas)
    return MergeOnReadTable(
        CATALOG_TABLE, ["exercise_id"], schema, change_schema, _merge
    )


def _merge(before: DataFrame, changes: DataFrame) -> DataFrame:
    has_base = F.isnotnull("base")

    def resolve_value(update_col: str, field_path: str, stored_col: str) -> Column:
        """Return the updated value if newer than the last create, else the created or stored one."""
        is_after_base = fill_null(
            F.col(f"{update_col}.position") > F.col("base.position"), ~has_base
        )
        base_value = F.when(has_base, F.col(f"base.{field_path}")).otherwise(
            F.col(stored_col)
        )
        updated_value = F.when(is_after_base, F.col(f"{update_col}.{field_path}"))
        return F.coalesce(updated_value, base_value).alias(stored_col)

    latest_states = batch_log.latest(changes, ["exercise_id"])
    upserted = (
        latest_states.join(
            before.withColumn("is_stored", F.lit(True)), "exercise_id", "left"
        )
        .filter(F.coalesce(F.col("base.request_kind") == CREATE, "is_stored"))
        .select(
            "exercise_id",
            *[resolve_value(f"new_{field}", field, field) for field in FIELDS],
            resolve_value("any_update", "position.request_id", "last_request_id"),
        )
    )
    return before.join(latest_states, "exercise_id", "left_anti").union(upserted)
