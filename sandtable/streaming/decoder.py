"""Decode recordings as they arrive, processing each file revision exactly once.

Each batch is decoded in a single pass and its rows are routed to four append-only tables: two
message tables, a loss table and a file ledger. When a file is replaced or removed, its new ledger
entry supersedes its earlier rows, which ``tables`` filters out on read.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions import keys
from sandtable.functions.columns import fill_null
from sandtable.functions.dis_layouts import ENTITY_STATE
from sandtable.functions.dis_text import id_text, type_text
from sandtable.operators import recordings
from sandtable.operators.limits import NO_LIMITS, Limits
from sandtable.operators.wire import dis, protobuf
from sandtable.operators.wire.blobs import PIECE_TYPE, covered_bytes, explode_decoded
from sandtable.sources import pieces, recorded, tree_stream
from sandtable.sources.batch_log import BatchLog
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store, Version
from sandtable.sources.trees import FileTree
from sandtable.streaming import runner

NAME = "decoded"
DIS_TABLE = "landed_dis_states"
PROTOBUF_TABLE = "landed_protobuf_messages"
LOSS_TABLE = "landed_losses"
LEDGER_TABLE = "landed_files"

_DIS_FIELDS = ("pdu_timestamp", "entity", "force_id", "entity_type", "x", "y", "z")
_PROTOBUF_FIELDS = (
    "context",
    "client_id",
    "knowledge_id",
    "knowledge_group_id",
    "pertinence",
    "latitude",
    "longitude",
    "height",
)
_REVISION_KEY = ["object_key", "batch", "revision"]
_TABLE_COLUMNS = {
    DIS_TABLE: """
        byte_offset bigint, pdu_timestamp bigint, entity string, force_id int, entity_type string,
        x double, y double, z double""",
    PROTOBUF_TABLE: f"byte_offset bigint, {protobuf.schema_of(_PROTOBUF_FIELDS)}",
    LOSS_TABLE: "reason string, lost_bytes bigint",
    LEDGER_TABLE: "size_bytes bigint",
}


def files_from_table(objects: DataFrame) -> DataFrame:
    """Select the bronze recording files from a stream of object store rows."""
    return _select_recording_files(recordings.filter_bronze(objects))


def _files_from_tree(bucket: FileTree, store: Store) -> DataFrame:
    """Stream the files added, modified or removed in a directory tree used as the bronze bucket."""
    changes = tree_stream.changes(
        store.spark, bucket, runner.checkpoint_path(store, "scans")
    )
    file_exists = F.col("change") != tree_stream.REMOVED
    size = F.when(file_exists, F.col("size_bytes")).otherwise(0)
    files = changes.withColumns({"object_key": F.col("key"), "size_bytes": size})
    return _select_recording_files(files, content=None, in_tree=file_exists)


def files_from_recorder(store: Store) -> DataFrame:
    """Stream the segments written or revised by the store's recorder."""
    parts = (
        recorded.RecordingSnapshot(store)
        .revisions()
        .withColumn("piece", recorded.part_as_piece())
    )
    parts = parts.withColumn("size_bytes", F.col("file_bytes"))
    return _select_recording_files(
        parts, revision=F.col("revision"), piece=F.col("piece")
    )


def _select_recording_files(df: DataFrame, **overrides: Column | None) -> DataFrame:
    types = {
        "revision": "bigint",
        "in_tree": "boolean",
        "piece": PIECE_TYPE,
        "content": "binary",
    }
    values = {
        "revision": 0,
        "in_tree": False,
        "piece": None,
        "content": F.col("content"),
    } | overrides
    typed_columns = [
        F.lit(values[name]).cast(dtype).alias(name) for name, dtype in types.items()
    ]
    kind = keys.file_kind("object_key")
    recording_files = df.filter(kind.isin("DIS", "PROTO"))
    return recording_files.select(
        "object_key", kind.alias("file_kind"), "size_bytes", *typed_columns
    )


def start(
    sources: list[DataFrame],
    store: Store,
    trigger_interval: str | None = None,
    limits: Limits = NO_LIMITS,
    bucket: FileTree | None = None,
) -> list[StreamingQuery]:
    """Start the query that decodes the files from ``sources`` and the optional ``bucket`` tree.

    Build ``sources`` with ``files_from_table`` or ``files_from_recorder``.
    """
    files = reduce(
        DataFrame.union,
        [*sources, _files_from_tree(bucket, store)] if bucket else sources,
    )

    def decode_batch(version: Version, batch: DataFrame, batch_id: int) -> None:
        if bucket:
            file_metadata = materialize(batch.drop("piece", "content"))
            if file_metadata.isEmpty():
                return
            read_args = F.col("object_key"), F.col("file_kind"), limits.body_bytes
            fetched = pieces.read(
                file_metadata.filter("in_tree"), bucket, *read_args, missing_ok=True
            )
            batch = batch.filter("NOT in_tree").unionByName(fetched)
        key_columns = ["table", *_REVISION_KEY, "byte_offset", "reason"]
        decoded = _decode_files(batch.drop("in_tree"), limits)
        _log(version.store, LEDGER_TABLE).append(
            decoded, batch_id, key_columns, partitionBy="table"
        )

    output_store = store.inner(NAME)
    start_query = partial(
        runner.apply_batches,
        files,
        store,
        NAME,
        decode_batch,
        trigger_interval,
        results=output_store,
    )
    # A catch-up run scans the tree only once, and that scan must not be the replay of an
    # interrupted one, so finish the interrupted run first.
    if bucket and not trigger_interval and runner.was_interrupted(store, NAME):
        start_query().awaitTermination()
    return [start_query()]


def _log(store: Store, table: str) -> BatchLog:
    schema = (
        f"object_key string, batch bigint, revision bigint, {_TABLE_COLUMNS[table]}"
    )
    return BatchLog(store, "rows", schema)


def _decode_files(files: DataFrame, limits: Limits) -> DataFrame:
    """Decode files into rows tagged with their target ``table``. As in a batch load, a protobuf
    body over the size limit and everything after it count as ``damaged``."""
    is_content_missing = recordings.is_oversized() & F.isnull("content")
    files = files.withColumns(
        {
            "unread": F.when(limits.is_oversized(), "oversized").when(
                is_content_missing, "not_fetched"
            ),
            "start_offset": fill_null("piece.start_offset", 0),
            "bytes": covered_bytes(F.octet_length("content")),
            "content": F.when(~limits.is_oversized(), F.col("content")),
        }
    )
    decoders = {
        "DIS": partial(dis.read_with_totals, pdu_type=ENTITY_STATE, fields=_DIS_FIELDS),
        "PROTO": partial(
            protobuf.read_with_totals,
            fields=_PROTOBUF_FIELDS,
            longest=limits.body_bytes,
        ),
    }
    schema = f"{dis.build_schema([ENTITY_STATE], _DIS_FIELDS)}, {protobuf.schema_of(_PROTOBUF_FIELDS)}"
    decoded = explode_decoded(
        files, f"{schema}, used_bytes bigint, other_bytes bigint", decoders
    )

    def route_to(
        table: Column | str,
        reason: Column | str | None = None,
        lost_bytes_expr: str = "NULL",
    ) -> Column:
        reason_col = F.lit(reason).cast("string").alias("reason")
        return F.struct(
            F.lit(table).alias("table"),
            reason_col,
            F.expr(f"bigint({lost_bytes_expr}) AS lost_bytes"),
        )

    message_routes = [
        route_to(
            F.when(F.col("file_kind") == "DIS", DIS_TABLE).otherwise(PROTOBUF_TABLE)
        )
    ]
    piece_loss_routes = [
        route_to(LOSS_TABLE, "damaged", "bytes - used_bytes - nvl(other_bytes, 0)"),
        route_to(LOSS_TABLE, "other_types", "other_bytes"),
    ]
    unread_file_routes = [route_to(LOSS_TABLE, F.col("unread"), "size_bytes")]
    routes = (
        F.when(F.isnotnull("byte_offset"), F.array(message_routes))
        .when(F.isnull("unread"), F.array(route_to(LEDGER_TABLE), *piece_loss_routes))
        .when(
            F.col("start_offset") == 0,
            F.array(route_to(LEDGER_TABLE), *unread_file_routes),
        )
    )
    formatted_columns = {
        "entity": id_text("entity"),
        "entity_type": type_text("entity_type"),
    }
    routed = decoded.withColumns(formatted_columns).select(
        "object_key",
        "revision",
        "size_bytes",
        F.coalesce("byte_offset", "start_offset").alias("byte_offset"),
        *_DIS_FIELDS,
        *_PROTOBUF_FIELDS,
        F.inline(routes),
    )
    return routed.filter((F.col("table") != LOSS_TABLE) | (F.col("lost_bytes") > 0))


def tables(store: Store) -> dict[str, DataFrame]:
    """Return the tables filtered to each file's latest revision. Losses are counted per piece."""
    output_store = store.inner(NAME)
    batch_ids = runner.get_published_batch_ids(output_store, NAME)
    raw_tables = {
        name: _log(output_store, name).read(batch_ids, within=f"table={name}")
        for name in _TABLE_COLUMNS
    }
    revisions = F.sort_array(F.collect_set(F.struct("batch", "revision")), asc=False)
    revisions_by_file = (
        raw_tables[LEDGER_TABLE].groupBy("object_key").agg(revisions.alias("revisions"))
    )
    older_revisions = F.slice("revisions", 2, F.size("revisions"))
    superseded = materialize(
        revisions_by_file.select("object_key", F.inline(older_revisions))
    )
    return {
        name: df.join(superseded, _REVISION_KEY, "left_anti").drop("batch", "revision")
        for name, df in raw_tables.items()
    }


def result(store: Store) -> DataFrame:
    """Return one summary row per decoded file across the two message tables."""
    current_tables = tables(store)
    return _summarize_files(
        current_tables[DIS_TABLE], "DIS", "entity", "pdu_timestamp"
    ).union(
        _summarize_files(
            current_tables[PROTOBUF_TABLE], "PROTO", "knowledge_id", "pertinence"
        )
    )


def _summarize_files(
    df: DataFrame, protocol: str, entity_col: str, timestamp_col: str
) -> DataFrame:
    return df.groupBy("object_key").agg(
        F.lit(protocol).alias("protocol"),
        keys.exercise_of("object_key").alias("exercise_id"),
        F.count("*").alias("decoded_rows"),
        F.count_distinct(entity_col).alias("entities"),
        F.min(timestamp_col).alias("min_timestamp"),
        F.max(timestamp_col).alias("max_timestamp"),
    )
