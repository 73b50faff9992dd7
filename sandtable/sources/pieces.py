"""Split large recordings in a file tree so that they can be read in parallel.

Tasks first scan the file's byte ranges independently (see ``wire.ranges``). Only the resulting
small transition tables of entry and exit offsets are shuffled to one task per file, which chains
them into *pieces*: splits that start on the frame boundaries a sequential scan would find. Each
piece is then read and decoded independently.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandtable.operators.hints import cluster_by_keys
from sandtable.operators.wire import dis, protobuf, ranges
from sandtable.operators.wire.blobs import PIECE_TYPE, covered_bytes
from sandtable.sources.scratch import materialize
from sandtable.sources.trees import (
    FileTree,
    connect_filesystem,
    repartition_by_size,
    read_bytes,
)

RANGE_BYTES = 16 << 20

_RANGES_PER_TASK = 4
_PIECE_SCHEMA = f"tree_key string, cut_as string, piece {PIECE_TYPE}"

_RangeWalker = Callable[..., np.ndarray]


def read(
    files_df: DataFrame,
    tree: FileTree,
    key: Column,
    kind: Column,
    body_bytes: int | None,
    missing_ok: bool = False,
) -> DataFrame:
    """Add the ``content`` of the tree's file at ``key`` to each row, or null if the key is null.

    ``files_df`` should be materialized. Files of ``kind`` DIS or PROTO that are larger than
    ``RANGE_BYTES`` produce one row per ``piece``.
    """
    is_large = (
        F.isnotnull(key)
        & kind.isin("DIS", "PROTO")
        & (F.col("size_bytes") > RANGE_BYTES)
    )
    files_df = files_df.withColumns({"tree_key": key, "cut_as": F.when(is_large, kind)})
    large_files_df = (
        files_df.where(is_large).select("tree_key", "cut_as", "size_bytes").distinct()
    )
    if total_bytes := large_files_df.agg(F.sum("size_bytes")).first()[0]:
        pieces_df = materialize(
            _pieces(large_files_df, total_bytes, tree.uri, body_bytes, missing_ok)
        )
        files_df = files_df.join(pieces_df, ["tree_key", "cut_as"], "left")
    else:
        files_df = files_df.withColumn("piece", F.lit(None).cast(PIECE_TYPE))
    size = F.when(F.isnotnull("tree_key"), covered_bytes(F.col("size_bytes")))
    length = F.expr("size_bytes - piece.start_offset - piece.bytes_after")
    content = tree.content(
        F.col("tree_key"), F.col("piece.start_offset"), length, missing_ok
    )
    repartitioned_df = repartition_by_size(files_df, "tree_key", "piece", size=size)
    return repartitioned_df.withColumn("content", content).drop("tree_key", "cut_as")


def _pieces(
    files_df: DataFrame,
    total_bytes: int,
    uri: str,
    body_bytes: int | None,
    missing_ok: bool,
) -> DataFrame:
    framings = {"DIS": dis.FRAMING, "PROTO": protobuf.build_framing(body_bytes)}
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def scan_span(
        connection: tuple, span: dict, entry_offset: int | None = None
    ) -> np.ndarray:
        (filesystem, base_path), span_size = connection, span["end"] - span["start"]
        read_args = (
            f"{base_path}/{span['tree_key']}",
            span["start"],
            span_size + ranges.LOOKAHEAD_BYTES,
        )
        data = read_bytes(filesystem, *read_args, missing_ok) or b""
        remaining_bytes = span["size_bytes"] - span["start"]
        return ranges.compute_range_transitions(
            framings[span["cut_as"]], data, span_size, remaining_bytes, entry_offset
        )

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        connection = connect_filesystem(uri)
        for batch in batches:
            for row_index, span in enumerate(batch.to_pylist()):
                encoded_transitions = zlib.compress(
                    np.diff(scan_span(connection, span), prepend=0).tobytes(), 1
                )
                yield batch.slice(row_index, 1).append_column(
                    "crossings", pa.array([encoded_transitions])
                )

    def build_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (span for batch in batches for span in batch.to_pylist())
        connection = connect_filesystem(uri)
        for _, file_spans in groupby(spans, itemgetter("tree_key", "cut_as")):
            yield pa.RecordBatch.from_pylist(
                [*_chain_spans(file_spans, partial(scan_span, connection))], schema
            )

    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(RANGE_BYTES)
    )
    spans_df = files_df.withColumn("start", F.explode(start_offsets))
    spans_df = spans_df.withColumn(
        "end", F.least(F.col("start") + RANGE_BYTES, "size_bytes")
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        total_bytes // (_RANGES_PER_TASK * max(RANGE_BYTES, 1 << 20)), parallelism
    )
    transitions_df = spans_df.repartition(num_tasks).mapInArrow(
        compute_transitions, f"{spans_df.schema.toDDL()}, crossings binary"
    )
    return cluster_by_keys(
        transitions_df, ["tree_key", "cut_as"], ["start"]
    ).mapInArrow(build_pieces, _PIECE_SCHEMA)


def _chain_spans(spans: Iterator[dict], scan_span: _RangeWalker) -> Iterator[dict]:
    """Yield a file's pieces, one for each byte range in which a frame starts."""
    offset = frame_count = 0
    for span in spans:
        if offset >= span["end"]:
            continue
        file_size = span["size_bytes"]
        entry_offset = offset - span["start"]
        transitions = (
            np.frombuffer(zlib.decompress(span["crossings"]), np.int64)
            .reshape(3, -1)
            .cumsum(1)
        )
        if entry_offset not in transitions[0]:
            transitions = scan_span(span, entry_offset)
        _, exit_offset, span_frames = transitions[
            :, np.searchsorted(transitions[0], entry_offset)
        ].tolist()
        end = read_end = min(span["start"] + exit_offset, file_size)
        if exit_offset == ranges.STOPPED:
            end = file_size
            read_end = min(span["end"] + ranges.LOOKAHEAD_BYTES, file_size)
        piece = offset, end - offset, frame_count, file_size - read_end
        yield {"tree_key": span["tree_key"], "cut_as": span["cut_as"], "piece": piece}
        offset = end
        frame_count = frame_count + span_frames
