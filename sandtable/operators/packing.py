"""Concatenate ordered binary pieces into files without loading a whole file into memory."""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sandtable.operators.hints import cluster_by_keys
from sandtable.operators.wire.blobs import BlobBuffer

PART_BYTES = 64 * 1024 * 1024
PART_SCHEMA = (
    "part_no int, start_offset bigint, content binary, size_bytes bigint, sha256 string"
)

_Batches = Iterator[pa.RecordBatch]


def _merge_adjacent_pieces(
    pieces: pa.RecordBatch, keys: Sequence[str], part_bytes: int
) -> pa.RecordBatch:
    """Concatenate adjacent pieces into parts and sum their count columns."""
    blobs = BlobBuffer(pieces["content"])
    is_file_start = np.array(pieces["opens_file"])
    for name in keys:
        is_file_start[1:] |= np.asarray(
            pc.not_equal(pieces[name][1:], pieces[name][:-1])
        )
    offset_in_file = blobs.starts - np.maximum.accumulate(blobs.starts * is_file_start)
    # Split at half the size limit to leave room for a piece that spans the boundary.
    crosses_boundary = np.diff(offset_in_file // (part_bytes // 2), prepend=-1) > 0
    start_indices = np.flatnonzero(is_file_start | crosses_boundary)
    part_sizes = np.add.reduceat(blobs.ends - blobs.starts, start_indices)
    columns = {name: pieces[name].take(start_indices) for name in keys}
    columns |= {
        "opens_file": is_file_start[start_indices],
        "content": blobs.cut(blobs.starts[start_indices], part_sizes),
    }
    for name in set(pieces.schema.names) - set(columns):
        columns[name] = np.add.reduceat(pieces[name].to_numpy(), start_indices)
    return pa.RecordBatch.from_pydict(columns, pieces.schema)


def _assemble_parts(
    batches: _Batches, keys: Sequence[str], part_bytes: int
) -> _Batches:
    """Merge pieces into parts, buffering each batch's last part as it may continue in the next."""
    pending = []
    for batch in batches:
        is_file_start = (np.arange(len(batch)) == 0) & (not pending)
        pieces = pa.concat_batches(
            [*pending, batch.append_column("opens_file", pa.array(is_file_start))]
        )
        merged = _merge_adjacent_pieces(pieces, keys, part_bytes)
        pending = [merged.take([len(merged) - 1])]
        yield merged[:-1]
    yield from pending


def _add_offsets_and_digests(
    batches: _Batches, passthrough_cols: Sequence[str]
) -> _Batches:
    for parts in batches:
        part_numbers, offsets, digests = [], [], []
        for is_file_start, content in zip(
            parts["opens_file"].to_pylist(), parts["content"]
        ):
            if is_file_start:
                part_no, offset, hasher = 0, 0, hashlib.sha256()
            part_no += 1
            hasher.update(content.as_buffer())
            part_numbers.append(part_no)
            offsets.append(offset)
            offset += content.as_buffer().size
            digests.append(hasher.hexdigest())
        yield pa.RecordBatch.from_pydict(
            {
                **{name: parts[name] for name in passthrough_cols},
                "part_no": pa.array(part_numbers, pa.int32()),
                "start_offset": pa.array(offsets, pa.int64()),
                "content": parts["content"],
                "size_bytes": pc.binary_length(parts["content"]).cast(pa.int64()),
                "sha256": pa.array(digests, pa.string()),
            }
        )


def pack(
    pieces: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Concatenate the ``content`` of each key's pieces in order, treating null as empty.

    Each file produces one row, or several rows numbered by ``part_no`` if it is large. Pieces
    are never split, and a part exceeds ``part_bytes`` only if a piece exceeds half of that.
    The ``count_cols`` are summed per part.

    ``sha256`` covers the file up to the end of the part. That digest cannot be computed in
    parallel, so each file streams through one task, one part at a time.
    """
    return pack_sorted(
        cluster_by_keys(pieces, keys, order_by), keys, count_cols, part_bytes
    )


def pack_sorted(
    pieces: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Like ``pack``, but for pieces that are already clustered by key and sorted."""
    projected = pieces.selectExpr(
        *keys, *[f"CAST({name} AS bigint) AS {name}" for name in count_cols], "content"
    )
    schema = StructType(
        projected.schema.fields[:-1] + StructType.fromDDL(PART_SCHEMA).fields
    )

    def pack_batches(batches: _Batches) -> _Batches:
        return _add_offsets_and_digests(
            _assemble_parts(batches, keys, part_bytes), [*keys, *count_cols]
        )

    return projected.mapInArrow(pack_batches, schema)


def summarize_packed_files(
    parts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per packed file with its summed counts, ``size_bytes`` and ``sha256``."""
    return parts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (*count_cols, "size_bytes")],
        F.max_by("sha256", "part_no").alias("sha256"),
    )
