"""Decode a binary column into rows, one Arrow batch at a time.

Each value is an entire file, unless its row has a ``piece`` struct describing a file split: its
start offset, the number of bytes it covers, the frames before it and the bytes after it.
"""

from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_TYPE = (
    "struct<start_offset:bigint, span:bigint, frames_before:bigint, bytes_after:bigint>"
)

# Maps each split-relative decoded column to the ``piece`` field added to make it file-relative.
_PIECE_OFFSET_COLUMNS = {"byte_offset": "start_offset", "frame_no": "frames_before"}
_PADDING = bytes(32)
_ROWS_PER_BATCH = 32_768

Columns = Mapping[str, np.ndarray | pa.Array]


class BlobBuffer:
    """The values of a binary column in one contiguous buffer; nulls are treated as empty.

    Positions index into the concatenated ``data``, so one NumPy call reads a field of every frame
    of every file in the batch. Value ``i`` spans ``starts[i]`` to ``ends[i]``, and its file would
    end at ``file_ends[i]``.
    """

    def __init__(self, values: pa.Array, bytes_after: np.ndarray | int = 0):
        values = values.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.file_ends = self.ends + bytes_after
        self.data = b"".join((data or b"", _PADDING))

    def walk(
        self, iter_offsets: Callable[[bytes, int, int], Iterator[int]]
    ) -> tuple[np.ndarray, ...]:
        """Run ``iter_offsets(data, start, end)`` on each value; return row indices and positions."""
        offsets = array("q")
        for start, end in zip(self.starts.tolist(), self.ends.tolist()):
            offsets.extend(iter_offsets(self.data, start, end))
        positions = np.array(offsets, np.int64)
        return np.searchsorted(self.ends, positions, side="right"), positions

    def read(self, positions: np.ndarray, dtype: str) -> np.ndarray:
        """Read a number of type ``dtype`` at each position. Positions past the end read padding."""
        max_position = len(self.data) - np.dtype(dtype).itemsize
        strided_view = np.ndarray((max_position + 1,), dtype, self.data, strides=(1,))
        values = strided_view[np.minimum(positions, max_position)]
        with np.errstate(invalid="ignore"):
            return values.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def cut(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Extract byte ranges as a binary array. Ranges must be ascending and non-overlapping."""
        bounds = np.append(np.column_stack([starts, starts + lengths]), len(self.data))
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.data)]
        ranges_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return ranges_and_gaps.take(np.arange(0, len(bounds) - 1, 2))


Decoder = Callable[[BlobBuffer], tuple[np.ndarray, Columns]]


def covered_bytes(file_size: Column) -> Column:
    """Return the number of bytes a row covers: its split's span, or ``file_size`` if unsplit."""
    return F.coalesce("piece.span", file_size)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and 0-based position, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(sizes) - sizes)[group_indices],
    )


def append_total_rows(
    blobs: BlobBuffer,
    row_indices: np.ndarray,
    decoded_columns: Columns,
    total_columns: Columns,
) -> tuple[np.ndarray, Columns]:
    """Append one totals row per input value to the decoded rows, null-filling missing columns."""
    combined = pa.concat_tables(
        map(pa.table, (decoded_columns, total_columns)), promote_options="default"
    )
    row_indices = np.append(row_indices, np.arange(len(blobs.starts)))
    return row_indices, {
        name: combined[name].combine_chunks() for name in combined.column_names
    }


def explode_decoded(
    df: DataFrame, schema: str, decoder: Decoder | Mapping[str, Decoder]
) -> DataFrame:
    """Replace the binary column ``content`` with the rows decoded from it.

    ``decoder`` returns the input row index of each output row, plus columns of ``schema``; omitted
    columns are null. It may also be a mapping from ``file_kind`` to decoder. The other input
    columns are repeated on every output row, so select only those that are needed.
    """
    passthrough_columns = [
        name for name in df.columns if name not in ("content", "piece")
    ]
    decoded_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [df.schema[name] for name in passthrough_columns] + decoded_schema.fields
    )
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if callable(decoder):
                yield from decode_batch(
                    batch, passthrough_columns, arrow_schema, decoder
                )
                continue
            for file_kind, kind_decoder in decoder.items():
                kind_batch = batch.filter(pc.equal(batch["file_kind"], file_kind))
                yield from decode_batch(
                    kind_batch, passthrough_columns, arrow_schema, kind_decoder
                )

    return df.mapInArrow(decode_batches, output_schema)


def decode_batch(
    batch: pa.RecordBatch,
    passthrough_columns: Sequence[str],
    fields: pa.Schema,
    decoder: Decoder,
) -> Iterator[pa.RecordBatch]:
    """Decode one Arrow batch into output batches, as described in ``explode_decoded``."""
    if not len(batch):
        return
    piece = {}
    if "piece" in batch.schema.names:
        piece_fields = zip(batch["piece"].type.names, batch["piece"].flatten())
        piece = {name: values.fill_null(0).to_numpy() for name, values in piece_fields}
    row_indices, columns = decoder(
        BlobBuffer(batch["content"], piece.get("bytes_after", 0))
    )
    for start in range(0, len(row_indices), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        result = {
            name: batch[name].take(row_indices[chunk]) for name in passthrough_columns
        }
        for name, data_type in zip(fields.names, fields.types):
            values = (
                columns[name][chunk]
                if name in columns
                else pa.nulls(len(row_indices[chunk]))
            )
            values = (
                values if isinstance(values, pa.Array) else pa.array(values)
            ).cast(data_type)
            if piece and name in _PIECE_OFFSET_COLUMNS:
                values = pc.add(
                    values, piece[_PIECE_OFFSET_COLUMNS[name]][row_indices[chunk]]
                )
            result[name] = values
        yield pa.RecordBatch.from_pydict(result)
