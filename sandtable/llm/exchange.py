"""Group large numbers of small integer entries, such as one per word, with a Spark shuffle.

As individual rows, the entries would take several times their size and each pass through the JVM.
Instead, a task packs all its entries for one bucket into a single row, and each bucket is passed
to a function as NumPy columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.llm.arrays import mix64, counts_to_offsets, reduce_segments, run_offsets

PACKED_SCHEMA = "bucket long, salt long, entries binary"
BUCKET_ENTRIES = 1 << 20
HOP_BITS = 13
SETTLED = 0

_MIN_ENTRIES = 1 << 14
_CACHED_ENTRIES = 1 << 14

Columns = Sequence[np.ndarray]


def by_last_column(doc: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Partition by the hash in the last column. Entries already resolved on the map side hold
    ``SETTLED`` there instead; they are only passed through and are partitioned by document.
    """
    return np.where(columns[-1] == SETTLED, mix64(doc), columns[-1].view(np.uint64))


@dataclass(frozen=True)
class Exchange:
    """A shuffle that buckets entries by the top ``bits`` bits of their ``route`` hash.

    An entry is ``width`` 64-bit integers, and ``route`` maps columns of entries to uniformly
    distributed hashes. The caller must avoid skew: no one hash may get a large share of entries.
    """

    width: int
    route: Callable[..., np.ndarray]
    bits: int
    hop_bits: int = HOP_BITS

    @staticmethod
    def sized(
        spark: SparkSession,
        num_entries: int,
        width: int,
        route: Callable[..., np.ndarray],
    ) -> "Exchange":
        """Create an exchange with enough buckets to fit each in a task and use all cores."""
        min_buckets = min(
            2 * spark.sparkContext.defaultParallelism, num_entries // _MIN_ENTRIES
        )
        bits = max(num_entries // BUCKET_ENTRIES, min_buckets - 1, 1).bit_length()
        return Exchange(width, route, bits, HOP_BITS)

    def send(
        self,
        df: DataFrame,
        sort_col: str,
        build_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ) -> DataFrame:
        """Pack the entries that ``build_entries`` produces from ``df``.

        Each partition is first sorted by ``sort_col``, so that a task retried after an executor
        failure produces exactly the same output.
        """
        return df.sortWithinPartitions(sort_col).mapInArrow(
            lambda batches: map(self.pack, build_entries(batches)), PACKED_SCHEMA
        )

    def pack(self, columns: Columns, known_bits: int = 0) -> pa.RecordBatch:
        """Serialize entries into one row per bucket. The first column is delta-encoded and all
        columns are split into byte planes, so that similar adjacent entries compress well.

        High bytes that are zero throughout a column are omitted. Each row starts with a header:
        the byte width of each column, then the base value for the deltas.
        """
        hashes = self.route(*columns).view(np.uint64)
        bits = min(self.bits, known_bits + self.hop_bits)
        buckets = (hashes >> 64 - bits).astype(np.uint8 if bits <= 8 else np.uint16)
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets.take(order))
        starts = offsets[:-1]
        first_hashes = hashes[order[starts]]
        first_col, *other_cols = (
            column.view(np.uint64).take(order) for column in columns
        )
        bases = first_col[starts].tobytes()
        salts = first_hashes + reduce_segments(np.add, first_col, offsets)
        deltas = np.empty_like(first_col)
        np.subtract(first_col[1:], first_col[:-1], out=deltas[1:])
        deltas[starts] = 0
        planes = [*map(_byte_planes, (deltas, *other_cols))]
        byte_widths, blobs = bytes(map(len, planes)), []
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            parts = [column[:, start:end].copy() for column in planes]
            blobs.append(b"".join([byte_widths, bases[8 * row : 8 * row + 8], *parts]))
        return pa.record_batch(
            {
                "bucket": (first_hashes >> 64 - bits).view(np.int64),
                "salt": mix64(salts).view(np.int64),
                "entries": pa.array(blobs, pa.binary()),
            }
        )

    def _unpack(self, table: pa.Table) -> np.ndarray:
        width = self.width
        blobs = [np.frombuffer(blob.as_buffer(), np.uint8) for blob in table["entries"]]
        blobs.sort(key=lambda blob: blob[:width].tobytes())
        byte_widths, bases = np.hsplit(
            np.array([blob[: width + 8] for blob in blobs]), [width]
        )
        plane_counts = byte_widths.sum(axis=1).tolist()
        planes = [
            blob[width + 8 :].reshape(count, -1)
            for blob, count in zip(blobs, plane_counts)
        ]
        offsets = counts_to_offsets([blob_planes.shape[1] for blob_planes in planes])
        starts = offsets[:-1]
        matrix = np.zeros((width, offsets[-1], 8), np.uint8)
        width_changes = (
            np.flatnonzero((byte_widths[1:] != byte_widths[:-1]).any(axis=1)) + 1
        )
        for start, end in pairwise(
            np.union1d(width_changes, run_offsets(starts // _CACHED_ENTRIES))
        ):
            plane_iter = iter(np.concatenate(planes[start:end], axis=1))
            for column, num_bytes in zip(
                matrix[:, offsets[start] : offsets[end]], byte_widths[start]
            ):
                for byte in range(num_bytes):
                    column[:, byte] = next(plane_iter)
        columns = matrix.view(np.int64)[:, :, 0]
        bases = np.frombuffer(bases.tobytes(), np.int64)
        last_values = bases + np.add.reduceat(columns[0], starts)
        columns[0, starts] = bases - np.append(0, last_values[:-1])
        np.cumsum(columns[0], out=columns[0])
        return columns

    def receive(
        self, packed: DataFrame, reduce: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call ``reduce`` with the columns of each bucket, as signed integers in arbitrary order.

        A task writes at most ``2 ** hop_bits`` rows at a time, to keep the rows large. Higher
        bucket counts take extra shuffle rounds, each subdividing the previous round's buckets.
        """
        for known_bits in range(self.hop_bits, self.bits, self.hop_bits):
            salt_key = F.pmod("salt", F.lit(1 << (self.bits - known_bits))).alias(
                "part"
            )
            split_bucket = self._on_bucket(
                lambda *columns, known=known_bits: self.pack(columns, known)
            )
            packed = packed.groupBy("bucket", salt_key).applyInArrow(
                split_bucket, PACKED_SCHEMA
            )
        return packed.groupBy("bucket").applyInArrow(self._on_bucket(reduce), schema)

    def _on_bucket(
        self, reduce: Callable[..., pa.RecordBatch]
    ) -> Callable[[pa.Table], pa.Table]:
        def reduce_bucket(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([reduce(*self._unpack(table))])

        return reduce_bucket


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Split unsigned values into one row per byte, lowest first, omitting unused high bytes."""
    num_bytes = (int(values.max(initial=1)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8).T[:num_bytes]
