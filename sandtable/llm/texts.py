"""Vectorized word and character operations on Arrow string columns."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sandtable.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
)

SPACE = 0x20
SLICE_BYTES = 2 << 20

_ASCII_LIMIT = 0x80
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``target_bytes`` to bound memory."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(starts // target_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for chunk in iter_slices(batch["text"], target_bytes):
            yield batch[chunk]


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Build a string column from offsets and UTF-8 bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Extract the strings at the given byte ranges, which must be sorted but may overlap."""
    if (starts[1:] < ends[:-1]).any():
        halves = [
            extract_substrings(data, starts[parity::2], ends[parity::2])
            for parity in (0, 1)
        ]
        indices = np.arange(len(starts), dtype=np.int32)
        return pa.concat_arrays(halves).take(
            indices // 2 + indices % 2 * len(halves[0])
        )
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return from_utf8(offsets, data).take(np.arange(len(starts)) * 2)


def _append_newline(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, stored as byte ranges into ``data``.

    ``data`` holds the texts at ``text_offsets``, each followed by a newline. The words of
    text ``i`` have indices from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split a string column without nulls into words."""
        text_offsets, data = to_utf8(_append_newline(texts))
        is_whitespace = (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return Words(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        values = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        # Either term alone is invertible, allowing crafted collisions with words of other lengths.
        salts = remaining.view(np.uint64) * GOLDEN_GAMMA
        hashes = mix64(values + salts) + mix64(values.byteswap() ^ salts)
        return reduce_segments(np.add, hashes, counts_to_offsets(chunk_counts))


def normalize_texts(
    texts: pa.Array, normalize_char: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts and return their offsets and code points.

    ``normalize_char`` maps any character to one character, or to an empty string to drop it. It is
    used to build a lookup table. In the result, every word is followed by exactly one space, and
    there are no other spaces.
    """
    texts = _append_newline(texts)
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    points = _map_code_points(to_utf8(texts)[1].tobytes(), normalize_char)
    points[offsets[1:] - 1] = SPACE
    offsets, points = _remove_masked(offsets, points, points == 0)
    is_space = points == SPACE
    return _remove_masked(offsets, points, is_space & np.roll(is_space, 1))


def _map_code_points(text: bytes, normalize_char: Callable[[str], str]) -> np.ndarray:
    """Return each character's normalized code point, or 0 if dropped. ASCII skips decoding."""

    def normalize_points(points: Iterable[int]) -> list[int]:
        return [ord(normalize_char(chr(point)) or "\0") for point in points]

    byte_table = np.full(256, _ASCII_LIMIT, np.uint8)
    byte_table[:_ASCII_LIMIT] = np.minimum(
        normalize_points(range(_ASCII_LIMIT)), _ASCII_LIMIT
    )
    ascii_points = np.frombuffer(
        text.translate(byte_table.tobytes(), _CONTINUATION_BYTES), np.uint8
    )

    unmapped_bytes = text.translate(
        None, bytes(np.flatnonzero(byte_table < _ASCII_LIMIT).tolist())
    )
    unmapped_points = np.frombuffer(unmapped_bytes.decode().encode("utf-32-le"), "<u4")
    counts = np.bincount(unmapped_points)
    unique_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[unique_points] = normalize_points(unique_points.tolist())
    points = ascii_points.astype(np.uint32)
    points[ascii_points == _ASCII_LIMIT] = lookup_table.take(unmapped_points)
    return points


def _remove_masked(
    offsets: np.ndarray, values: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    drop_indices = np.flatnonzero(drop_mask)
    return offsets - np.searchsorted(drop_indices, offsets), (
        values[~drop_mask] if len(drop_indices) else values
    )
