"""Split length-prefixed protobuf recordings into frames, and decode and encode those frames.

A file is a sequence of frames: a big-endian 32-bit length followed by that many body bytes. An
invalid length stops parsing of the file, because nothing after it can be trusted. A malformed
body invalidates only its own frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.operators.wire.blobs import (
    BlobBuffer,
    Columns,
    explode_decoded,
    expand_group_indices,
    append_total_rows,
)
from sandtable.operators.wire.ranges import Framing

PREFIX_BYTES = 4
MAX_BODY_BYTES = 1_000_000
MAX_POSSIBLE_BODY_BYTES = 2**31 - 1

# Protobuf field numbers, one line per message type: body, content, update or destruction,
# position, and the single-field wrapper messages that hold an ID or a heading.
CONTEXT, CONTENT, CLIENT_ID = 1, 2, 3
UPDATE, DESTRUCTION = 43, 44
KNOWLEDGE = 1
KNOWLEDGE_GROUP = 2
PERTINENCE = 3
POSITION = 8
DIRECTION = 9
SPEED = 10
HEIGHT = 26
LATITUDE, LONGITUDE = 1, 2
WRAPPED = 1

STATUSES = ("ok", "invalid_body", "short_prefix", "bad_length", "past_end")
OK, INVALID_BODY, SHORT_PREFIX, BAD_LENGTH, PAST_END = range(len(STATUSES))

# Schema of a decoded message. Columns of a missing update or destruction message are null,
# while a missing numeric field within a present message defaults to 0.
FIELDS = {
    "context": "bigint",
    "client_id": "bigint",
    "knowledge_id": "bigint",
    "knowledge_group_id": "bigint",
    "pertinence": "bigint",
    "has_position": "boolean",
    "latitude": "double",
    "longitude": "double",
    "height": "double",
    "heading": "bigint",
    "speed": "bigint",
    "destroyed_id": "bigint",
    "destroyed_group_id": "bigint",
}

_VARINT, _FIXED64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED32 = range(6)
_OVERRUN_SENTINEL = 1 << 60
_FRAMES_PER_SLICE = 16_384


def _read_varints(blobs: BlobBuffer, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and end offset of the varint at each offset.

    A varint longer than ten bytes gets ``_OVERRUN_SENTINEL`` as its end offset.
    """
    byte = blobs.read(at, "u1")
    value, varint_end = byte & 0x7F, at + 1
    pending = np.flatnonzero(byte > 0x7F)
    for shift in range(7, 70, 7):
        if not len(pending):
            break
        byte = blobs.read(varint_end[pending], "u1")
        value[pending] |= (byte & 0x7F) << shift
        varint_end[pending] += 1
        pending = pending[byte > 0x7F]
    varint_end[pending] = _OVERRUN_SENTINEL
    return value, varint_end


class _MessageBatch:
    """Vectorized parser for messages of one type: one NumPy pass per field, not per message.

    ``frame_idx`` maps each message to its frame. Frames with malformed messages are flagged in the
    shared ``invalid`` mask. As in any protobuf parser, the last value of a duplicated field wins.
    """

    def __init__(
        self,
        blobs: BlobBuffer,
        invalid: np.ndarray,
        frame_idx: np.ndarray,
        at: np.ndarray,
        end: np.ndarray,
    ):
        self._blobs, self._invalid = blobs, invalid
        self.present = np.zeros(len(invalid), bool)
        self.present[frame_idx] = True
        parsed_fields = [np.zeros((6, 0), np.int64)]
        depth, active = np.zeros_like(at), at < end
        while active.any():
            frame_idx = frame_idx[active]
            at = at[active]
            end = end[active]
            depth = depth[active]
            tag, start = _read_varints(blobs, at)
            wire_type = tag & 7
            value, varint_end = _read_varints(blobs, start)
            length = np.where(
                (value < 0) | (value > MAX_POSSIBLE_BODY_BYTES),
                _OVERRUN_SENTINEL,
                value,
            )
            ends = [
                varint_end,
                start + 8,
                varint_end + length,
                start,
                start,
                start + 4,
                _OVERRUN_SENTINEL,
                _OVERRUN_SENTINEL,
            ]
            at = np.choose(wire_type, ends)
            depth = depth - (wire_type == _GROUP_END)
            malformed = (at > end) | (tag < 8) | (tag > 0xFFFFFFFF) | (depth < 0)
            start = np.where(wire_type == _DELIMITED, varint_end, start)
            parsed_fields.append(
                np.stack([frame_idx, tag, depth, value, start, at])[:, ~malformed]
            )
            depth = depth + (wire_type == _GROUP_START)
            invalid[frame_idx[malformed | ((at == end) & (depth > 0))]] = True
            active = ~malformed & (at < end)
        self._frame, self._tag, self._depth, self._value, self._start, self._end = (
            np.hstack(parsed_fields)
        )
        self._check_groups()

    def _check_groups(self) -> None:
        """Flag frames where paired start- and end-group tags at a depth differ in field number."""
        wire_type = self._tag & 7
        is_group_tag = (wire_type == _GROUP_START) | (wire_type == _GROUP_END)
        group_idx = np.flatnonzero(is_group_tag & ~self._invalid[self._frame])
        group_idx = group_idx[
            np.lexsort((self._start[group_idx], self._depth[group_idx]))
        ]
        mismatched = self._tag[group_idx[::2]] + 1 != self._tag[group_idx[1::2]]
        self._invalid[self._frame[group_idx[::2]][mismatched]] = True

    def _find(self, field_number: int, wire_type: int) -> np.ndarray:
        fields = np.flatnonzero(
            (self._tag == field_number << 3 | wire_type) & (self._depth == 0)
        )
        return fields[np.argsort(self._start[fields], kind="stable")]

    def _per_frame(self, fields: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.present), values.dtype)
        result[self._frame[fields]] = values
        return result

    def nested(self, field_number: int) -> _MessageBatch:
        fields = self._find(field_number, _DELIMITED)
        return _MessageBatch(
            self._blobs,
            self._invalid,
            self._frame[fields],
            self._start[fields],
            self._end[fields],
        )

    def integer(self, field_number: int, dtype: type = np.int32) -> np.ndarray:
        fields = self._find(field_number, _VARINT)
        return self._per_frame(fields, self._value[fields].astype(dtype))

    def real(self, field_number: int, wire_type: int) -> np.ndarray:
        fields = self._find(field_number, wire_type)
        dtype = "<f8" if wire_type == _FIXED64 else "<f4"
        return self._per_frame(fields, self._blobs.read(self._start[fields], dtype))

    def lowest_field(self) -> np.ndarray:
        lowest = np.full(len(self.present), _OVERRUN_SENTINEL)
        is_top_level = self._depth == 0
        np.minimum.at(lowest, self._frame[is_top_level], self._tag[is_top_level] >> 3)
        return np.ma.array(lowest % _OVERRUN_SENTINEL, mask=lowest == _OVERRUN_SENTINEL)


class _Frames(NamedTuple):
    row: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    status: np.ndarray


def _iter_frame_offsets(data: bytes, at: int, end: int, longest: int) -> Iterator[int]:
    read_prefix = struct.Struct(">I").unpack_from
    while at < end:
        yield at
        (length,) = read_prefix(data, at)
        if not 0 < length <= longest:
            return
        at += PREFIX_BYTES + length


def build_framing(longest: int | None) -> Framing:
    """Build the framing rules for bodies of up to ``longest`` bytes, or any length if None."""

    def find_candidate_frames(
        data: np.ndarray, size: int, remaining: int
    ) -> tuple[np.ndarray, ...]:
        lengths = np.ndarray(size, ">u4", data, strides=(1,)).astype(np.uint32)
        starts = np.flatnonzero(
            (lengths > 0) & (lengths <= (longest or MAX_POSSIBLE_BODY_BYTES))
        )
        ends = starts + PREFIX_BYTES + lengths[starts]
        return starts[ends <= remaining], ends[ends <= remaining]

    return Framing(find_candidate_frames, skip=None)


def _scan_frames(
    blobs: BlobBuffer, longest: int | None, first_only: bool = False
) -> _Frames:
    """Locate frames from their length prefixes, without parsing the bodies."""
    longest = longest or MAX_POSSIBLE_BODY_BYTES
    if first_only:
        row_idx = np.flatnonzero(blobs.ends > blobs.starts)
        at = blobs.starts[row_idx]
    else:
        row_idx, at = blobs.walk(partial(_iter_frame_offsets, longest=longest))
    body_start = at + PREFIX_BYTES
    length = blobs.read(at, ">u4")
    remaining = blobs.ends[row_idx] - body_start
    status = np.select(
        [remaining < 0, (length == 0) | (length > longest), length > remaining],
        [SHORT_PREFIX, BAD_LENGTH, PAST_END],
        OK,
    )
    return _Frames(row_idx, at - blobs.starts[row_idx], length, status)


def _read_bodies(
    blobs: BlobBuffer, frames: _Frames, column_names: Sequence[str]
) -> Columns:
    """Decode the given columns for all frames, in slices to keep temporary arrays small."""
    slices = []
    for start in range(0, max(len(frames.row), 1), _FRAMES_PER_SLICE):
        frame_slice = _Frames(
            *(values[start : start + _FRAMES_PER_SLICE] for values in frames)
        )
        columns = _read_slice(blobs, frame_slice)
        slices.append([columns[name] for name in column_names])
    return {
        name: np.ma.concatenate(parts)
        for name, parts in zip(column_names, zip(*slices))
    }


def _read_slice(blobs: BlobBuffer, frames: _Frames) -> Columns:
    """Decode the ``FIELDS`` columns, plus each frame's final ``status`` and ``content_field``."""
    invalid = np.zeros(len(frames.row), bool)
    ok_idx = np.flatnonzero(frames.status == OK)
    body_start = (blobs.starts[frames.row] + frames.offset + PREFIX_BYTES)[ok_idx]
    body = _MessageBatch(
        blobs, invalid, ok_idx, body_start, body_start + frames.length[ok_idx]
    )
    content = body.nested(CONTENT)
    update = content.nested(UPDATE)
    destruction = content.nested(DESTRUCTION)
    position = update.nested(POSITION)
    update_columns = {
        "knowledge_id": update.nested(KNOWLEDGE).integer(WRAPPED, np.uint32),
        "knowledge_group_id": update.nested(KNOWLEDGE_GROUP).integer(
            WRAPPED, np.uint32
        ),
        "pertinence": update.integer(PERTINENCE),
        "latitude": position.real(LATITUDE, _FIXED64),
        "longitude": position.real(LONGITUDE, _FIXED64),
        "height": update.real(HEIGHT, _FIXED32),
        "heading": update.nested(DIRECTION).integer(WRAPPED),
        "speed": update.integer(SPEED),
    }
    destruction_columns = {
        "destroyed_id": destruction.nested(KNOWLEDGE).integer(WRAPPED, np.uint32),
        "destroyed_group_id": destruction.nested(KNOWLEDGE_GROUP).integer(
            WRAPPED, np.uint32
        ),
    }
    status = np.where(invalid, INVALID_BODY, frames.status)
    return {
        "status": status,
        "content_field": np.ma.array(content.lowest_field(), mask=status != OK),
        "context": body.integer(CONTEXT),
        "client_id": body.integer(CLIENT_ID),
        "has_position": position.present,
        **{
            name: np.ma.array(v, mask=~update.present)
            for name, v in update_columns.items()
        },
        **{
            name: np.ma.array(v, mask=~destruction.present)
            for name, v in destruction_columns.items()
        },
    }


def frame_counts(
    files_df: DataFrame, longest: int | None = MAX_BODY_BYTES
) -> DataFrame:
    """Return one row per file with its ``frames`` count, including frames with invalid bodies."""

    def count_batch(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        frames = _scan_frames(blobs, longest)
        num_rows = len(blobs.starts)
        counts = np.bincount(frames.row[frames.status == OK], minlength=num_rows)
        return np.arange(num_rows), {"frames": counts}

    return explode_decoded(files_df, "frames bigint", count_batch)


def parse_frames(
    files_df: DataFrame, longest: int | None = MAX_BODY_BYTES
) -> DataFrame:
    """Return one row per frame with its status, plus a row where a framing error stops parsing.

    ``content_field`` is the lowest field number in a valid body's content, which identifies the
    message type.
    """

    def parse_batch(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        frames = _scan_frames(blobs, longest)
        bodies = _read_bodies(blobs, frames, ["status", "content_field"])
        _, index_in_file = expand_group_indices(np.bincount(frames.row))
        return frames.row, {
            "byte_offset": frames.offset,
            "frame_no": index_in_file + 1,
            "status": pa.array(STATUSES).take(bodies["status"]),
            "body_length": np.ma.array(
                frames.length, mask=frames.status == SHORT_PREFIX
            ),
            "content_field": bodies["content_field"],
        }

    schema = "byte_offset bigint, frame_no bigint, status string, body_length bigint, content_field int"
    return explode_decoded(files_df, schema, parse_batch)


def schema_of(fields: Sequence[str]) -> str:
    """Return the DDL schema string for the given subset of ``FIELDS``."""
    return ", ".join(f"{name} {FIELDS[name]}" for name in fields)


def read_fields(
    blobs: BlobBuffer,
    fields: Sequence[str],
    longest: int | None,
    first_only: bool = False,
) -> tuple[np.ndarray, Columns]:
    """Decode one batch for ``decode``. Each row also includes its size in ``frame_bytes``."""
    frames = _scan_frames(blobs, longest, first_only)
    bodies = _read_bodies(blobs, frames, ["status", *fields])
    valid_idx = np.flatnonzero(bodies["status"] == OK)
    frame_columns = {
        "byte_offset": frames.offset[valid_idx],
        "frame_bytes": frames.length[valid_idx] + PREFIX_BYTES,
    }
    return frames.row[valid_idx], frame_columns | {
        name: bodies[name][valid_idx] for name in fields
    }


def decode(
    files_df: DataFrame,
    fields: Sequence[str],
    first_only: bool = False,
    longest: int | None = MAX_BODY_BYTES,
) -> DataFrame:
    """Return one row per frame with a valid body, with the requested ``FIELDS`` columns.

    With ``first_only``, only the frame at offset 0 is decoded, as for a live feed message.
    A body larger than ``longest`` bytes stops parsing of its file; None allows any length.
    """
    decode_batch = partial(
        read_fields, fields=fields, longest=longest, first_only=first_only
    )
    return explode_decoded(
        files_df, f"byte_offset bigint, {schema_of(fields)}", decode_batch
    )


def read_with_totals(
    blobs: BlobBuffer, fields: Sequence[str], longest: int | None
) -> tuple[np.ndarray, Columns]:
    """Decode one batch for ``decode_with_totals``."""
    row_idx, columns = read_fields(blobs, fields, longest)
    used_bytes = np.bincount(row_idx, columns["frame_bytes"], len(blobs.starts))
    return append_total_rows(blobs, row_idx, columns, {"used_bytes": used_bytes})


def decode_with_totals(
    files_df: DataFrame, fields: Sequence[str], longest: int | None = None
) -> DataFrame:
    """Decode frames like ``decode``, and add a totals row for each file.

    The totals row has a null ``byte_offset`` and the size of the file's valid frames in
    ``used_bytes``. Bodies may have any length unless ``longest`` is set.
    """
    decode_batch = partial(read_with_totals, fields=fields, longest=longest)
    return explode_decoded(
        files_df,
        f"byte_offset bigint, {schema_of(fields)}, used_bytes bigint",
        decode_batch,
    )


def _concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b""))


def _to_binary_array(byte_matrix: np.ndarray, used_mask: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(used_mask.sum(axis=1))).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(byte_matrix[used_mask].astype(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_matrix), buffers)


def _encode_varints(values: pa.Array | list[int]) -> pa.Array:
    unsigned = np.asarray(values, np.int64).view(np.uint64)
    shifts = np.arange(
        0, max(int(unsigned.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = unsigned[:, None] >> shifts
    return _to_binary_array(
        np.where(shifted > 0x7F, shifted | 0x80, shifted), (shifted > 0) | (shifts == 0)
    )


def _encode_fixed(values: pa.Array, dtype: str) -> pa.Array:
    byte_matrix = values.to_numpy().astype(dtype)[:, None].view(np.uint8)
    return _to_binary_array(byte_matrix, np.ones(byte_matrix.shape, bool))


def _encode_tagged_field(
    field_number: int, wire_type: int, *parts: pa.Array
) -> pa.Array:
    return _concat_binary(_encode_varints([field_number << 3 | wire_type])[0], *parts)


def _encode_integer_field(field_number: int, values: pa.Array) -> pa.Array:
    return _encode_tagged_field(field_number, _VARINT, _encode_varints(values))


def _encode_message_field(field_number: int, *fields: pa.Array) -> pa.Array:
    body = _concat_binary(*fields)
    return _encode_tagged_field(
        field_number, _DELIMITED, _encode_varints(pc.binary_length(body)), body
    )


def encode_update(struct_col: Column) -> Column:
    """Encode a struct column as a length-prefixed frame containing one update message.

    The struct must have non-null ``context``, ``client_id``, ``knowledge_id``,
    ``knowledge_group_id``, ``pertinence``, ``latitude``, ``longitude`` and ``height`` fields.
    Every field is serialized, even when it is 0.
    """

    def encode_frames(rows: pa.Array) -> pa.Array:
        update = _encode_message_field(
            UPDATE,
            _encode_message_field(
                KNOWLEDGE, _encode_integer_field(WRAPPED, rows.field("knowledge_id"))
            ),
            _encode_message_field(
                KNOWLEDGE_GROUP,
                _encode_integer_field(WRAPPED, rows.field("knowledge_group_id")),
            ),
            _encode_integer_field(PERTINENCE, rows.field("pertinence")),
            _encode_message_field(
                POSITION,
                _encode_tagged_field(
                    LATITUDE, _FIXED64, _encode_fixed(rows.field("latitude"), "<f8")
                ),
                _encode_tagged_field(
                    LONGITUDE, _FIXED64, _encode_fixed(rows.field("longitude"), "<f8")
                ),
            ),
            _encode_tagged_field(
                HEIGHT, _FIXED32, _encode_fixed(rows.field("height"), "<f4")
            ),
        )
        body = _concat_binary(
            _encode_integer_field(CONTEXT, rows.field("context")),
            _encode_message_field(CONTENT, update),
            _encode_integer_field(CLIENT_ID, rows.field("client_id")),
        )
        return _concat_binary(_encode_fixed(pc.binary_length(body), ">u4"), body)

    return F.arrow_udf(encode_frames, "binary")(struct_col)
