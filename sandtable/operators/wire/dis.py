"""Split DIS recordings into frames, decode selected fields and encode frames.

The scan starts at offset 0. A header with a known type and a length that fits the file starts a
frame; otherwise the scan skips 12 bytes, so corruption only affects nearby bytes. A frame is
*complete* (status ``whole``) if its layout, including all declared records, fits its length.

Every operator takes a DataFrame of files with a binary ``content`` column and passes the other
columns through. For a file read in splits, per-file counts are reported per split.
"""

import hashlib
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import dis_layouts as layouts
from sandtable.functions.dis_layouts import (
    BODY_LAYOUTS,
    HEADER,
    HEADER_BYTES,
    FieldType,
    Layout,
)
from sandtable.operators.wire.blobs import (
    BlobBuffer,
    Columns,
    explode_decoded,
    expand_group_indices,
    append_total_rows,
)
from sandtable.operators.wire.ranges import Framing

# Status of each scanned segment. Only the first two are frames.
FRAME_STATUSES = (
    "whole",
    "short_body",
    "unknown_type",
    "bad_length",
    "past_end",
    "tail",
)
WHOLE, SHORT_BODY, UNKNOWN_TYPE, BAD_LENGTH, PAST_END, TAIL = range(len(FRAME_STATUSES))

_KNOWN_TYPE_MASK = bytes(code in layouts.KNOWN_TYPES for code in range(256))
_ABSENT = -1


class _Stops(NamedTuple):
    """Scanned segments (frames or skipped bytes), stored as parallel arrays."""

    row: np.ndarray
    at: np.ndarray
    size: np.ndarray
    pdu_type: np.ndarray
    verdict: np.ndarray

    def pick(self, selector: np.ndarray) -> "_Stops":
        return _Stops(*(values[selector] for values in self))


def _iter_frame_offsets(data: bytes, at: int, end: int) -> Iterator[int]:
    while end - at > HEADER_BYTES:
        yield at
        length = data[at + 8] << 8 | data[at + 9]
        is_frame = _KNOWN_TYPE_MASK[data[at + 2]] and HEADER_BYTES <= length <= end - at
        at += length if is_frame else HEADER_BYTES
    if at < end:
        yield at


def _find_candidate_frames(
    data: np.ndarray, size: int, remaining: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(
        np.frombuffer(_KNOWN_TYPE_MASK, bool)[data[2 : size + 2]]
    )
    lengths = data[positions + 8].astype(np.int64) << 8 | data[positions + 9]
    is_frame = (lengths >= HEADER_BYTES) & (
        positions + np.maximum(lengths, HEADER_BYTES + 1) <= remaining
    )
    return positions[is_frame], (positions + lengths)[is_frame]


FRAMING = Framing(_find_candidate_frames, skip=HEADER_BYTES)


def _read_field(
    blobs: BlobBuffer, at: np.ndarray, field: tuple[int, FieldType]
) -> np.ndarray | pa.Array:
    offset, field_type = field
    if field_type.dtype is None:
        return blobs.cut(at + offset, field_type.size)
    values = blobs.read(at + offset, field_type.dtype)
    return (
        (values.view(np.uint64) >> 16).view(np.int64)
        if field_type == layouts.ID
        else values
    )


def _parse_datums(data: bytes, at: int, end: int) -> list[tuple[int, ...]] | None:
    """Return each datum's position, number and is-variable flag, or None on frame overrun."""
    fixed_count, variable_count = struct.unpack_from(
        ">II", data, at + layouts.DATUM_COUNTS_OFFSET
    )
    at += BODY_LAYOUTS[layouts.SET_DATA].size
    records = []
    for index in range(fixed_count + variable_count):
        records.append((at, index + 1, index >= fixed_count))
        bit_length = (
            struct.unpack_from(">I", data, at + 4)[0] if index >= fixed_count else 0
        )
        at += layouts.DATUM_BYTES + (bit_length + 63) // 64 * 8
        if at > end:
            return None
    return records or [(_ABSENT, 0, False)]


def _parse_beams(data: bytes, at: int, end: int) -> list[tuple[int, ...]] | None:
    """Return the position and number of each system and beam, or None on frame overrun."""
    body = BODY_LAYOUTS[layouts.EMISSIONS]
    system_count = data[at + body.layout["system_count"][0]]
    at += body.size
    records = []
    for system_no in range(1, system_count + 1):
        system_pos, at = at, at + layouts.SYSTEM_BYTES
        if at > end:
            return None
        beam_count = data[system_pos + layouts.SYSTEM["beam_count"][0]]
        if not beam_count:
            records.append((system_pos, system_no, _ABSENT, 0))
        for beam_no in range(1, beam_count + 1):
            beam_pos, at = at, at + layouts.BEAM_BYTES
            if at > end:
                return None
            at += (
                layouts.TARGET_BYTES * data[beam_pos + layouts.BEAM["target_count"][0]]
            )
            records.append((system_pos, system_no, beam_pos, beam_no))
    return None if at > end else records or [(_ABSENT, 0, _ABSENT, 0)]


_NESTED_RECORD_PARSERS = {
    layouts.SET_DATA: _parse_datums,
    layouts.EMISSIONS: _parse_beams,
}


def _is_complete_frame(
    blobs: BlobBuffer, pdu_type: int, at: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the complete frames among frames of one PDU type."""
    body = BODY_LAYOUTS[pdu_type]
    required_bytes = body.size
    if pdu_type in layouts.TYPES_WITH_PARAMETERS:
        required_bytes += layouts.PARAMETER_BYTES * _read_field(
            blobs, at, body.layout["parameter_count"]
        )
    if pdu_type == layouts.SIGNAL:
        required_bytes += _read_field(blobs, at, body.layout["bit_length"]) // 8
    is_complete = lengths >= required_bytes
    if pdu_type in _NESTED_RECORD_PARSERS:
        spans = zip(at[is_complete].tolist(), (at + lengths)[is_complete].tolist())
        is_complete[is_complete.copy()] = [
            _NESTED_RECORD_PARSERS[pdu_type](blobs.data, *span) is not None
            for span in spans
        ]
    return is_complete


def _scan_frames(blobs: BlobBuffer, checked: Sequence[int]) -> _Stops:
    """Scan every value into segments. Only the ``checked`` types are tested for completeness."""
    row_indices, positions = blobs.walk(_iter_frame_offsets)
    remaining = blobs.ends[row_indices] - positions
    is_tail = blobs.file_ends[row_indices] - positions <= HEADER_BYTES
    pdu_types = _read_field(blobs, positions, HEADER["pdu_type"])
    lengths = _read_field(blobs, positions, HEADER["frame_length"])
    is_known = np.frombuffer(_KNOWN_TYPE_MASK, bool)[pdu_types]
    statuses = np.select(
        [is_tail, ~is_known, lengths < HEADER_BYTES, lengths > remaining],
        [TAIL, UNKNOWN_TYPE, BAD_LENGTH, PAST_END],
        WHOLE,
    )
    sizes = np.where(statuses == WHOLE, lengths, np.minimum(remaining, HEADER_BYTES))
    for code in checked:
        indices = np.flatnonzero((statuses == WHOLE) & (pdu_types == code))
        statuses[
            indices[
                ~_is_complete_frame(blobs, code, positions[indices], lengths[indices])
            ]
        ] = SHORT_BODY
    return _Stops(row_indices, positions, sizes, pdu_types, statuses)


def _explode_with_offsets(
    df: DataFrame, schema: str, decoder: Callable[[BlobBuffer], tuple[_Stops, Columns]]
) -> DataFrame:
    def decode_with_offsets(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        segments, columns = decoder(blobs)
        return segments.row, {
            "byte_offset": segments.at - blobs.starts[segments.row],
            **columns,
        }

    return explode_decoded(df, f"byte_offset bigint, {schema}", decode_with_offsets)


def _find_complete_frames(blobs: BlobBuffer, types: Sequence[int]) -> _Stops:
    segments = _scan_frames(blobs, types)
    return segments.pick(
        (segments.verdict == WHOLE) & np.isin(segments.pdu_type, types)
    )


def _layout_to_ddl(layout: Layout) -> str:
    return ", ".join(
        f"{name} {field_type.spark_type}" for name, (_, field_type) in layout.items()
    )


def _read_record(blobs: BlobBuffer, at: np.ndarray, layout: Layout) -> Columns:
    """Read the numeric fields of the record at each position; null where the record is absent."""
    return {
        name: np.ma.array(_read_field(blobs, at, f), mask=at == _ABSENT)
        for name, f in layout.items()
    }


def _read_field_by_type(
    blobs: BlobBuffer, frames: _Stops, types: Sequence[int], name: str
) -> pa.Array:
    """Read a field at its offset for each frame's PDU type; null for types without the field."""
    offsets_by_type = np.full(256, _ABSENT)
    for code in types:
        if name in (layout := HEADER | BODY_LAYOUTS[code].layout):
            offsets_by_type[code], field_type = layout[name]
    offsets = offsets_by_type[frames.pdu_type]
    has_field = offsets != _ABSENT
    values = pa.array(
        _read_field(blobs, (frames.at + offsets)[has_field], (0, field_type))
    )
    return (
        values
        if has_field.all()
        else values.take(pa.array(np.cumsum(has_field) - 1, mask=~has_field))
    )


def headers(files_df: DataFrame) -> DataFrame:
    """Return one row per frame, complete or not, with its number in the file and header fields."""

    def decode_headers(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        segments = _scan_frames(blobs, list(BODY_LAYOUTS))
        frames = segments.pick(segments.verdict <= SHORT_BODY)
        _, index_in_file = expand_group_indices(np.bincount(frames.row))
        extra_columns = {
            "frame_no": index_in_file + 1,
            "is_whole": frames.verdict == WHOLE,
        }
        return (
            frames,
            {name: _read_field(blobs, frames.at, f) for name, f in HEADER.items()}
            | extra_columns,
        )

    schema = f"frame_no bigint, {_layout_to_ddl(HEADER)}, is_whole boolean"
    return _explode_with_offsets(files_df, schema, decode_headers)


def count_frames(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its number of ``frames``, including incomplete ones."""

    def count_batch(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        segments = _scan_frames(blobs, checked=())
        row_count = len(blobs.starts)
        frame_counts = np.bincount(
            segments.row[segments.verdict == WHOLE], minlength=row_count
        )
        return np.arange(row_count), {"frames": frame_counts}

    return explode_decoded(files_df, "frames bigint", count_batch)


def count_frames_by_type(files_df: DataFrame) -> DataFrame:
    """Return ``frames`` and ``total_bytes`` per file and PDU type, including incomplete frames."""

    def count_batch(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        segments = _scan_frames(blobs, checked=())
        frames = segments.pick(segments.verdict == WHOLE)
        group_keys, group_indices = np.unique(
            frames.row * 256 + frames.pdu_type, return_inverse=True
        )
        return group_keys // 256, {
            "pdu_type": group_keys % 256,
            "frames": np.bincount(group_indices),
            "total_bytes": np.bincount(group_indices, frames.size),
        }

    return explode_decoded(
        files_df, "pdu_type int, frames bigint, total_bytes bigint", count_batch
    )


def rejects(files_df: DataFrame) -> DataFrame:
    """Return one row per segment that is not a complete frame, with its size and reject reason."""

    def decode_rejects(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        segments = _scan_frames(blobs, list(BODY_LAYOUTS))
        rejected = segments.pick(segments.verdict != WHOLE)
        return rejected, {
            "byte_count": rejected.size,
            "reason": pa.array(FRAME_STATUSES).take(rejected.verdict),
        }

    return _explode_with_offsets(
        files_df, "byte_count int, reason string", decode_rejects
    )


def compute_frame_digests(files_df: DataFrame) -> DataFrame:
    """Return ``byte_offset``, ``length`` and ``digest`` per complete frame of any known type."""

    def hash_frames(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        segments = _scan_frames(blobs, list(BODY_LAYOUTS))
        frames = segments.pick(segments.verdict == WHOLE)
        spans = zip(frames.at.tolist(), (frames.at + frames.size).tolist())
        digests = [
            hashlib.sha256(blobs.data[start:end]).digest() for start, end in spans
        ]
        return frames, {"length": frames.size, "digest": pa.array(digests, pa.binary())}

    return _explode_with_offsets(files_df, "length int, digest binary", hash_frames)


def build_schema(types: Sequence[int], fields: Sequence[str]) -> str:
    """Return the DDL schema of the columns that ``decode`` adds."""
    known_fields = HEADER | {
        name: f for code in types for name, f in BODY_LAYOUTS[code].layout.items()
    }
    return f"byte_offset bigint, {_layout_to_ddl({name: known_fields[name] for name in fields})}"


def read_with_totals(
    blobs: BlobBuffer, pdu_type: int, fields: Sequence[str]
) -> tuple[np.ndarray, Columns]:
    """Decode one batch for ``decode_with_totals``."""
    layout = HEADER | BODY_LAYOUTS[pdu_type].layout
    segments = _scan_frames(blobs, list(BODY_LAYOUTS))
    is_complete = segments.verdict == WHOLE
    matches_type = segments.pdu_type == pdu_type
    used_frames = segments.pick(is_complete & matches_type)
    other_frames = segments.pick(is_complete & ~matches_type)
    columns = {
        name: _read_field(blobs, used_frames.at, layout[name]) for name in fields
    }
    columns["byte_offset"] = used_frames.at - blobs.starts[used_frames.row]
    totals = {
        name: np.bincount(frames.row, frames.size, len(blobs.starts))
        for name, frames in (("used_bytes", used_frames), ("other_bytes", other_frames))
    }
    return append_total_rows(blobs, used_frames.row, columns, totals)


def decode_with_totals(
    files_df: DataFrame, pdu_type: int, fields: Sequence[str]
) -> DataFrame:
    """Decode one PDU type like ``decode``, adding a totals row per file with a null ``byte_offset``,
    the ``used_bytes`` of the decoded frames and the ``other_bytes`` of all other complete frames.
    """
    schema = (
        f"{build_schema([pdu_type], fields)}, used_bytes bigint, other_bytes bigint"
    )
    return explode_decoded(
        files_df, schema, partial(read_with_totals, pdu_type=pdu_type, fields=fields)
    )


def read_fields(
    blobs: BlobBuffer, types: Sequence[int], fields: Sequence[str]
) -> tuple[np.ndarray, Columns]:
    """Decode one batch for ``decode``."""
    frames = _find_complete_frames(blobs, types)
    columns = {name: _read_field_by_type(blobs, frames, types, name) for name in fields}
    return frames.row, {"byte_offset": frames.at - blobs.starts[frames.row], **columns}


def decode(
    files_df: DataFrame, types: Sequence[int], fields: Sequence[str]
) -> DataFrame:
    """Return one row per complete frame of the given types, with only the requested fields.

    Fields come from the header or from ``BODY_LAYOUTS``. IDs and types stay packed in a bigint.
    """
    return explode_decoded(
        files_df,
        build_schema(types, fields),
        partial(read_fields, types=types, fields=fields),
    )


def decode_timestamps(
    files_df: DataFrame, state_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per frame, complete or not, with its ``pdu_timestamp``. The numeric
    ``state_fields`` are populated only for complete entity state frames."""
    timestamp_layout = {"pdu_timestamp": HEADER["pdu_timestamp"]}
    state_layout = {
        name: BODY_LAYOUTS[layouts.ENTITY_STATE].layout[name] for name in state_fields
    }

    def decode_frames(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        segments = _scan_frames(blobs, [layouts.ENTITY_STATE])
        frames = segments.pick(segments.verdict <= SHORT_BODY)
        is_entity_state = (frames.verdict == WHOLE) & (
            frames.pdu_type == layouts.ENTITY_STATE
        )
        state_columns = _read_record(
            blobs, np.where(is_entity_state, frames.at, _ABSENT), state_layout
        )
        return frames, _read_record(blobs, frames.at, timestamp_layout) | state_columns

    return _explode_with_offsets(
        files_df, _layout_to_ddl(timestamp_layout | state_layout), decode_frames
    )


def signals(files_df: DataFrame) -> DataFrame:
    """Return one row per complete signal frame, with its fields and its ``data`` payload."""
    body = BODY_LAYOUTS[layouts.SIGNAL]
    layout = {"pdu_timestamp": HEADER["pdu_timestamp"]} | body.layout

    def decode_signals(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        frames = _find_complete_frames(blobs, [layouts.SIGNAL])
        columns = {
            name: _read_field(blobs, frames.at, field) for name, field in layout.items()
        }
        payloads = blobs.cut(frames.at + body.size, columns["bit_length"] // 8)
        return frames, columns | {"data": payloads}

    return _explode_with_offsets(
        files_df, f"{_layout_to_ddl(layout)}, data binary", decode_signals
    )


def parameters(files_df: DataFrame) -> DataFrame:
    """Return one row per variable parameter record, with its frame's first ID as ``entity``."""
    types = layouts.TYPES_WITH_PARAMETERS
    first_id_field = BODY_LAYOUTS[layouts.ENTITY_STATE].layout["entity"]

    def decode_parameters(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        frames = _find_complete_frames(blobs, types)
        frame_indices, index_in_frame = expand_group_indices(
            _read_field_by_type(blobs, frames, types, "parameter_count").to_numpy()
        )
        frames = frames.pick(frame_indices)
        fixed_sizes = np.select(
            [frames.pdu_type == t for t in types], [BODY_LAYOUTS[t].size for t in types]
        )
        positions = frames.at + fixed_sizes + index_in_frame * layouts.PARAMETER_BYTES
        return frames, {
            "parameter_no": index_in_frame + 1,
            "pdu_type": frames.pdu_type,
            "entity": _read_field(blobs, frames.at, first_id_field),
            **_read_record(blobs, positions, layouts.PARAMETER),
        }

    schema = f"parameter_no int, pdu_type int, entity bigint, {_layout_to_ddl(layouts.PARAMETER)}"
    return _explode_with_offsets(files_df, schema, decode_parameters)


def _explode_nested_records(
    blobs: BlobBuffer, pdu_type: int, column_count: int
) -> tuple[_Stops, np.ndarray]:
    """Return the complete frames of a type, repeated per nested record, and the record columns."""
    frames = _find_complete_frames(blobs, [pdu_type])
    spans = zip(frames.at.tolist(), (frames.at + frames.size).tolist())
    records = [
        (frame_index, *record)
        for frame_index, span in enumerate(spans)
        for record in _NESTED_RECORD_PARSERS[pdu_type](blobs.data, *span)
    ]
    columns = np.array(records, np.int64).reshape(-1, column_count + 1).T
    return frames.pick(columns[0]), columns[1:]


def datums(files_df: DataFrame) -> DataFrame:
    """Return one row per datum of each complete set-data frame, or one numbered 0 if it has none.

    ``datum_word`` is the value of a fixed datum and the bit length of a variable one.
    """
    layout = BODY_LAYOUTS[layouts.SET_DATA].layout

    def decode_datums(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        frames, (positions, datum_no, is_variable) = _explode_nested_records(
            blobs, layouts.SET_DATA, 3
        )
        data_lengths = (
            _read_field(blobs, positions, layouts.DATUM["datum_word"])
            // 8
            * is_variable
        )
        return frames, {
            "datum_no": datum_no,
            "is_variable": np.ma.array(is_variable == 1, mask=positions == _ABSENT),
            "data": blobs.cut(
                np.maximum(positions, frames.at) + layouts.DATUM_BYTES, data_lengths
            ),
            **_read_record(blobs, frames.at, layout),
            **_read_record(blobs, positions, layouts.DATUM),
        }

    schema = f"datum_no int, {_layout_to_ddl(layout | layouts.DATUM)}, is_variable boolean, data binary"
    return _explode_with_offsets(files_df, schema, decode_datums)


def beams(files_df: DataFrame) -> DataFrame:
    """Return one row per beam of each complete emission frame, with its system and ``targets``.

    A system without beams, or a frame without systems, produces one row numbered 0.
    """
    layout = BODY_LAYOUTS[layouts.EMISSIONS].layout

    def decode_beams(blobs: BlobBuffer) -> tuple[_Stops, Columns]:
        frames, (system_pos, system_no, beam_pos, beam_no) = _explode_nested_records(
            blobs, layouts.EMISSIONS, 4
        )
        beam_columns = _read_record(blobs, beam_pos, layouts.BEAM)
        target_counts = beam_columns["target_count"].filled(0)
        beam_indices, index_in_beam = expand_group_indices(target_counts)
        target_pos = (
            beam_pos[beam_indices]
            + layouts.BEAM_BYTES
            + index_in_beam * layouts.TARGET_BYTES
        )
        list_offsets = np.append(0, np.cumsum(target_counts)).astype(np.int32)
        target_ids = _read_field(blobs, target_pos, (0, layouts.ID))
        return frames, {
            "system_no": system_no,
            "beam_no": beam_no,
            "targets": pa.ListArray.from_arrays(
                list_offsets, target_ids, mask=pa.array(beam_pos == _ABSENT)
            ),
            **_read_record(blobs, frames.at, layout),
            **_read_record(blobs, system_pos, layouts.SYSTEM),
            **beam_columns,
        }

    records_ddl = _layout_to_ddl(layout | layouts.SYSTEM | layouts.BEAM)
    schema = f"system_no int, beam_no int, {records_ddl}, targets array<bigint>"
    return _explode_with_offsets(files_df, schema, decode_beams)


def encode(pdu_type: int, length: int, values: Mapping[str, Column]) -> Column:
    """Encode the given numeric fields as a frame of ``length`` bytes; all other bytes are 0."""
    layout = HEADER | BODY_LAYOUTS[pdu_type].layout
    values = {"pdu_type": F.lit(pdu_type), "frame_length": F.lit(length), **values}
    fields = [layout[name] for name in values]

    @F.arrow_udf("binary")
    def encode_frames(*columns: pa.Array) -> pa.Array:
        frames = np.zeros((len(columns[0]), length), np.uint8)
        for (offset, field_type), column in zip(fields, columns):
            field_bytes = (
                column.to_numpy().astype(field_type.dtype)[:, None].view(np.uint8)
            )
            frames[:, offset : offset + field_type.size] = field_bytes[
                :, -field_type.size :
            ]
        buffers = [None, pa.py_buffer(frames)]
        return pa.Array.from_buffers(pa.binary(length), len(frames), buffers).cast(
            pa.binary()
        )

    return encode_frames(*values.values())
