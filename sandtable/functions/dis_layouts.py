"""Byte layouts of the supported DIS (IEEE 1278.1) messages. All are big-endian."""

from typing import NamedTuple


class FieldType(NamedTuple):
    """Storage format of a field: size in bytes, NumPy dtype and Spark type."""

    size: int
    dtype: str | None
    spark_type: str


U8 = FieldType(1, ">u1", "int")
U16 = FieldType(2, ">u2", "int")
U32 = FieldType(4, ">u4", "bigint")
I64 = FieldType(8, ">i8", "bigint")
F32 = FieldType(4, ">f4", "double")
F64 = FieldType(8, ">f8", "double")
ID = FieldType(6, ">u8", "bigint")
TYPE = FieldType(8, ">u8", "bigint")
MARKING = FieldType(11, None, "binary")

Layout = dict[str, tuple[int, FieldType]]


def _fields_at(offset: int, field_type: FieldType, names: str) -> Layout:
    """Build the layout for consecutive fields of the same type, starting at a byte offset."""
    return {
        name: (offset + i * field_type.size, field_type)
        for i, name in enumerate(names.split())
    }


HEADER_BYTES = 12
HEADER = (
    _fields_at(0, U8, "version exercise_number pdu_type family")
    | _fields_at(4, U32, "pdu_timestamp")
    | _fields_at(8, U16, "frame_length")
    | _fields_at(10, U8, "pdu_status")
)

# PDU types accepted as valid frames. Any other type byte is treated as corrupt data.
KNOWN_TYPES = (
    *range(1, 8),
    *range(9, 28),
    *(29, 31, 32, 36, 37, 40, 41, 43, 44, 45, 51, 52),
    *range(54, 64),
    *(66, 67, 69),
)

ENTITY_STATE = 1
FIRE = 2
DETONATION = 3
COLLISION = 4
SET_DATA = 19
EMISSIONS = 23
TRANSMITTER = 25
SIGNAL = 26
ENTITY_UPDATE = 67


class BodyLayout(NamedTuple):
    """Layout of a PDU type: name, size excluding repeated records, and fixed fields."""

    name: str
    size: int
    layout: Layout


BODY_LAYOUTS = {
    ENTITY_STATE: BodyLayout(
        "EntityState",
        144,
        _fields_at(12, ID, "entity")
        | _fields_at(18, U8, "force_id")
        | _fields_at(20, TYPE, "entity_type alternative_type")
        | _fields_at(36, F32, "vx vy vz")
        | _fields_at(48, F64, "x y z")
        | _fields_at(72, F32, "psi theta phi")
        | _fields_at(84, U32, "appearance")
        | _fields_at(88, U8, "dr_algorithm")
        | _fields_at(104, F32, "ax ay az wx wy wz")
        | _fields_at(128, U8, "character_set")
        | _fields_at(129, MARKING, "marking")
        | _fields_at(140, U32, "capabilities")
        | _fields_at(19, U8, "parameter_count"),
    ),
    FIRE: BodyLayout(
        "Fire",
        96,
        _fields_at(12, ID, "firing_entity target_entity munition_entity event")
        | _fields_at(36, U32, "mission")
        | _fields_at(40, F64, "x y z")
        | _fields_at(64, TYPE, "munition_type")
        | _fields_at(72, U16, "warhead fuse quantity rate")
        | _fields_at(80, F32, "vx vy vz range_m"),
    ),
    DETONATION: BodyLayout(
        "Detonation",
        104,
        _fields_at(12, ID, "firing_entity target_entity munition_entity event")
        | _fields_at(36, F32, "vx vy vz")
        | _fields_at(48, F64, "x y z")
        | _fields_at(72, TYPE, "munition_type")
        | _fields_at(80, U16, "warhead fuse quantity rate")
        | _fields_at(88, F32, "rel_x rel_y rel_z")
        | _fields_at(100, U8, "result parameter_count"),
    ),
    COLLISION: BodyLayout(
        "Collision",
        60,
        _fields_at(12, ID, "issuing_entity colliding_entity event")
        | _fields_at(30, U8, "collision_type")
        | _fields_at(32, F32, "vx vy vz mass rel_x rel_y rel_z"),
    ),
    SET_DATA: BodyLayout(
        "SetData",
        40,
        _fields_at(12, ID, "originating_entity receiving_entity")
        | _fields_at(24, U32, "request_no"),
    ),
    EMISSIONS: BodyLayout(
        "ElectromagneticEmissions",
        28,
        _fields_at(12, ID, "emitting_entity event")
        | _fields_at(24, U8, "update_indicator system_count"),
    ),
    TRANSMITTER: BodyLayout(
        "Transmitter",
        104,
        _fields_at(12, ID, "entity")
        | _fields_at(18, U16, "radio")
        | _fields_at(20, TYPE, "radio_type")
        | _fields_at(28, U8, "transmit_state input_source")
        | _fields_at(32, F64, "x y z")
        | _fields_at(72, I64, "frequency")
        | _fields_at(80, F32, "bandwidth power"),
    ),
    SIGNAL: BodyLayout(
        "Signal",
        32,
        _fields_at(12, ID, "entity")
        | _fields_at(18, U16, "radio encoding link_type")
        | _fields_at(24, U32, "sample_rate")
        | _fields_at(28, U16, "bit_length samples"),
    ),
    ENTITY_UPDATE: BodyLayout(
        "EntityStateUpdate",
        72,
        _fields_at(12, ID, "entity")
        | _fields_at(20, F32, "vx vy vz")
        | _fields_at(32, F64, "x y z")
        | _fields_at(56, F32, "psi theta phi")
        | _fields_at(68, U32, "appearance")
        | _fields_at(19, U8, "parameter_count"),
    ),
}

# Repeated records that follow the fixed fields, with their number given by a count field.
PARAMETER_BYTES = 16
PARAMETER = (
    _fields_at(0, U8, "record_type")
    | _fields_at(1, F64, "field1")
    | _fields_at(9, U32, "field2")
    | _fields_at(13, U16, "field3")
    | _fields_at(15, U8, "field4")
)
TYPES_WITH_PARAMETERS = (ENTITY_STATE, DETONATION, ENTITY_UPDATE)

DATUM_COUNTS_OFFSET = 32
DATUM_BYTES = 8
DATUM = _fields_at(0, U32, "datum_id datum_word")

SYSTEM_BYTES = 20
SYSTEM = (
    _fields_at(1, U8, "beam_count")
    | _fields_at(4, U16, "emitter_name")
    | _fields_at(6, U8, "emitter_function emitter_number")
)
BEAM_BYTES = 52
BEAM = (
    _fields_at(1, U8, "beam_number")
    | _fields_at(4, F32, "frequency frequency_range power pulse_rate pulse_width")
    | _fields_at(44, U8, "beam_function target_count")
)
TARGET_BYTES = 8
