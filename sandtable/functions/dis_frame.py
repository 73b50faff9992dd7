"""Expressions that decode the DIS frame at the start of a binary value.

A live message contains a single frame, so no iteration is needed and its fields can be decoded
entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions import dis_layouts as layouts
from sandtable.functions.dis_layouts import (
    BODY_LAYOUTS,
    ENTITY_STATE,
    F32,
    F64,
    HEADER,
    MARKING,
    FieldType,
)

# Exponent and fraction bit widths of the IEEE 754 formats.
_FLOAT_BITS = {F32: (8, 23), F64: (11, 52)}


def _decode_integer_sql(col_name: str, field: tuple[int, FieldType]) -> str:
    offset, field_type = field
    return f"CAST(conv(hex(substring({col_name}, {offset + 1}, {field_type.size})), 16, -10) AS bigint)"


def _decode_float_sql(bits: str, exponent_bits: int, fraction_bits: int) -> str:
    max_exponent = (1 << exponent_bits) - 1
    implicit_bit = 1 << fraction_bits
    exponent = f"(shiftright({bits}, {fraction_bits}) & {max_exponent})"
    fraction = f"({bits} & {implicit_bit - 1})"
    shift = max_exponent // 2 + fraction_bits
    return f"""
        if(shiftright({bits}, {exponent_bits + fraction_bits}) = 0, 1D, -1D) * CASE {exponent}
            WHEN {max_exponent} THEN double(if({fraction} = 0, 'Infinity', 'NaN'))
            WHEN 0 THEN {fraction} * pow(2, {1 - shift})
            ELSE ({fraction} + {implicit_bit}) * pow(2, {exponent} - {shift}) END"""


def read(col_name: str, field: tuple[int, FieldType]) -> Column:
    """Decode a frame field from the binary column ``col_name``, matching the file decoder."""
    offset, field_type = field
    if field_type == MARKING:
        return F.substring(col_name, offset + 1, field_type.size)
    if field_type in _FLOAT_BITS:
        return F.expr(
            _decode_float_sql(
                _decode_integer_sql(col_name, field), *_FLOAT_BITS[field_type]
            )
        )
    return F.expr(
        f"CAST({_decode_integer_sql(col_name, field)} AS {field_type.spark_type})"
    )


def is_frame(col_name: str) -> Column:
    """Check whether the value starts with a frame of a known type. Its body may be incomplete."""
    return F.expr(f"""
        length({col_name}) > {layouts.HEADER_BYTES}
        AND {_decode_integer_sql(col_name, HEADER["pdu_type"])} IN {layouts.KNOWN_TYPES}
        AND {_decode_integer_sql(col_name, HEADER["frame_length"])}
            BETWEEN {layouts.HEADER_BYTES} AND length({col_name})""")


def is_entity_state(col_name: str) -> Column:
    """Check whether the value starts with a complete Entity State PDU."""
    body = BODY_LAYOUTS[ENTITY_STATE]
    parameter_count = _decode_integer_sql(col_name, body.layout["parameter_count"])
    return F.expr(
        f"""
        {_decode_integer_sql(col_name, HEADER["pdu_type"])} = {ENTITY_STATE}
        AND {_decode_integer_sql(col_name, HEADER["frame_length"])}
            BETWEEN {body.size} + {layouts.PARAMETER_BYTES} * {parameter_count} AND length({col_name})"""
    )
