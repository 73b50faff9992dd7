"""Human-readable formatting of bit-packed DIS fields.

IDs and types are each decoded as a single bigint, which is cheap to group, join and shuffle.
They are formatted as strings only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName

# Bit widths of site:application:number and of
# kind:domain:country:category:subcategory:specific:extra.
ID_BITS = (16, 16, 16)
TYPE_BITS = (8, 8, 16, 8, 8, 8, 8)


def _extract_bit_field(
    packed: ColumnOrName, widths: tuple[int, ...], index: int
) -> Column:
    shifted = F.shiftright(packed, sum(widths[index + 1 :]))
    return shifted.bitwiseAND((1 << widths[index]) - 1).cast("int")


def _format_bit_fields(packed: ColumnOrName, widths: tuple[int, ...]) -> Column:
    parts = [_extract_bit_field(packed, widths, index) for index in range(len(widths))]
    return F.when(F.isnotnull(packed), F.concat_ws(":", *parts))


def pack(widths: tuple[int, ...], *parts: Column | int) -> Column:
    """Pack the leading parts of an ID or type into a bigint. Omitted parts default to 0."""
    packed = F.lit(0).cast("bigint")
    for index, part in enumerate(parts):
        shift = sum(widths[index + 1 :])
        packed = packed.bitwiseOR(F.shiftleft(F.lit(part).cast("bigint"), shift))
    return packed


def id_text(packed: ColumnOrName) -> Column:
    """Format a packed ID as ``site:application:number``."""
    return _format_bit_fields(packed, ID_BITS)


def id_number(packed: ColumnOrName) -> Column:
    """Extract the last component (``number``) of a packed ID."""
    return _extract_bit_field(packed, ID_BITS, 2)


def type_text(packed: ColumnOrName) -> Column:
    """Format a packed type as ``kind:domain:country:category:subcategory:specific:extra``."""
    return _format_bit_fields(packed, TYPE_BITS)


def type_kind(packed: ColumnOrName) -> Column:
    """Extract the kind from an entity type, such as platform or life form."""
    return _extract_bit_field(packed, TYPE_BITS, 0)


def type_domain(packed: ColumnOrName) -> Column:
    """Extract the domain from an entity type, such as land or air."""
    return _extract_bit_field(packed, TYPE_BITS, 1)


def marking_text(marking: ColumnOrName) -> Column:
    """Decode a marking as Latin-1 and remove NUL characters."""
    return F.replace(F.decode(marking, "ISO-8859-1"), F.lit("\0"))


def to_hex(data: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(data))
