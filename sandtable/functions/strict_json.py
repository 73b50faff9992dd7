"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` alone ignores trailing content and returns partial results for truncated input.
To detect both, the input is wrapped in an envelope with a trailing sentinel field, which is
only parsed if the input ends where its JSON value ends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a single JSON object into a struct of ``fields`` (``name:type, ...``).

    Any other input returns null. A field with a type mismatch, such as a quoted number, becomes
    null without affecting the other fields.
    """
    return _parse(to_column(text), "{", f"struct<{fields}>")


def parse_array(text: ColumnOrName, fields: str) -> Column:
    """Parse a single JSON array into structs of ``fields``. Any other input returns null."""
    return _parse(to_column(text), "[", f"array<struct<{fields}>>")


def _parse(text: Column, open_bracket: str, data_type: str) -> Column:
    sentinel = F.octet_length(text)
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit('],"mark":'), sentinel, F.lit("}")
    )

    def parse_envelope(item_type: str) -> Column:
        return F.from_json(
            envelope, f"items array<{item_type}>, mark int, flaw string", _OPTIONS
        )

    def extract_single_item(parsed: Column) -> Column:
        # A corrupt record means a syntax error or a type mismatch. Only a syntax error also fails
        # when the items are parsed as strings.
        well_formed = (
            parsed["flaw"].isNull() | parse_envelope("string")["flaw"].isNull()
        )
        items = parsed["items"]
        return F.when(
            (parsed["mark"] == sentinel) & (F.size(items) == 1) & well_formed, items[0]
        )

    # Bind the parsed value to a lambda variable via a one-element array so it is parsed only once.
    validated = F.transform(F.array(parse_envelope(data_type)), extract_single_item)[0]
    return F.when(text.rlike(rf"\A\s*\{open_bracket}"), validated)
