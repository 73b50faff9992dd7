"""Partial updates to JSON objects that preserve the exact text of unmodified values."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName

_SEPARATORS = re.compile(r"[\s,:]*")


def apply_patches(body: ColumnOrName, patches: ColumnOrName) -> Column:
    """Apply a list of patches to a valid JSON object. Return null if there are no patches.

    Each patch is a JSON object. Its arrays are appended to existing arrays with the same key, and
    its other members overwrite those in the body.
    """

    @F.arrow_udf("string")
    def patch_bodies(bodies: pa.Array, patch_lists: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), patch_lists.to_pylist())
        return pa.array(
            [
                _patch_object(text, updates) if updates else None
                for text, updates in pairs
            ],
            pa.string(),
        )

    return patch_bodies(body, patches)


def _patch_object(body: str, patches: list[str]) -> str:
    members = _parse_members(body)
    for patch in patches:
        for name, value in _parse_members(patch).items():
            existing = members.get(name, "")
            if value.startswith("[") and existing.startswith("["):
                value = (
                    f"[{','.join(filter(str.strip, (existing[1:-1], value[1:-1])))}]"
                )
            members[name] = value
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items())
        + "}"
    )


def _parse_members(body: str) -> dict[str, str]:
    """Map each top-level key to the raw JSON text of its value."""
    raw_decode = json.JSONDecoder(
        parse_int=str, parse_float=str, strict=False
    ).raw_decode
    members, end = {}, body.index("{") + 1
    while body[start := _SEPARATORS.match(body, end).end()] != "}":
        name, end = raw_decode(body, start)
        start = _SEPARATORS.match(body, end).end()
        _, end = raw_decode(body, start)
        members[name] = body[start:end]
    return members
