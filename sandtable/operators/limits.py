"""Limits on how much data a load reads. Anything they exclude is recorded as data loss."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.keys import MAX_FILE_BYTES
from sandtable.operators.wire.protobuf import MAX_BODY_BYTES


@dataclass(frozen=True)
class Limits:
    """Read limits for files, documents and protobuf bodies. None means no limit."""

    file_bytes: int | None = None
    pages: int | None = None
    characters: int | None = None
    body_bytes: int | None = None

    @staticmethod
    def parse(text: str) -> "Limits":
        """Parse limits from a string such as ``pages=200,characters=5000000`` or ``none``."""
        settings = (
            [] if text == "none" else [item.split("=") for item in text.split(",")]
        )
        return replace(NO_LIMITS, **{name: int(value) for name, value in settings})

    def is_oversized(self) -> Column:
        """Return whether a file's ``size_bytes`` exceeds the limit."""
        return (
            F.lit(False)
            if self.file_bytes is None
            else F.col("size_bytes") > self.file_bytes
        )


NO_LIMITS = Limits()
# The limits historically used to load the platform's tables.
PLATFORM_LIMITS = Limits(MAX_FILE_BYTES, 50, 1_000_000, MAX_BODY_BYTES)
