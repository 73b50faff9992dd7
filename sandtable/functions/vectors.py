"""Three columns treated as one vector."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column, is_finite


@dataclass(frozen=True, eq=False)
class Vector:
    """A vector whose components are column expressions."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(cls, x: ColumnOrName, y: ColumnOrName, z: ColumnOrName) -> Vector:
        """The vector of three columns."""
        return cls(to_column(x), to_column(y), to_column(z))

    @classmethod
    def named(cls, prefix: str = "") -> Vector:
        """The columns ``x``, ``y`` and ``z`` after a prefix such as ``v`` or ``origin.``."""
        return cls.of(f"{prefix}x", f"{prefix}y", f"{prefix}z")

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(self.x + other.x, self.y + other.y, self.z + other.z)

    def __sub__(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def __mul__(self, factor: Column | float) -> Vector:
        return Vector(self.x * factor, self.y * factor, self.z * factor)

    def dot(self, other: Vector) -> Column:
        """The scalar product."""
        return self.x * other.x + self.y * other.y + self.z * other.z

    def length(self) -> Column:
        """The Euclidean length."""
        return F.sqrt(self.dot(self))

    def distance(self, other: Vector) -> Column:
        """The straight distance between two points."""
        return (self - other).length()

    def is_finite(self) -> Column:
        """Whether no component is NaN or infinite."""
        return is_finite(self.x) & is_finite(self.y) & is_finite(self.z)

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """The components ready for ``withColumns``; ``named`` reads them back."""
        return {f"{prefix}{axis}": part for axis, part in zip("xyz", self)}

    def alias(self, *names: str) -> list[Column]:
        """The components under three names, ready for ``select``."""
        return [part.alias(name) for part, name in zip(self, names, strict=True)]
