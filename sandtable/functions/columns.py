"""Column helpers shared by the other expression modules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or 0 on division by zero or null input."""
    return safe_divide(to_column(numerator) * 100.0, denominator)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the first non-null value, ordered by ``order_by``."""
    return F.min_by(value, F.when(to_column(value).isNotNull(), to_column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null value, ordered by ``order_by``."""
    return F.max_by(value, F.when(to_column(value).isNotNull(), to_column(order_by)))
