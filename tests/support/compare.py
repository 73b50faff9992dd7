"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sandtable.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query, registering each input table it mentions as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in filter(sql.__contains__, SCHEMAS):
            connection.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples."""
    rows = table.to_pylist() if isinstance(table, pa.Table) else to_dicts(table)
    return [tuple(row.values()) for row in rows]


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: pa.Table | Iterable[tuple],
    tolerance: float = 1e-7,
) -> None:
    """Assert that both sides are non-empty and equal, ignoring order, with a float tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        expected = to_tuples(expected)
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert expected_rows
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), [f"{v:.4f}" for v in row if isinstance(v, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return actual == expected
