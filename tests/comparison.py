"""Helpers for comparing Spark results with reference SQL as multisets of typed rows."""

import math
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cargolink.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timezone-aware timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since their rounding may differ."""

    def sort_key(row):
        cells = [(value is not None, value) for value in row]
        return [
            cell if not isinstance(cell[1], float) else (True, 0) for cell in cells
        ], cells

    return sorted(rows, key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    left = collect_rows(actual)
    right = collect_rows(expected)
    if len(left) == len(right) and all(map(_rows_approx_equal, left, right)):
        return
    extra = Counter(left) - Counter(right)
    missing = Counter(right) - Counter(left)
    raise AssertionError(
        f"{len(left)} rows, expected {len(right)}\n"
        f"{extra.total()} unexpected, such as {list(extra)[:3]}\n"
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
