"""Helpers for comparing Spark results with SQL definitions and with each other."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _to_normalized_table(actual)
    expected = _to_normalized_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- is not --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with naive UTC timestamps."""
    return _sorted_rows(_to_normalized_table(df.select(*columns) if columns else df))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(column_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(column_type):
            return pa.timestamp("us")
        return (
            pa.list_(column_type.value_type)
            if pa.types.is_list(column_type)
            else column_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last so that rounding differences do not change the row order.
    types = table.schema.types
    column_order = sorted(
        range(len(types)), key=lambda i: pa.types.is_floating(types[i])
    )

    def sort_key(row: tuple) -> list:
        return [
            (0,) if row[i] is None else (2,) if _is_nan(row[i]) else (1, row[i])
            for i in column_order
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = _is_nan(found) and _is_nan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
