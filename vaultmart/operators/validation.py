"""DataFrame validation against a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


class ContractError(ValueError):
    """Raised when data does not match the declared columns, types or values."""


def require_columns(df: DataFrame, expected_columns: Sequence[str]) -> None:
    """Raise ``ContractError`` on missing or undeclared columns. Column order is ignored."""
    missing = [name for name in expected_columns if name not in df.columns]
    undeclared = [name for name in df.columns if name not in expected_columns]
    if missing or undeclared:
        raise ContractError(
            f"missing columns: {missing}; undeclared columns: {undeclared}"
        )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names, types and nullability, and return ``df`` in schema column order.

    Names and types are checked eagerly. NOT NULL constraints are checked lazily and fail the job
    that encounters a null, so they need no extra pass over the data.
    """
    require_columns(df, schema.fieldNames())
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise ContractError("; ".join(type_mismatches))
    return df.selectExpr(*map(_not_null_check_sql, schema))


def _not_null_check_sql(field: StructField) -> str:
    if field.nullable:
        return field.name
    return f"coalesce({field.name}, raise_error('{field.name} must not be null')) AS {field.name}"
