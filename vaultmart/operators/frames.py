"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, inline, lit, struct
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its exact row count is small.

    Spark's auto-broadcast threshold ignores the cost of shuffling the other side of the join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


def create_names_df(spark: SparkSession, column: str, names: list[str]) -> DataFrame:
    """Create one row per name. Union it into an aggregation's input so every name gets a group."""
    return spark.range(1, numPartitions=1).select(explode(lit(names)).alias(column))


def explode_entries(entries: Mapping[str, Column], name: str, value: str) -> Column:
    """Build an expression that unpivots ``entries`` into rows of ``name`` and ``value`` columns."""
    pairs = [
        struct(lit(key).alias(name), entry.alias(value))
        for key, entry in entries.items()
    ]
    return inline(array(pairs))
