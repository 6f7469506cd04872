"""Operators for deduplicating, ranking and filtering rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from vaultmart.storage.scratch import materialize


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the smallest row per key by ``order``, along with any named ``aggregates``.

    The remaining columns break ties. Using an aggregation instead of a window lets each task
    reduce a key to one row before the shuffle.
    """
    used_columns = {*keys, *[name for name in order if isinstance(name, str)]}
    tiebreakers = [name for name in rows.columns if name not in used_columns]
    grouped = rows.groupBy(*keys).agg(
        F.min(struct(*order, *tiebreakers)).alias("least"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [name if name in keys else f"least.{name}" for name in rows.columns]
    return grouped.select(*columns, *aggregates)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order``, numbered from 1 in the ``rank`` column.

    Spark applies the limit in each task before the shuffle, so a large group is never sorted
    in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def drop_known_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is known to be unique.

    When most keys are unique, this lets them skip processing that only duplicates need. Keys are
    counted by their 64-bit hash to reduce shuffle size; a hash collision only causes some unique
    rows to be retained.
    """
    hashed = rows.withColumn("key_hash", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return hashed.join(materialize(duplicate_hashes), "key_hash", "left_semi").drop(
        "key_hash"
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``right``. Tolerates key skew on both sides."""
    return rows.join(
        materialize(right.select(*keys).distinct()), list(keys), "left_semi"
    )
