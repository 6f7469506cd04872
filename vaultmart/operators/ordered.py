"""Exact running totals and order statistics that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    spark_partition_id,
    when,
    zeroifnull,
)

from vaultmart.storage.scratch import materialize

# This width splits decimal(10,4) into 200,000 buckets of 100,000 possible values each.
MEDIAN_BAND_WIDTH = 10


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add a global running total for each named measure, sorted by ``order``.

    Rows are range-partitioned. Each partition computes its own cumulative sum, offset by the total
    of preceding partitions. ``order`` must have no ties. A measure of 1 yields row numbers.
    """
    # Materialize so that partition assignments stay stable across task retries.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("range_no").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    # This global window sees only one row per shuffle partition, regardless of input size.
    preceding = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partition_totals.select(
        "range_no",
        *[
            zeroifnull(F.sum(name).over(preceding)).alias(f"{name}_start")
            for name in measures
        ],
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(broadcast(offsets), "range_no").select(
        *df.columns,
        *[
            (col(f"{name}_start") + F.sum(measure).over(running_window)).alias(name)
            for name, measure in measures.items()
        ],
    )


def money_statistics(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute exact ``count``, ``min``, ``max``, ``sum`` and ``median`` of a decimal(10,4) per key.

    For an even count, the median is the mean of the two middle values. A histogram identifies the
    buckets containing the median, and only their values are sorted. No window partition can exceed
    200,000 rows, regardless of how many rows a key has.
    """
    value_counts = materialize(
        df.groupBy(key, col(amount_col).alias("value")).agg(count("*").alias("copies"))
    ).withColumn("band", floor(col("value").cast("double") / MEDIAN_BAND_WIDTH))
    buckets = value_counts.groupBy(key, "band").agg(
        F.sum("copies").alias("band_count"),
        F.min("value").alias("band_min"),
        F.max("value").alias("band_max"),
        F.sum(col("value") * col("copies")).alias("band_sum"),
    )

    key_window = Window.partitionBy(key)
    bucket_stats = buckets.select(
        key,
        "band",
        "band_count",
        (
            F.sum("band_count").over(key_window.orderBy("band")) - col("band_count")
        ).alias("below"),
        F.sum("band_count").over(key_window).alias("count"),
        F.min("band_min").over(key_window).alias("min"),
        F.max("band_max").over(key_window).alias("max"),
        F.sum("band_sum").over(key_window).alias("sum"),
    )
    lower_rank = expr("(count + 1) div 2")
    upper_rank = expr("count div 2 + 1")
    median_buckets = bucket_stats.filter(
        (col("below") < upper_rank) & (col("below") + col("band_count") >= lower_rank)
    )

    bucket_window = Window.partitionBy(key, "band").orderBy("value")
    candidates = value_counts.join(
        median_buckets.hint("shuffle_hash"), [key, "band"]
    ).withColumn("reached", col("below") + F.sum("copies").over(bucket_window))

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("reached") >= rank, col("value")))

    return candidates.groupBy(key, "count", "min", "max", "sum").agg(
        ((value_at_rank(lower_rank) + value_at_rank(upper_rank)) / 2).alias("median")
    )
