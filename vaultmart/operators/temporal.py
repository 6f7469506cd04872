"""Temporal joins and validity periods.

These operators never sort a key's full history in one task or join its rows pairwise. Rows are
first reduced to one per key and timestamp, then sorted within time blocks, and only a summary of
each block is carried forward to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from vaultmart.functions.dates import SECONDS_PER_DAY
from vaultmart.operators.frames import union_all
from vaultmart.storage.scratch import materialize

# Limits a block to about 1.2 million distinct seconds per key, regardless of the key's row count.
BLOCK_SECONDS = 14 * SECONDS_PER_DAY


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """As-of join: add ``value_col`` from the latest right row at or before each left row.

    Both sides must have ``keys`` and a timestamp in integer seconds in ``ts_col``. Ties between
    right rows are broken by the smallest value. Unmatched left rows get a null value.
    The left side is read twice.
    """
    events = materialize(
        _aggregate_by_key_and_second(left, right, keys, ts_col, value_col)
    ).withColumns(
        {
            "block": floor(col(ts_col) / BLOCK_SECONDS),
            "offer": when(col(value_col).isNotNull(), struct(ts_col, value_col)),
        }
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        events.groupBy(*keys, "block")
        .agg(F.max("offer").alias("offer"), bool_or("asked").alias("asked"))
        .withColumn("carried", F.max("offer").over(preceding_blocks))
        .filter("asked")
        .select(*keys, "block", "carried")
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(ts_col)
    matches = (
        events.withColumn("in_block", F.max("offer").over(block_window))
        .filter("asked")
        .join(carried_forward, [*keys, "block"])
        .select(
            *keys, ts_col, coalesce("in_block", "carried")[value_col].alias(value_col)
        )
    )
    return left.join(materialize(matches), [*keys, ts_col], "left")


def join_trailing_min(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    width: int,
) -> DataFrame:
    """Range join: add the minimum right ``value_col`` in the ``width`` seconds up to each left row.

    Both bounds are inclusive, and the value is null if no right row is in range. Time is bucketed
    into blocks of ``width``, so a range covers a prefix of one block and a suffix of the previous
    one, each computed as a running minimum. The left side is read twice.
    """
    event_time = col(ts_col)
    # Scan each event twice: forwards for the prefix and backwards for the suffix, where a left row
    # is placed at the start of its range. Right rows sort before left rows (``asks``) on ties.
    scan_entries = array(
        _visit(forwards=True, at=event_time, asks=False),
        _visit(forwards=True, at=event_time, asks=True),
        _visit(forwards=False, at=event_time, asks=False),
        _visit(forwards=False, at=event_time - width, asks=True),
    )
    scan_window = Window.partitionBy(
        *keys, "forwards", floor(col("at") / width)
    ).orderBy(when(col("forwards"), col("at")).otherwise(-col("at")), "asks")
    matches = (
        _aggregate_by_key_and_second(left, right, keys, ts_col, value_col)
        .select("*", inline(scan_entries))
        .filter(when(col("asks"), col("asked")).otherwise(col(value_col).isNotNull()))
        .withColumn(
            "least", F.min(when(~col("asks"), col(value_col))).over(scan_window)
        )
        .filter(col("asks") & col("least").isNotNull())
        .groupBy(*keys, ts_col)
        .agg(F.min("least").alias(value_col))
    )
    return left.join(materialize(matches), [*keys, ts_col], "left")


def value_periods(df: DataFrame, key: str, ts_col: str, value_col: str) -> DataFrame:
    """Collapse observations, one per key and timestamp, into validity periods of constant value.

    Returns the key, a 1-based ``period_no``, the value, ``valid_from``, ``valid_to`` (the start of
    the next period, null for the last) and ``point_count``. Values must not be null.
    """
    block_window = Window.partitionBy(key, "block").orderBy(ts_col)
    segments = materialize(
        df.withColumn("block", floor(unix_seconds(ts_col) / BLOCK_SECONDS))
        .withColumn("changed", col(value_col) != lag(value_col).over(block_window))
        .withColumn("changes", count_if("changed").over(block_window))
        .groupBy(key, "block", "changes", value_col)
        .agg(F.min(ts_col).alias("start"), count("*").alias("point_count"))
    )

    key_window = Window.partitionBy(key).orderBy("block")
    starts_new_period = ~col("opening").eqNullSafe(lag("closing").over(key_window))
    first_period = F.sum(col("opens") + col("changes")).over(key_window) - col(
        "changes"
    )
    blocks = (
        segments.groupBy(key, "block")
        .agg(
            min_by(value_col, "changes").alias("opening"),
            max_by(value_col, "changes").alias("closing"),
            F.max("changes").alias("changes"),
        )
        .withColumn("opens", starts_new_period.cast("int"))
        .select(key, "block", first_period.alias("first_period"))
    )

    # Emit each segment twice: for its own period, and to bound the previous period's valid_to.
    is_own_period = col("steps_back") == 0
    period_no = col("first_period") + col("changes") - col("steps_back")
    return (
        segments.join(blocks, [key, "block"])
        .withColumn("steps_back", explode(lit([0, 1])))
        .groupBy(key, period_no.cast("int").alias("period_no"))
        .agg(
            F.min(when(is_own_period, col(value_col))).alias(value_col),
            F.min(when(is_own_period, col("start"))).alias("valid_from"),
            F.min(when(~is_own_period, col("start"))).alias("valid_to"),
            F.sum(when(is_own_period, col("point_count"))).alias("point_count"),
        )
        .filter(col("period_no") > 0)
    )


def _aggregate_by_key_and_second(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Return, per key and second, the minimum right value and whether a left row exists."""
    left_events = left.select(*keys, ts_col, lit(True).alias("asked"))
    right_events = right.select(*keys, ts_col, value_col, lit(False).alias("asked"))
    return (
        union_all([left_events, right_events])
        .groupBy(*keys, ts_col)
        .agg(F.min(value_col).alias(value_col), bool_or("asked").alias("asked"))
    )


def _visit(forwards: bool, at: Column, asks: bool) -> Column:
    return struct(
        lit(forwards).alias("forwards"), at.alias("at"), lit(asks).alias("asks")
    )
