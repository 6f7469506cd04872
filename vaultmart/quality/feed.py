"""Data quality metrics for the source feed: column profiles, delivery audits and frequent keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    last_day,
    length,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    when,
    zeroifnull,
)

from vaultmart.functions.amounts import count_sum, safe_divide
from vaultmart.functions.dates import date_literal, year_month
from vaultmart.operators.frames import create_names_df, explode_entries, union_all
from vaultmart.operators.selection import drop_known_unique_keys
from vaultmart.staging.cleaning import LINE_TEXT_KEY, clean, with_line_text_key
from vaultmart.staging.rules import is_dropped, is_staged
from vaultmart.storage.scratch import materialize

WAIT_DAYS = (1, 2, 7, 14, 30, 90)
MONITORED_KEYS = ("stock_code", "customer_id", "country")
# Merge sketches in this many groups so that no task receives a sketch from every scan task.
SKETCH_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null, exact distinct and top-value counts, plus string quality metrics.

    All columns are profiled in a single scan, and the metrics are derived from the value counts.
    """
    dtypes = dict(df.dtypes)

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (col(name) + 0.0 if dtypes[name] == "double" else col(name)).cast(
            "string"
        )

    entries = explode_entries(
        {name: cast_to_string(name) for name in dtypes}, "column_name", "value"
    )
    value_counts = df.select(entries).groupBy("column_name", "value").count()
    column_names_df = create_names_df(df.sparkSession, "column_name", list(dtypes))

    value = col("value")
    is_string = col("column_name").isin(
        [name for name in dtypes if dtypes[name] == "string"]
    )
    is_padded = value.startswith(" ") | value.endswith(" ")

    def count_rows_where(condition: Column) -> Column:
        return count_sum(when(condition, col("count")))

    return (
        union_all([value_counts, column_names_df])
        .groupBy("column_name")
        .agg(
            count_sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            zeroifnull(F.max(when(value.isNotNull(), col("count")))).alias("top_count"),
            when(is_string, count_rows_where(value == "")).alias("empty_count"),
            when(is_string, count_rows_where(is_padded)).alias("padded_count"),
            when(is_string, zeroifnull(F.max(length(value)))).alias("max_length"),
        )
    )


def delivery_audit(raw: DataFrame, normal_delay_days: int = 1) -> DataFrame:
    """Count dropped, rejected, staged and late rows, and new and resent keys, per delivery."""
    delay = when(
        is_staged(), datediff("delivered_at", col("invoice_date").try_cast("date"))
    )
    is_staged_row = col("delay").isNotNull()
    row_counts = (
        raw.withColumn("delay", delay)
        .groupBy("delivered_at")
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_dropped()).alias("dropped_rows"),
            count_if(~is_dropped() & ~is_staged_row).alias("rejected_rows"),
            count_if(is_staged_row).alias("staged_rows"),
            count_if(col("delay") > normal_delay_days).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )

    # A key that occurs only once is always new, so only potential duplicates need to be checked.
    key_deliveries = materialize(
        drop_known_unique_keys(with_line_text_key(clean(raw)), LINE_TEXT_KEY)
        .groupBy(*LINE_TEXT_KEY, "delivered_at")
        .agg(count("*").alias("copies"))
    )
    first_deliveries = key_deliveries.groupBy(LINE_TEXT_KEY).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    duplicate_counts = (
        union_all([key_deliveries, first_deliveries])
        .groupBy("delivered_at")
        .agg(
            F.sum("copies").alias("rows"),
            count("copies").alias("keys"),
            count_if(col("copies").isNull()).alias("first_keys"),
        )
    )
    first_keys = col("first_keys")
    return row_counts.join(duplicate_counts, "delivered_at", "left").select(
        *row_counts.columns,
        (col("staged_rows") - zeroifnull(col("rows") - first_keys)).alias("new_keys"),
        zeroifnull(col("keys") - first_keys).alias("resent_keys"),
    )


def compute_completeness(
    lines: DataFrame, wait_days: Sequence[int] = WAIT_DAYS
) -> DataFrame:
    """Compute the share of each invoice month's lines delivered within ``wait_days`` of invoicing.

    This shows how long to wait before daily metrics are reliable, and how much data a late-arrival
    cutoff would drop. Resent lines count once, at their first delivery. A wait period is ``settled``
    once the latest delivery is at least that long after month end; until then, ``known_lines`` and
    ``known_share`` are null.
    """
    delay_counts = materialize(
        with_line_text_key(lines)
        .groupBy(LINE_TEXT_KEY)
        .agg(
            datediff(F.min("delivered_at"), "invoice_date").alias("delay"),
            F.max("delivered_at").alias("newest"),
        )
        .groupBy(last_day("invoice_date").alias("month_end"), "delay")
        .agg(count("*").alias("count"), F.max("newest").alias("newest"))
    )
    latest_delivery_date = date_literal(
        delay_counts.agg(to_date(F.max("newest"))).first()[0]
    )
    is_settled = date_add("month_end", "wait_days") <= latest_delivery_date
    known_lines = when(
        is_settled, count_sum(when(col("delay") <= col("wait_days"), col("count")))
    )
    return (
        delay_counts.withColumn("wait_days", explode(lit(list(wait_days))))
        .groupBy(
            year_month("month_end").alias("invoice_month"), "month_end", "wait_days"
        )
        .agg(
            is_settled.alias("settled"),
            F.sum("count").alias("line_count"),
            known_lines.alias("known_lines"),
            safe_divide(known_lines, F.sum("count")).alias("known_share"),
        )
        .drop("month_end")
    )


def find_frequent_keys(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most frequent products, customers and countries in the cleaned lines.

    Uses frequent-item sketches in a single pass, so only sketches are shuffled, never raw keys.
    Returns every value on at least ``min_share`` of the rows and none on less than half that share.
    The error in ``estimated_rows`` is less than ``min_share / 2`` times the total row count.
    """
    # A group's top-k list can only omit values below 1/4 of min_share, and the sketch error is
    # less than 1/8 of it. A cutoff at 5/8 lies safely between the two guaranteed bounds.
    top_k = math.ceil(4 / min_share)
    max_items_tracked = 8 * top_k
    cutoff_share = 5 / 8 * min_share

    sketch_group = pmod(spark_partition_id(), lit(SKETCH_GROUPS)).alias("sketch_group")
    top_items = materialize(
        lines.select(sketch_group, *[col(key).cast("string") for key in MONITORED_KEYS])
        .groupBy("sketch_group")
        .agg(
            count("*").alias("rows"),
            *[
                expr(f"approx_top_k({key}, {top_k}, {max_items_tracked})").alias(key)
                for key in MONITORED_KEYS
            ],
        )
    )
    total_rows = top_items.agg(count_sum("rows")).first()[0]
    return (
        top_items.select(
            explode_entries(
                {key: col(key) for key in MONITORED_KEYS}, "key_name", "top"
            )
        )
        .select("key_name", inline("top"))
        .groupBy("key_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(col("estimated_rows") >= cutoff_share * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
