"""Tables downstream of ``live_lines``. Each handler processes the new lines of one micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    sequence,
    to_date,
    unix_seconds,
)

from vaultmart.functions.amounts import money_sum, safe_divide
from vaultmart.operators.selection import semi_join
from vaultmart.operators.temporal import join_trailing_min
from vaultmart.reports.returns import PURCHASE
from vaultmart.schemas import RETURN, TABLES
from vaultmart.staging.cleaning import is_known_customer, is_known_sale
from vaultmart.storage.warehouse import Warehouse
from vaultmart.streaming.live_lines import read_prior_lines

RETURN_PERIOD = timedelta(days=90)


def update_daily_sales(warehouse: Warehouse, fresh: DataFrame) -> None:
    """Merge new sales into the aggregates for their invoice dates, which may be weeks old."""

    def merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("sales_date")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.min("min_total_amount").alias("min_total_amount"),
                F.max("max_total_amount").alias("max_total_amount"),
                money_sum("volume").alias("volume"),
            )
        )

    warehouse["live_daily_sales"].merge(_aggregate_daily_sales(fresh), merge_aggregates)


def read_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Read the live daily aggregates, casting the stored decimals to double and adding the mean."""
    return warehouse.read("live_daily_sales").select(
        "sales_date",
        "line_count",
        col("min_total_amount").cast("double"),
        col("max_total_amount").cast("double"),
        safe_divide("volume", "line_count").alias("avg_total_amount"),
        col("volume").cast("double"),
    )


def update_country_sales(
    warehouse: Warehouse, fresh: DataFrame, days: int = 30
) -> None:
    """Merge new sales into per-country totals over sliding windows of ``days`` days."""

    def merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("period_end", "country_name")
            .agg(
                F.sum("line_count").alias("line_count"),
                money_sum("sales_amount").alias("sales_amount"),
            )
        )

    # Pre-aggregate by day so that daily totals, not individual lines, are exploded into windows.
    period_ends = sequence("sales_date", date_add("sales_date", days - 1))
    period_sales_df = _aggregate_daily_sales(fresh, "country").select(
        explode(period_ends).alias("period_end"),
        col("country").alias("country_name"),
        "line_count",
        col("volume").alias("sales_amount"),
    )
    warehouse["live_country_sales"].merge(period_sales_df, merge_aggregates)


def flag_unmatched_returns(
    warehouse: Warehouse, fresh: DataFrame, period: timedelta = RETURN_PERIOD
) -> None:
    """Append returns of products that the customer did not buy within the preceding ``period``.

    Only purchases delivered no later than the return are matched, so a flag is never retracted.
    """
    epoch_seconds = unix_seconds("invoice_date").alias("second")
    returns_df = fresh.filter((col("return_status") == RETURN) & is_known_customer())
    sales_df = fresh.unionByName(
        read_prior_lines(warehouse, returns_df, period)
    ).filter(is_known_sale())
    purchases_df = semi_join(sales_df, returns_df, PURCHASE).select(
        *PURCHASE, epoch_seconds, col("delivered_at").alias("known_since")
    )
    joined_df = join_trailing_min(
        returns_df.select("*", epoch_seconds),
        purchases_df,
        PURCHASE,
        "second",
        "known_since",
        int(period.total_seconds()),
    )
    is_unmatched = col("known_since").isNull() | (
        col("known_since") > col("delivered_at")
    )
    unmatched_df = joined_df.filter(is_unmatched).select(
        TABLES["unmatched_returns"].columns
    )
    warehouse["unmatched_returns"].append(unmatched_df)


ALL_DOWNSTREAM_HANDLERS = (
    update_daily_sales,
    update_country_sales,
    flag_unmatched_returns,
)


def _aggregate_daily_sales(lines: DataFrame, *group_cols: str) -> DataFrame:
    return (
        lines.filter(is_known_sale())
        .groupBy(to_date("invoice_date").alias("sales_date"), *group_cols)
        .agg(
            count("*").alias("line_count"),
            F.min("total_amount").alias("min_total_amount"),
            F.max("total_amount").alias("max_total_amount"),
            money_sum("total_amount").alias("volume"),
        )
    )
