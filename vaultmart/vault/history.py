"""Product and customer change history, which the insert-once vault does not track.

All functions take cleaned lines as input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    last_day,
    lead,
    sequence,
    struct,
    trunc,
    when,
)

from vaultmart.functions.dates import date_literal
from vaultmart.functions.keys import hash_key
from vaultmart.operators.frames import union_all
from vaultmart.operators.selection import min_row_per_key
from vaultmart.operators.temporal import value_periods
from vaultmart.schemas import NORMAL
from vaultmart.staging.cleaning import is_known_customer
from vaultmart.storage.scratch import materialize


def description_versions(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product satellite, with one row per description change.

    Each delivery contributes its most frequent description of the product. A version is effective
    from the delivery that introduced it until the next delivery with a different description.
    """
    counts_df = (
        lines.filter(col("description").isNotNull())
        .groupBy("stock_code", "delivered_at", "description")
        .count()
    )
    most_frequent_df = min_row_per_key(
        counts_df, ["stock_code", "delivered_at"], [-col("count"), "description"]
    )
    return value_periods(
        most_frequent_df, "stock_code", "delivered_at", "description"
    ).select(
        hash_key("stock_code").alias("hub_product_hash_key"),
        "stock_code",
        col("period_no").alias("version_no"),
        "description",
        hash_key("description").alias("hash_diff"),
        col("valid_from").alias("effective_from"),
        col("valid_to").alias("effective_to"),
    )


def monthly_product_snapshots(lines: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return each product's description version and latest price as of the start of every month.

    Snapshots are based on delivery time, so late-arriving lines never change an earlier snapshot.
    """
    is_priced_sale = (col("return_status") == NORMAL) & (col("unit_price") > 0)
    event_dfs = [
        lines.select(
            "stock_code",
            "delivered_at",
            when(is_priced_sale, struct("invoice_date", "unit_price")).alias("price"),
        ),
        versions_df.select(
            "stock_code",
            col("effective_from").alias("delivered_at"),
            struct("version_no", "description").alias("version"),
        ),
    ]
    changes_df = materialize(
        union_all(event_dfs)
        .groupBy("stock_code", _ceil_to_month_start("delivered_at").alias("known_from"))
        .agg(
            *[F.max(name).alias(name) for name in ("price", "version", "delivered_at")]
        )
    )
    last_snapshot_date = date_literal(
        changes_df.agg(trunc(F.max("delivered_at"), "month")).first()[0]
    )

    # Window partitions stay small: there is at most one row per product and month.
    window = Window.partitionBy("stock_code").orderBy("known_from")
    known_until = coalesce(
        add_months(lead("known_from").over(window), -1), last_snapshot_date
    )
    snapshot_dates = sequence("known_from", "known_until", expr("INTERVAL 1 MONTH"))
    return (
        changes_df.filter(col("known_from") <= last_snapshot_date)
        .withColumns(
            {
                "price": F.max("price").over(window),
                "version": F.max("version").over(window),
                "known_until": known_until,
            }
        )
        .select(
            explode(snapshot_dates).alias("snapshot_date"),
            "stock_code",
            "version.version_no",
            "version.description",
            col("price.unit_price").alias("last_unit_price"),
        )
    )


def country_periods(lines: DataFrame) -> DataFrame:
    """Return the validity periods of each known customer's billing country."""
    countries_df = (
        lines.filter(is_known_customer())
        .groupBy("customer_id", "invoice_date")
        .agg(F.min("country").alias("country"))
    )
    periods_df = value_periods(countries_df, "customer_id", "invoice_date", "country")
    return periods_df.withColumnRenamed("point_count", "time_count")


def _ceil_to_month_start(timestamp_col: str) -> Column:
    """Return the first month start at or after a timestamp."""
    prev_microsecond = col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")
    return date_add(last_day(prev_microsecond), 1)
