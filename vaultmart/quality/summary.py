"""Daily sales summary: line amount statistics, incremental refresh and volume anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    stddev,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
)

from vaultmart.functions.amounts import money_sum, safe_divide
from vaultmart.functions.dates import descending_time_key, timestamp_literal
from vaultmart.marts.trade_sources import RawTradeSource
from vaultmart.operators.ordered import money_statistics
from vaultmart.operators.selection import min_row_per_key
from vaultmart.staging.cleaning import clean
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse


def daily_summary(sales: DataFrame) -> DataFrame:
    """Compute the min, max, exact median, average and sum of line amounts per sales date.

    Amounts are summed as decimals and only then cast to double, so results do not depend on
    row order.
    """
    return money_statistics(sales, "sales_date", "total_amount").select(
        "sales_date",
        col("min").cast("double").alias("min_total_amount"),
        col("max").cast("double").alias("max_total_amount"),
        col("median").cast("double").alias("median_total_amount"),
        safe_divide("sum", "count").alias("avg_total_amount"),
        col("sum").cast("double").alias("volume"),
    )


def get_latest_per_date(history: DataFrame, date_column: str) -> DataFrame:
    """Deduplicate rows appended by reruns, keeping the most recently written row per date."""
    return min_row_per_key(history, [date_column], [descending_time_key("written_at")])


def upsert_summary(
    warehouse: Warehouse,
    sales: DataFrame,
    run_time: datetime,
    stale_dates: DataFrame | None = None,
) -> DataFrame:
    """Upsert the summary of ``sales`` and return the rows written.

    Stored rows are deleted for any ``stale_dates`` that have no sales.
    """
    updates = materialize(
        daily_summary(sales).withColumn("written_at", timestamp_literal(run_time))
    )
    warehouse["sales_summary"].upsert(updates, stale_keys=stale_dates)
    return updates


def classify_upsert_actions(
    before: DataFrame, upserted: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each date in the summary ``after`` an upsert as kept, replaced or inserted."""

    def flag_dates(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("sales_date", lit(True).alias(flag_column))

    action = (
        when(col("was_written").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        after.join(flag_dates(upserted, "was_written"), "sales_date", "left")
        .join(flag_dates(before, "was_stored"), "sales_date", "left")
        .select(*after.columns, action.alias("action"))
    )


def refresh_summary(
    warehouse: Warehouse, raw: DataFrame, new_raw: DataFrame, run_time: datetime
) -> DataFrame:
    """Recompute the summary only for the dates affected by ``new_raw``, and return those dates.

    A median cannot be updated incrementally, so each affected date is recomputed from all its
    lines in ``raw``, which must include the new ones.
    """
    affected_dates = materialize(
        clean(new_raw).select(to_date("invoice_date").alias("sales_date")).distinct()
    )
    join_condition = col("invoice_date").try_cast("date") == col("sales_date")
    # Safe to broadcast: at most one row per day in the four centuries the staging contract allows.
    affected_lines = raw.join(broadcast(affected_dates), join_condition, "left_semi")
    upsert_summary(
        warehouse, RawTradeSource(affected_lines).sales(), run_time, affected_dates
    )
    return affected_dates


def detect_volume_anomalies(
    sales: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    z_threshold: float = 3,
) -> DataFrame:
    """Compare each day's volume with the same weekday in the previous ``lookback_weeks``.

    Days without sales are excluded from the baseline, so holidays do not inflate its variance.
    The ``status`` is ``unknown`` if the baseline has fewer than ``min_weeks`` observations.
    """
    # Each window partition has at most one row per week.
    baseline_window = (
        Window.partitionBy(weekday("sales_date"))
        .orderBy(unix_date("sales_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    volume = col("volume")
    day_count = count("*").over(baseline_window)
    mean = col("baseline_mean")
    tolerance = z_threshold * col("baseline_stddev")
    status = (
        when(mean.isNull(), "unknown")
        .when(volume - mean > tolerance, "high")
        .when(mean - volume > tolerance, "low")
        .otherwise("normal")
    )
    exact_mean = try_divide(
        F.sum("amount").over(baseline_window), day_count.cast("decimal(3,0)")
    )
    return (
        sales.groupBy("sales_date")
        .agg(money_sum("total_amount").alias("amount"))
        .withColumn("volume", col("amount").cast("double"))
        .select(
            "sales_date",
            volume,
            day_count.cast("int").alias("baseline_days"),
            when(day_count >= min_weeks, exact_mean.cast("double")).alias(
                "baseline_mean"
            ),
            when(day_count >= min_weeks, stddev(volume).over(baseline_window)).alias(
                "baseline_stddev"
            ),
        )
        .withColumn("status", status)
    )
