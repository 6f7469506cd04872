"""Query entry points for the data quality jobs. Tables are written to a scratch warehouse.

Each query takes a data folder or the root of a loaded warehouse and treats it as read-only.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmart.data_folder import read_clean_lines
from vaultmart.marts.trade import with_dimension_keys
from vaultmart.marts.trade_sources import RawTradeSource, open_trade_source
from vaultmart.quality import anomalies, feed, summary
from vaultmart.runs import (
    DEFAULT_PREVIOUS_RUN_TIME,
    DEFAULT_RUN_TIME,
    split_by_delivery,
)
from vaultmart.sources.tables import read_raw_lines, read_stored
from vaultmart.storage.warehouse import Warehouse


def anomaly_invoice(spark: SparkSession, path: str) -> DataFrame:
    """Write and return the sales with a price of at most 0 or a quantity above 1000."""
    warehouse = Warehouse.in_scratch(spark)
    anomalies.mark_anomalies(
        warehouse, with_dimension_keys(open_trade_source(spark, path).sales())
    )
    return warehouse.read("anomaly_invoice")


def price_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Return the sales priced above five times or below one fifth of their product's median."""
    return anomalies.price_outliers(open_trade_source(spark, path).sales())


def sales_summary(
    spark: SparkSession, path: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write and return the daily min, max, median, average and sum of line amounts."""
    warehouse = Warehouse.in_scratch(spark)
    summary.upsert_summary(warehouse, open_trade_source(spark, path).sales(), run_time)
    return warehouse.read("sales_summary").drop("written_at")


def sales_summary_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the run's summary into a copy of the stored one and report the action per date."""
    warehouse = Warehouse.in_scratch(spark)
    stored = read_stored(spark, data_dir, "sales_summary")
    warehouse["sales_summary"].replace(
        summary.get_latest_per_date(stored, "sales_date")
    )
    before = warehouse.read("sales_summary")
    sales = RawTradeSource(read_raw_lines(spark, data_dir)).sales()
    upserted = summary.upsert_summary(warehouse, sales, run_time)
    return summary.classify_upsert_actions(
        before, upserted, warehouse.read("sales_summary")
    )


def sales_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    previous_run_time: datetime = DEFAULT_PREVIOUS_RUN_TIME,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store the summary as of ``previous_run_time``, refresh it and return the affected dates."""
    raw = read_raw_lines(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    previous_raw, new_raw = split_by_delivery(raw, previous_run_time)
    summary.upsert_summary(
        warehouse, RawTradeSource(previous_raw).sales(), previous_run_time
    )
    before = warehouse.read("sales_summary").selectExpr(
        "sales_date", "volume AS old_volume"
    )
    affected_dates = summary.refresh_summary(warehouse, raw, new_raw, run_time)
    after = warehouse.read("sales_summary").drop("written_at")
    return affected_dates.join(before, "sales_date", "left").join(
        after, "sales_date", "left"
    )


def daily_volume_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Compare each day's volume with the same weekday in the previous eight weeks."""
    return summary.detect_volume_anomalies(open_trade_source(spark, path).sales())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eight source columns for nulls, cardinality, skew and string quality."""
    return feed.profile_columns(read_raw_lines(spark, data_dir).drop("delivered_at"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's dropped, rejected, late and resent lines."""
    return feed.delivery_audit(read_raw_lines(spark, data_dir))


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's lines delivered within 1 to 90 days of invoicing."""
    return feed.compute_completeness(read_clean_lines(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products, customers and countries appear on at least 0.2% of all lines."""
    return feed.find_frequent_keys(read_clean_lines(spark, data_dir))
