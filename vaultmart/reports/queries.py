"""Query entry points for the reports. ``path`` is a loaded warehouse or a raw data folder."""

from pyspark.sql import DataFrame, SparkSession

from vaultmart.marts.trade_sources import open_trade_source
from vaultmart.reports import customers, dashboard, estimates, products, revenue
from vaultmart.storage.warehouse import Warehouse


def daily_sales_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compute amount, units, and line, invoice and customer counts per sales date."""
    return dashboard.daily_trend(open_trade_source(spark, path).sales())


def country_ranking_30d(spark: SparkSession, path: str) -> DataFrame:
    """Rank countries by sales in the last 30 days."""
    return dashboard.country_ranking(
        open_trade_source(spark, path).recent_sales(dashboard.PERIOD_DAYS)
    )


def top_products_30d(spark: SparkSession, path: str) -> DataFrame:
    """The ten best-selling products of the last 30 days."""
    source = open_trade_source(spark, path)
    return dashboard.top_products(
        source.recent_sales(dashboard.PERIOD_DAYS), source.products()
    )


def top_products_30d_history(spark: SparkSession, path: str) -> DataFrame:
    """Return the 30-day top ten products as of every date, with the previous day's rank."""
    return dashboard.top_products_history(open_trade_source(spark, path).sales())


def invoice_totals(spark: SparkSession, path: str) -> DataFrame:
    """Build an invoice header with totals for each invoice number in each fact table."""
    return revenue.invoice_totals(open_trade_source(spark, path).lines())


def net_sales_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate sales, returns and net sales by month, year and country, with subtotals."""
    return revenue.net_sales_rollup(open_trade_source(spark, path).lines())


def sales_calendar_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compute gap-filled daily sales per country with 7-day average, MTD and prior-year amount."""
    return revenue.calendar_trend(open_trade_source(spark, path).sales())


def weekday_sales_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Pivot each country's yearly sales by weekday."""
    return revenue.weekday_sales(open_trade_source(spark, path).sales())


def sales_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Split monthly year-over-year change into volume, price, new and lost product effects."""
    return revenue.sales_bridge(open_trade_source(spark, path).sales())


def top_products_per_country(spark: SparkSession, path: str) -> DataFrame:
    """Return the ten best-selling products per country and month."""
    return products.top_products_per_country(open_trade_source(spark, path).sales())


def product_abc_classes(spark: SparkSession, path: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C by cumulative share."""
    return products.abc_classes(open_trade_source(spark, path).sales())


def customer_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarize each customer's lifetime sales, returns, purchase interval and main country."""
    return customers.customer_summary(open_trade_source(spark, path).lines())


def customer_rfm(spark: SparkSession, path: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(open_trade_source(spark, path).sales())


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(open_trade_source(spark, path).sales())


def active_customers_30d(spark: SparkSession, path: str) -> DataFrame:
    """Count active, new, reactivated and lapsed customers per date over a 30-day window."""
    return customers.active_customers(open_trade_source(spark, path).sales())


def similar_customers(spark: SparkSession, path: str) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least 0.5."""
    return customers.similar_customers(open_trade_source(spark, path).sales())


def approx_daily_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each day's line amounts."""
    return estimates.daily_quantiles(open_trade_source(spark, path).sales())


def approx_distinct_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct customers, invoices and products per period and country from sketches."""
    warehouse = Warehouse.in_scratch(spark)
    estimates.write_sketches(warehouse, open_trade_source(spark, path).sales())
    return estimates.distinct_rollup(warehouse.read("monthly_sketches"))
