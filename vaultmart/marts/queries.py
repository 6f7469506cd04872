"""Queries that build star schema tables from a data folder via a vault in a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultmart.data_folder import build_scratch_vault
from vaultmart.functions.dates import year_month
from vaultmart.marts import dimensions, facts, trade
from vaultmart.runs import (
    DEFAULT_PREVIOUS_RUN_TIME,
    DEFAULT_RUN_TIME,
    split_by_delivery,
)
from vaultmart.schemas import (
    FACT_CALENDAR,
    RETURNS_TABLE,
    SALES_TABLE,
    UNKNOWN_CUSTOMER_TABLE,
)
from vaultmart.sources.tables import read_raw_lines, read_stored_vault
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault.loading import LINE_TABLES


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per stock code, with its current description."""
    return _build_dimension(spark, data_dir, "dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per known customer and billing country."""
    return _build_dimension(spark, data_dir, "dim_customer")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: date, year, month and weekday for each invoice timestamp."""
    return _build_dimension(spark, data_dir, "dim_time")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension."""
    return _build_dimension(spark, data_dir, "dim_country")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: normal invoice lines for known customers."""
    return _build_fact(spark, data_dir, SALES_TABLE)


def fact_sale_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact: cancellations and negative quantities for known customers."""
    return _build_fact(spark, data_dir, RETURNS_TABLE)


def anomaly_customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and returns with no customer account, using the fact table schema."""
    return _build_fact(spark, data_dir, UNKNOWN_CUSTOMER_TABLE)


def facts_from_stored_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three fact tables from the stored vault alone and return their union."""
    stored_vault = read_stored_vault(spark, data_dir)
    vault = {
        table: facts.deduplicate_line_table(table, df)
        for table, df in stored_vault.items()
    }
    warehouse = Warehouse.in_scratch(spark)
    facts.write_facts(warehouse, facts.build_from_vault(vault))
    fact_rows = facts.read_facts(warehouse).drop(*FACT_CALENDAR)
    return fact_rows.withColumnRenamed("source_table", "target_table")


def fact_sales_restate_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2023-11",
    stored_until: datetime = DEFAULT_PREVIOUS_RUN_TIME,
) -> DataFrame:
    """Load sales as of ``stored_until``, restate one month, and compare totals for all months."""
    raw = read_raw_lines(spark, data_dir)
    initial_lines, _ = split_by_delivery(raw, stored_until)
    warehouse = Warehouse.in_scratch(spark)
    _write_sales(warehouse, initial_lines)
    before = warehouse.read(SALES_TABLE)
    # The line key includes the invoice time, so a month's facts depend only on that month's lines.
    month_lines = raw.filter(col("invoice_date").startswith(month))
    _write_sales(warehouse, month_lines, months=[month])
    return facts.compare_monthly_totals(before, warehouse.read(SALES_TABLE))


def _build_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    sources = dimensions.DIMENSIONS[name].sources
    warehouse = build_scratch_vault(spark, data_dir, sources, DEFAULT_RUN_TIME)
    dimensions.rebuild_dimension(warehouse, name)
    return warehouse.read(name)


def _build_fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = build_scratch_vault(spark, data_dir, LINE_TABLES, DEFAULT_RUN_TIME)
    facts.rebuild_facts(warehouse, [name])
    return warehouse.read(name).drop(*FACT_CALENDAR)


def _write_sales(
    warehouse: Warehouse, raw: DataFrame, months: list[str] | None = None
) -> None:
    lines = trade.from_raw(raw).withColumn("sales_month", year_month("invoice_time"))
    facts.write_facts(
        warehouse, lines, [SALES_TABLE], months, trade.with_dimension_keys
    )
