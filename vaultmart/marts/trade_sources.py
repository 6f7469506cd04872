"""Trade line sources for reports and models, backed by a loaded warehouse or by raw lines."""

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from vaultmart.marts import facts, trade
from vaultmart.schemas import SALES_TABLE
from vaultmart.sources.tables import read_raw_lines
from vaultmart.staging.cleaning import clean, is_known_sale
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault.loading import latest_descriptions


class TradeSource(ABC):
    """Source of trade lines (see ``vaultmart.marts.trade``) and the products they reference."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the trade lines for all three fact tables."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return each ``stock_code`` with its ``description`` as in the product dimension."""

    @abstractmethod
    def recent_sales(self, days: int) -> DataFrame:
        """Return at least ``days`` days of sales up to the latest sale, avoiding a full scan."""

    def sales(self) -> DataFrame:
        """Return the trade lines for the sales fact."""
        return self.lines().filter(trade.is_sale())


class WarehouseTradeSource(TradeSource):
    """Trade source backed by a warehouse's star schema."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def lines(self) -> DataFrame:
        return trade.from_facts(self.warehouse, facts.read_facts(self.warehouse))

    def products(self) -> DataFrame:
        return self.warehouse.read("dim_product").select("stock_code", "description")

    def recent_sales(self, days: int) -> DataFrame:
        months = self.warehouse[SALES_TABLE].partitions()
        if not months:
            return self.sales()
        start_date = date.fromisoformat(f"{months[-1]}-01") - timedelta(days)
        is_recent = trade.is_sale() & (col("sales_month") >= f"{start_date:%Y-%m}")
        return trade.from_facts(
            self.warehouse, facts.read_facts(self.warehouse).filter(is_recent)
        )


class RawTradeSource(TradeSource):
    """Trade source backed by raw lines, matching the result of an initial load."""

    def __init__(self, raw: DataFrame):
        self.raw = raw

    def lines(self) -> DataFrame:
        return trade.from_raw(self.raw)

    def products(self) -> DataFrame:
        return latest_descriptions(clean(self.raw), "stock_code")

    def recent_sales(self, days: int) -> DataFrame:
        candidate_sales = clean(self.raw).filter(is_known_sale())
        max_date = candidate_sales.agg(to_date(F.max("invoice_date"))).first()[0]
        if max_date is None:
            return self.sales()
        # Valid timestamps sort lexicographically, so this filter lets the scan skip old row groups.
        is_recent = col("invoice_date") >= str(max_date - timedelta(days))
        recent = materialize(RawTradeSource(self.raw.filter(is_recent)).sales())
        # If every candidate on max_date was cancelled, the period ends earlier, so use all sales.
        return (
            self.sales()
            if recent.filter(col("sales_date") >= max_date).isEmpty()
            else recent
        )


def open_trade_source(spark: SparkSession, path: str) -> TradeSource:
    """Open the trade source at ``path``, either the root of a loaded warehouse or a data folder."""
    warehouse = Warehouse(spark, path)
    if SALES_TABLE in warehouse:
        return WarehouseTradeSource(warehouse)
    return RawTradeSource(read_raw_lines(spark, path))
