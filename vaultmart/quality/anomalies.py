"""Detection of price and quantity anomalies in sales."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from vaultmart.marts.trade import with_dimension_keys
from vaultmart.operators.ordered import money_statistics
from vaultmart.schemas import TABLES
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class AnomalyLimits:
    """A sale is an anomaly if its price <= ``price_floor`` or its quantity > ``max_quantity``.

    Any anomaly raises an alert, as does a missing-customer ratio above ``max_missing_ratio``.
    """

    price_floor: float = 0
    max_quantity: int = 1000
    max_missing_ratio: float = 0.25

    def bad_price(self) -> Column:
        return col("unit_price") <= self.price_floor

    def bad_quantity(self) -> Column:
        return col("quantity") > self.max_quantity

    def counts(self, is_sale: Column) -> list[Column]:
        """Return aggregates counting price and quantity anomalies in rows matching ``is_sale``."""
        return [
            count_if(is_sale & self.bad_price()).alias("anomaly_unit_price_count"),
            count_if(is_sale & self.bad_quantity()).alias("anomaly_quantity_count"),
        ]


DEFAULT_THRESHOLDS = AnomalyLimits()


def mark_anomalies(
    warehouse: Warehouse,
    fact_sales: DataFrame,
    limits: AnomalyLimits = DEFAULT_THRESHOLDS,
) -> None:
    """Overwrite ``anomaly_invoice`` with the sales fact rows that violate a threshold."""
    anomalies = fact_sales.filter(limits.bad_price() | limits.bad_quantity())
    warehouse["anomaly_invoice"].replace(
        anomalies.select(TABLES["anomaly_invoice"].columns)
    )


def price_outliers(sales: DataFrame, factor: int = 5, min_sales: int = 10) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median price.

    This catches misplaced decimal points, which fixed thresholds cannot. Only positive prices are
    considered, and only for products with at least ``min_sales`` such sales.
    """
    price = col("unit_price")
    median = col("median")
    columns = (
        "sale_id",
        "invoice_no",
        "stock_code",
        "customer_id",
        "country_name",
        "invoice_time",
    )
    priced_sales = materialize(sales.filter(price > 0).select(*columns, price))
    medians = (
        money_statistics(priced_sales, "stock_code", "unit_price")
        .filter(col("count") >= min_sales)
        .select("stock_code", "median")
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    outliers = priced_sales.join(materialize(medians), "stock_code").filter(
        direction.isNotNull()
    )
    return with_dimension_keys(outliers).select(
        "sale_id",
        "invoice_no",
        "product_key",
        "customer_key",
        "country_key",
        "unit_price",
        median.cast("double").alias("median_price"),
        direction.alias("direction"),
    )
