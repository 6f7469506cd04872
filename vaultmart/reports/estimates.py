"""Sketch-based approximations of metrics that would need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from vaultmart.functions.dates import year_month
from vaultmart.reports.periods import roll_up
from vaultmart.storage.warehouse import Warehouse

QUANTILES = {
    "median_total_amount": 0.5,
    "p95_total_amount": 0.95,
    "p99_total_amount": 0.99,
}
SKETCH_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice_no",
    "products": "stock_code",
}
# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the daily median, p95 and p99 line amount within ``1 / accuracy`` rank error."""
    estimates = percentile_approx(
        col("total_amount").cast("double"), list(QUANTILES.values()), accuracy
    )
    return (
        sales.groupBy("sales_date")
        .agg(count("*").alias("line_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def write_sketches(warehouse: Warehouse, sales: DataFrame) -> None:
    """Upsert HyperLogLog sketches per month and country; ``sales`` must cover whole months."""
    # Hash first because the sketch would ignore the empty string, which is a valid code.
    sketches = [
        hll_sketch_agg(xxhash64(column), SKETCH_PRECISION).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    ]
    grouped_sales = sales.groupBy(
        year_month("sales_date").alias("sales_month"), "country_name"
    )
    warehouse["monthly_sketches"].upsert(grouped_sales.agg(*sketches))


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers, invoices and products per rollup level from stored sketches."""
    return roll_up(
        sketches,
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in SKETCH_COLUMNS
        ]
    )
