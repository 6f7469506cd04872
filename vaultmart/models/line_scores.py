"""Anomaly scores for sales, relative to product and customer baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    hypot,
    lit,
    percentile_approx,
    when,
)

from vaultmart.operators.frames import broadcast_if_small
from vaultmart.storage.scratch import materialize

SALE_COLUMNS = ("sale_id", "invoice_no", "stock_code", "customer_id", "country_name")
# Lower bound applied to each measure before the log transform.
FLOORS = {"unit_price": 0.0001, "quantity": 0.01}
# Minimum log-scale spread per measure, so a discount on a fixed-price product is not flagged.
MIN_SPREADS = {"unit_price": 0.15, "quantity": 0.8}
# Shrinkage prior: a customer's offset gets half weight at this many lines.
PRIOR_LINES = 10
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUANTILE_ACCURACY = 1000


def line_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Score each sale by how far its price and quantity deviate from their expected values.

    On a log scale, the expected value is the product median plus the customer's typical offset
    from product medians, so a wholesaler's usual bulk order is not flagged. Medians and quartiles
    keep the baseline robust to outliers. ``score`` is the distance in standard deviations; lines
    above about 5 warrant review. ``reason`` identifies the larger of the two deviations.
    """
    lines = materialize(sales.select(*SALE_COLUMNS, *FLOORS)).withColumns(
        {
            f"{name}_log": F.log(greatest(name, lit(floor)))
            for name, floor in FLOORS.items()
        }
    )
    product_stats = lines.groupBy("stock_code").agg(
        *[stat for name in FLOORS for stat in _centre_and_spread(name)]
    )
    lines = lines.join(broadcast_if_small(materialize(product_stats)), "stock_code")
    customer_offsets = lines.groupBy("customer_id").agg(*map(_habit, FLOORS))
    lines = lines.join(broadcast_if_small(materialize(customer_offsets)), "customer_id")

    expected_logs = {
        name: col(f"{name}_centre") + col(f"{name}_habit") for name in FLOORS
    }
    price_z, quantity_z = [
        (col(f"{name}_log") - expected_logs[name]) / col(f"{name}_spread")
        for name in FLOORS
    ]
    reason = when(
        F.abs(price_z) > F.abs(quantity_z),
        when(price_z > 0, "high_price").otherwise("low_price"),
    ).otherwise(when(quantity_z > 0, "high_quantity").otherwise("low_quantity"))
    return lines.select(
        *SALE_COLUMNS,
        *FLOORS,
        *[exp(log).alias(f"expected_{name}") for name, log in expected_logs.items()],
        hypot(price_z, quantity_z).alias("score"),
        reason.alias("reason"),
    )


def _centre_and_spread(name: str) -> list[Column]:
    quartiles = percentile_approx(f"{name}_log", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    spread = greatest(
        (quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_SPREADS[name])
    )
    return [quartiles[1].alias(f"{name}_centre"), spread.alias(f"{name}_spread")]


def _habit(name: str) -> Column:
    deviation = col(f"{name}_log") - col(f"{name}_centre")
    weight = count("*") / (count("*") + PRIOR_LINES)
    return (percentile_approx(deviation, 0.5, QUANTILE_ACCURACY) * weight).alias(
        f"{name}_habit"
    )
