"""Return probability per sales line, based on product and customer return history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expm1, lit, unix_seconds

from vaultmart.functions.dates import SECONDS_PER_DAY
from vaultmart.operators.selection import semi_join
from vaultmart.operators.temporal import join_trailing_min
from vaultmart.reports.periods import SalesSpan
from vaultmart.reports.returns import PURCHASE, sales_and_returns
from vaultmart.storage.scratch import materialize

# Pseudocount added to both the observed and expected returns of each product and customer. It
# shrinks the risk factor towards 1 when there is little history.
PRIOR_RETURNS = 1.5


def predict_return_risk(
    lines: DataFrame, return_days: int = 30, holdout_days: int = 120
) -> DataFrame:
    """Predict the ``probability`` of a return within ``return_days`` for sales after the cutoff.

    The expected number of returns is the base rate times a product factor and a customer factor,
    all estimated from sales whose return window had closed by the cutoff. Only sales whose return
    window has closed are scored, so predictions can be evaluated against ``returned``.
    """
    sales, returns = sales_and_returns(
        lines, "sale_id", *PURCHASE, "invoice_time", "sales_date"
    )
    span = SalesSpan.of(sales)
    sales_date = col("sales_date")
    labelled_sales = with_return_labels(sales, returns, return_days)
    history = materialize(
        labelled_sales.filter(
            sales_date <= span.days_before_end(holdout_days + return_days)
        )
        .groupBy(*PURCHASE)
        .agg(count("*").alias("sold"), count_if("returned").alias("came_back"))
    )
    sale_count, return_count = history.agg(F.sum("sold"), F.sum("came_back")).first()
    rate = lit(((return_count or 0) + 0.5) / ((sale_count or 0) + 1))

    products = _compute_risk_factors(
        history, "stock_code", col("sold") * rate, "product_factor"
    )
    # Adjust for product mix so that high-return products do not inflate the customer factor.
    expected_returns = col("sold") * rate * col("product_factor")
    customers = _compute_risk_factors(
        history.join(products, "stock_code"),
        "customer_id",
        expected_returns,
        "customer_factor",
    )

    in_scoring_window = (sales_date > span.days_before_end(holdout_days)) & (
        sales_date <= span.days_before_end(return_days)
    )
    risk = rate * col("product_factor") * col("customer_factor")
    return (
        labelled_sales.filter(in_scoring_window)
        .select("sale_id", *PURCHASE, "returned")
        .distinct()
        .join(products, "stock_code", "left")
        .join(customers, "customer_id", "left")
        .fillna(1.0, ["product_factor", "customer_factor"])
        .select("sale_id", *PURCHASE, "returned", (-expm1(-risk)).alias("probability"))
    )


def with_return_labels(
    sales: DataFrame, returns: DataFrame, return_days: int
) -> DataFrame:
    """Add ``returned``: whether the customer returned that product within ``return_days``."""
    # Negate timestamps so that the trailing range join looks ahead from each sale.
    negated_time = (-unix_seconds("invoice_time")).alias("second")
    join_keys = [*PURCHASE, "invoice_time"]
    matched = join_trailing_min(
        semi_join(sales, returns, PURCHASE).select(*join_keys, negated_time),
        returns.select(*PURCHASE, negated_time, lit(True).alias("returned")),
        PURCHASE,
        "second",
        "returned",
        return_days * SECONDS_PER_DAY,
    )
    returned_sales = materialize(matched.filter("returned").drop("second").distinct())
    return sales.join(returned_sales, join_keys, "left").fillna({"returned": False})


def _compute_risk_factors(
    history: DataFrame, key: str, expected: Column, name: str
) -> DataFrame:
    factor = (F.sum("came_back") + PRIOR_RETURNS) / (F.sum(expected) + PRIOR_RETURNS)
    return materialize(history.groupBy(key).agg(factor.alias(name)))
