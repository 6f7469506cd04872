"""Product sales rankings and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vaultmart.functions.amounts import money_sum, safe_divide
from vaultmart.functions.dates import year_month
from vaultmart.operators.ordered import running_totals
from vaultmart.operators.selection import top_per_key
from vaultmart.reports.dashboard import product_ranking_order
from vaultmart.storage.scratch import materialize


def top_products_per_country(sales: DataFrame, top: int = 10) -> DataFrame:
    """Return the best-selling products per country and month, with their share of its sales."""
    group_keys = ["country_name", "sales_month"]
    product_sales = materialize(
        sales.withColumn("sales_month", year_month("sales_date"))
        .groupBy(*group_keys, "stock_code")
        .agg(money_sum("total_amount").alias("sales_amount"))
    )
    totals = product_sales.groupBy(group_keys).agg(
        F.sum("sales_amount").alias("market_amount")
    )
    top_sellers = top_per_key(
        product_sales, group_keys, product_ranking_order(), top, "sales_rank"
    )
    return top_sellers.join(totals, group_keys).select(
        *group_keys,
        "sales_rank",
        "stock_code",
        "sales_amount",
        safe_divide("sales_amount", "market_amount").alias("sales_share"),
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive sales and classify them by cumulative share.

    A product is in class A if higher-ranked products make up less than ``a_percent`` of the total,
    in class B if they make up less than ``b_percent``, and in class C otherwise.
    """
    amount = col("sales_amount")
    product_sales = materialize(
        sales.groupBy("stock_code").agg(money_sum("total_amount").alias("sales_amount"))
    ).filter(amount > 0)
    ranked = running_totals(
        product_sales, product_ranking_order(), sales_rank=lit(1), cumulative=amount
    ).withColumn("total", product_sales.agg(F.sum(amount)).scalar())

    # Cast to a lower precision first so that Spark does not reduce the scale when multiplying.
    preceding_total, total = [
        value.cast("decimal(30,4)")
        for value in (col("cumulative") - amount, col("total"))
    ]
    abc_class = (
        when(preceding_total * 100 < total * a_percent, "A")
        .when(preceding_total * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "sales_amount",
        "sales_rank",
        safe_divide("cumulative", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
