"""Datasets for the three sales dashboard charts and the product ranking history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from vaultmart.functions.amounts import MONEY_SUM_TYPE, money_sum, safe_divide
from vaultmart.functions.dates import date_literal
from vaultmart.operators.selection import top_per_key, semi_join
from vaultmart.reports.periods import SalesSpan
from vaultmart.storage.scratch import materialize

PERIOD_DAYS = 30


def product_ranking_order() -> list[Column | str]:
    """Return the sort order for product rankings: amount descending, then stock code ascending."""
    return [desc("sales_amount"), "stock_code"]


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute amount, units, and exact line, invoice and customer counts per sales date."""
    # Pre-aggregate the lines, because Spark duplicates every row for each distinct count.
    invoices = sales.groupBy("sales_date", "invoice_no", "customer_id").agg(
        F.sum("total_amount").alias("amount"),
        F.sum("quantity").alias("units"),
        count("*").alias("lines"),
    )
    return invoices.groupBy("sales_date").agg(
        money_sum("amount").alias("sales_amount"),
        F.sum("units").alias("units"),
        F.sum("lines").alias("line_count"),
        count_distinct("invoice_no").alias("invoice_count"),
        count_distinct("customer_id").alias("customer_count"),
    )


def country_ranking(sales: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Rank countries by sales in the last ``days``, with their share. Ties get the same rank."""
    # The window partition holds only one row per country.
    as_of_window = Window.partitionBy("as_of")
    return (
        _filter_recent_days(sales, days)
        .groupBy("country_name", "as_of")
        .agg(money_sum("total_amount").alias("sales_amount"))
        .select(
            "country_name",
            "sales_amount",
            F.rank()
            .over(as_of_window.orderBy(desc("sales_amount")))
            .alias("sales_rank"),
            safe_divide("sales_amount", F.sum("sales_amount").over(as_of_window)).alias(
                "sales_share"
            ),
            "as_of",
        )
    )


def top_products(
    sales: DataFrame, products: DataFrame, days: int = PERIOD_DAYS, top: int = 10
) -> DataFrame:
    """Return the best-selling products of the last ``days``, with their descriptions."""
    totals = (
        _filter_recent_days(sales, days)
        .groupBy("stock_code", "as_of")
        .agg(
            money_sum("total_amount").alias("sales_amount"),
            F.sum("quantity").alias("units"),
        )
    )
    top_totals = materialize(totals.orderBy(*product_ranking_order()).limit(top))
    # Assign ranks and look up descriptions for these ``top`` rows only.
    rank = row_number().over(
        Window.partitionBy("as_of").orderBy(*product_ranking_order())
    )
    descriptions = products.filter(
        col("stock_code").isin([row.stock_code for row in top_totals.collect()])
    )
    return (
        descriptions.join(top_totals, "stock_code")
        .withColumn("sales_rank", rank)
        .select(
            "sales_rank", "stock_code", "description", "sales_amount", "units", "as_of"
        )
    )


def top_products_history(
    sales: DataFrame, days: int = PERIOD_DAYS, top: int = 10
) -> DataFrame:
    """Compute the ``top_products`` ranking as of every date, with the previous day's rank."""
    daily_sales = materialize(
        sales.groupBy("stock_code", "sales_date").agg(
            F.sum("total_amount").alias("amount")
        )
    )
    end_date = date_literal(SalesSpan.of(daily_sales).last)
    sort_order = [desc("roughly"), *product_ranking_order()]

    # The Nth-highest amount in any subset of products is a lower bound for the overall top N, and
    # the monthly best sellers give a tight one. Only the few rows that meet it need to be sorted.
    monthly_sales = daily_sales.groupBy(
        "stock_code", trunc("sales_date", "month").alias("month")
    ).agg(F.sum("amount").alias("sales_amount"))
    top_sellers = top_per_key(
        monthly_sales, ["month"], product_ranking_order(), top, "sales_rank"
    )
    top_seller_totals = _rolling_product_sales(
        semi_join(daily_sales, top_sellers, ["stock_code"]), days, end_date
    )
    thresholds = (
        top_per_key(top_seller_totals, ["as_of"], sort_order, top, "sales_rank")
        .filter(col("sales_rank") == top)
        .select("as_of", col("roughly").alias("bar"))
    )
    # Safe to broadcast: at most one threshold per date.
    totals = _rolling_product_sales(daily_sales, days, end_date).join(
        broadcast(materialize(thresholds)), "as_of", "left"
    )
    candidates = totals.filter(isnull("bar") | (col("roughly") >= col("bar")))

    product_window = Window.partitionBy("stock_code").orderBy("as_of")
    ranked_previous_day = datediff("as_of", lag("as_of").over(product_window)) == 1
    return top_per_key(candidates, ["as_of"], sort_order, top, "sales_rank").select(
        "as_of",
        "sales_rank",
        "stock_code",
        "sales_amount",
        when(ranked_previous_day, lag("sales_rank").over(product_window)).alias(
            "previous_rank"
        ),
    )


def _rolling_product_sales(
    daily_sales: DataFrame, days: int, end_date: Column
) -> DataFrame:
    """Sum each product's sales over the ``days`` up to each ``as_of``, omitting empty windows."""
    # A rolling sum only changes when a day's sales enter or leave the window. Between these
    # events (at most two per product and date), it is forward-filled rather than recomputed.
    change_events = array(
        struct(col("sales_date").alias("since"), lit(1).alias("sign")),
        struct(date_add("sales_date", days).alias("since"), lit(-1).alias("sign")),
    )
    running_window = Window.partitionBy("stock_code").orderBy("since")
    intervals = (
        daily_sales.select("stock_code", "amount", inline(change_events))
        .select(
            "stock_code",
            "since",
            least(date_sub(lead("since").over(running_window), 1), end_date).alias(
                "until"
            ),
            F.sum("sign").over(running_window).alias("days_with_sales"),
            F.sum(col("amount") * col("sign")).over(running_window).alias("amount"),
        )
        .filter((col("days_with_sales") > 0) & (col("since") <= col("until")))
    )
    # Doubles compare much faster than wide decimals, so the decimal is only used to break ties.
    return intervals.withColumns(
        {
            "sales_amount": col("amount").cast(MONEY_SUM_TYPE),
            "roughly": col("amount").cast("double"),
        }
    ).withColumn("as_of", explode(sequence("since", "until")))


def _filter_recent_days(sales: DataFrame, days: int) -> DataFrame:
    span = SalesSpan.of(sales)
    recent_sales = sales.filter(col("sales_date") > span.days_before_end(days))
    return recent_sales.withColumn("as_of", date_literal(span.last))
