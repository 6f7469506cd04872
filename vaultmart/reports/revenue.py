"""Sales and returns by invoice, country and calendar period."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lit,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from vaultmart.functions.amounts import MONEY_SUM_TYPE, money_sum, safe_divide
from vaultmart.functions.dates import date_literal, day_of_week, year_month
from vaultmart.marts.trade import is_return, is_sale
from vaultmart.operators.frames import union_all
from vaultmart.reports.periods import SalesSpan, roll_up
from vaultmart.storage.scratch import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
DAYS_IN_52_WEEKS = 364


def invoice_totals(trade: DataFrame) -> DataFrame:
    """Build a header per fact table and invoice, with totals and the largest line's product."""
    invoice_keys = ["source_table", "invoice_no"]
    # Pre-aggregate each invoice to one row per product and one per customer, so that plain counts
    # can replace distinct counts.
    subtotals = trade.groupingSets(
        [[*invoice_keys, "stock_code"], [*invoice_keys, "customer_id"]],
        *invoice_keys,
        "stock_code",
        "customer_id"
    ).agg(
        F.min("invoice_time").alias("invoice_time"),
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("amount"),
        F.max(F.abs("total_amount")).alias("largest"),
    )

    def when_product_row(value: Column) -> Column:
        return when(col("stock_code").isNotNull(), value)

    product_sort_key = struct(-col("largest"), "stock_code")
    return subtotals.groupBy(invoice_keys).agg(
        F.min("invoice_time").alias("invoice_time"),
        F.sum(when_product_row(col("lines"))).alias("line_count"),
        count("stock_code").alias("product_count"),
        count("customer_id").alias("customer_count"),
        F.sum(when_product_row(col("units"))).alias("units"),
        money_sum(when_product_row(col("amount"))).alias("invoice_amount"),
        F.min(when_product_row(product_sort_key))["stock_code"].alias("top_stock_code"),
    )


def net_sales_rollup(trade: DataFrame) -> DataFrame:
    """Aggregate sales, returns, net sales and buyer count by month and country, with all subtotals.

    Returns are summed by absolute value because some cancellations have positive amounts.
    """
    amount = col("total_amount")
    customer_totals = (
        trade.filter(is_sale() | is_return())
        .groupBy(
            year_month("sales_date").alias("sales_month"), "country_name", "customer_id"
        )
        .agg(
            F.sum(when(is_sale(), amount)).alias("sold"),
            F.sum(when(is_return(), F.abs(amount))).alias("returned"),
        )
    )
    buyer_id = when(col("sold").isNotNull(), col("customer_id"))
    return roll_up(
        customer_totals,
        money_sum("sold").alias("sales_amount"),
        money_sum("returned").alias("returned_amount"),
        (money_sum("sold") - money_sum("returned"))
        .cast(MONEY_SUM_TYPE)
        .alias("net_amount"),
        count_distinct(buyer_id).alias("customer_count"),
    )


def country_calendar(sales: DataFrame) -> DataFrame:
    """Compute daily ``sales_amount`` per country, zero-filled across the full sales date range."""
    daily_sales = materialize(
        sales.groupBy("country_name", "sales_date").agg(
            F.sum("total_amount").alias("amount")
        )
    )
    countries = daily_sales.select("country_name").distinct()
    date_spine = countries.withColumn(
        "sales_date", SalesSpan.of(daily_sales).every_date()
    )
    return (
        union_all([daily_sales, date_spine])
        .groupBy("country_name", "sales_date")
        .agg(money_sum("amount").alias("sales_amount"))
    )


def calendar_trend(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales per country with 7-day average, MTD and prior-year amount."""
    # Each country has exactly one row per date, so row offsets equal day offsets.
    country_window = Window.partitionBy("country_name").orderBy("sales_date")
    week_window = country_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy(
        "country_name", trunc("sales_date", "month")
    ).orderBy("sales_date")
    return country_calendar(sales).withColumns(
        {
            "avg_7d": safe_divide(
                F.sum("sales_amount").over(week_window), count("*").over(week_window)
            ),
            "month_to_date": F.sum("sales_amount")
            .over(month_window)
            .cast(MONEY_SUM_TYPE),
            "amount_last_year": lag("sales_amount", DAYS_IN_52_WEEKS).over(
                country_window
            ),
        }
    )


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Pivot each country's yearly sales by weekday, with the total and the top weekday's number."""
    weekday = day_of_week("sales_date")
    pivoted = sales.groupBy("country_name", year("sales_date").alias("year")).agg(
        *[
            money_sum(when(weekday == day_number, col("total_amount"))).alias(day_name)
            for day_number, day_name in enumerate(WEEKDAYS, start=1)
        ]
    )
    best_day = array_position(array(*WEEKDAYS), greatest(*WEEKDAYS))
    return pivoted.withColumns(
        {
            "sales_amount": reduce(operator.add, map(col, WEEKDAYS)).cast(
                MONEY_SUM_TYPE
            ),
            "best_day_of_week": best_day.cast("int"),
        }
    )


def sales_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year sales change into four additive effects.

    For products sold in both months, ``volume_effect`` is the change in units at last year's average
    price and ``price_effect`` is the remainder. Products sold in only one of them are new or lost.
    Months up to the latest sales month are included if they had sales a year earlier, even if they
    have none themselves.
    """
    monthly_sales = materialize(
        sales.filter(col("quantity") > 0)
        .groupBy(trunc("sales_date", "month").alias("month"), "stock_code")
        .agg(F.sum("total_amount").alias("amount"), F.sum("quantity").alias("units"))
    )
    latest_month = date_literal(monthly_sales.agg(F.max("month")).first()[0])
    # Emit each row twice: for its own month, and as the prior-year value twelve months later.
    is_prior_year = col("age") > 0
    yoy_sales = (
        monthly_sales.withColumn("age", explode(lit([0, 12])))
        .groupBy(add_months("month", "age").alias("month"), "stock_code")
        .agg(
            F.max(when(~is_prior_year, col("amount"))).alias("amount"),
            F.max(when(~is_prior_year, col("units"))).alias("units"),
            F.max(when(is_prior_year, col("amount"))).alias("old_amount"),
            F.max(when(is_prior_year, col("units"))).alias("old_units"),
        )
    )
    amount = col("amount")
    prior_amount = col("old_amount")
    units_delta = col("units") - col("old_units")
    volume_effect = zeroifnull(
        F.sum(safe_divide(prior_amount, "old_units") * units_delta)
    )
    return (
        yoy_sales.filter(col("month") <= latest_month)
        .groupBy(year_month("month").alias("sales_month"))
        .agg(
            F.sum(prior_amount).cast(MONEY_SUM_TYPE).alias("amount_last_year"),
            volume_effect.alias("volume_effect"),
            (money_sum(amount - prior_amount) - volume_effect).alias("price_effect"),
            money_sum(when(prior_amount.isNull(), amount)).alias("new_products_effect"),
            money_sum(when(amount.isNull(), -prior_amount)).alias(
                "lost_products_effect"
            ),
            money_sum(amount).alias("sales_amount"),
        )
        .dropna(subset="amount_last_year")
    )
