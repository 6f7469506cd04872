"""Purchasing behavior reports for known customers.

All windows run over a customer's distinct dates or months rather than individual lines, so the
date range bounds the partition size even for the largest account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    min_by,
    months_between,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from vaultmart.functions.amounts import (
    MONEY_SUM_TYPE,
    count_sum,
    money_sum,
    safe_divide,
)
from vaultmart.functions.dates import date_literal, year_month
from vaultmart.operators.frames import explode_entries, union_all
from vaultmart.operators.ordered import running_totals
from vaultmart.operators.similarity import similar_sets
from vaultmart.reports.periods import SalesSpan
from vaultmart.reports.returns import PURCHASE, sales_and_returns
from vaultmart.storage.scratch import materialize

RFM_LEVELS = 5


def purchase_dates(sales: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase dates."""
    return sales.select("customer_id", "sales_date").distinct()


def customer_summary(trade: DataFrame) -> DataFrame:
    """Compute lifetime metrics, median days between purchases and main country per buyer."""
    sales, returns = sales_and_returns(
        trade, *PURCHASE, "invoice_no", "country_name", "sales_date", "total_amount"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("sales_date")
    date_stats = (
        purchase_dates(sales)
        .withColumn(
            "gap", datediff("sales_date", lag("sales_date").over(customer_window))
        )
        .groupBy("customer_id")
        .agg(
            F.min("sales_date").alias("first_sale_date"),
            F.max("sales_date").alias("last_sale_date"),
            median("gap").alias("median_gap_days"),
        )
    )
    distinct_counts = sales.groupBy("customer_id").agg(
        count_distinct("invoice_no").alias("invoice_count"),
        count_distinct("stock_code").alias("product_count"),
    )
    country_sort_key = struct(-col("amount"), "country_name")
    sales_totals = (
        sales.groupBy("customer_id", "country_name")
        .agg(F.sum("total_amount").alias("amount"))
        .groupBy("customer_id")
        .agg(
            money_sum("amount").alias("sales_amount"),
            min_by("country_name", country_sort_key).alias("main_country"),
        )
    )
    return_totals = returns.groupBy("customer_id").agg(
        F.sum(F.abs("total_amount")).alias("returned")
    )
    return (
        date_stats.join(distinct_counts, "customer_id")
        .join(sales_totals, "customer_id")
        .join(return_totals, "customer_id", "left")
        .select(
            "customer_id",
            "first_sale_date",
            "last_sale_date",
            "invoice_count",
            "product_count",
            "sales_amount",
            zeroifnull("returned").cast(MONEY_SUM_TYPE).alias("returned_amount"),
            "median_gap_days",
            "main_country",
        )
    )


def rfm_values(sales: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase, invoice count and total spend."""
    totals = materialize(
        sales.groupBy("customer_id").agg(
            F.max("sales_date").alias("sales_date"),
            count_distinct("invoice_no").alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        )
    )
    recency = datediff(date_literal(SalesSpan.of(totals).last), "sales_date")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each ``rfm_values`` metric from 1 to 5 by the share of customers ranked strictly lower.

    Ties get the same score. Score thresholds are found by ranking the distinct values, which
    avoids sorting the customers themselves.
    """
    customers = rfm_values(sales)
    customer_count = max(customers.count(), 1)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    entry_columns = ["name", "merit"]
    value_counts = (
        customers.select(explode_entries(metrics, *entry_columns))
        .groupBy(entry_columns)
        .count()
    )
    ranked = running_totals(value_counts, entry_columns, reached=col("count"))
    # Each customer appears once per metric, so the modulo resets the running count for each metric.
    lower_count_sql = f"(reached - count) % {customer_count}"
    score = expr(f"1 + {RFM_LEVELS} * ({lower_count_sql}) div {customer_count}")
    thresholds = (
        ranked.groupBy("name", score.alias("score")).agg(F.min("merit")).collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = [
            when(metrics[name] >= lower_bound, score)
            for score_name, score, lower_bound in thresholds
            if score_name == name
        ]
        return array_max(array(lit(1), *eligible_scores))

    return customers.withColumns({name: build_score_column(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    activity = materialize(
        sales.groupBy("customer_id", trunc("sales_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"), F.sum("amount").alias("amount"))
    )
    latest_month = date_literal(activity.agg(F.max("month")).first()[0])
    month_series = explode(sequence("cohort", latest_month, expr("INTERVAL 1 MONTH")))
    cohort_spine = activity.filter(col("month") == col("cohort")).select(
        "cohort", col("active").alias("cohort_size"), month_series.alias("month")
    )
    return cohort_spine.join(activity, ["cohort", "month"], "left").select(
        year_month("cohort").alias("cohort_month"),
        months_since,
        "cohort_size",
        zeroifnull("active").alias("active_customers"),
        safe_divide(zeroifnull("active"), "cohort_size").alias("retention"),
        zeroifnull("amount").cast(MONEY_SUM_TYPE).alias("sales_amount"),
    )


def active_customers(sales: DataFrame, days: int = 30) -> DataFrame:
    """Count active, new, reactivated and lapsed customers per date over a ``days``-day window.

    Each purchase starts an activity interval that lasts until the next purchase, up to ``days``.
    A customer's intervals never overlap, so they can be summed without a distinct count per date.
    """
    purchases = materialize(purchase_dates(sales))
    span = SalesSpan.of(purchases)
    customer_window = Window.partitionBy("customer_id").orderBy("sales_date")
    gap_before = datediff("sales_date", lag("sales_date").over(customer_window))
    gap_after = datediff(lead("sales_date").over(customer_window), "sales_date")
    intervals = purchases.select(
        "sales_date",
        gap_before.isNull().alias("is_first"),
        (gap_before > days).alias("is_comeback"),
        # The extra day beyond ``days`` represents the day on which the customer lapses.
        least(gap_after, lit(days + 1)).alias("length"),
    )
    interval_days = (
        intervals.groupBy(intervals.columns)
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .withColumn("as_of", date_add("sales_date", "age"))
        .filter(col("as_of") <= date_literal(span.last))
    )
    date_spine = sales.sparkSession.range(1).select(span.every_date().alias("as_of"))

    def count_customers_where(condition: Column) -> Column:
        return count_sum(when(condition, col("count")))

    age = col("age")
    return (
        union_all([interval_days, date_spine])
        .groupBy("as_of")
        .agg(
            count_customers_where(age < days).alias("active_customers"),
            count_customers_where((age == 0) & col("is_first")).alias("new_customers"),
            count_customers_where((age == 0) & col("is_comeback")).alias(
                "reactivated_customers"
            ),
            count_customers_where(age == days).alias("lapsed_customers"),
        )
    )


def similar_customers(
    sales: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    Returned metrics are exact, but some pairs may be missed. The false negative rate is about
    1 in 200 at the threshold, lower above it, and zero for identical sets.
    """
    customer_products = sales.select(
        col("customer_id").alias("owner"), col("stock_code").alias("item")
    )
    pairs = similar_sets(
        materialize(customer_products.distinct()), threshold, min_products
    )
    return pairs.toDF("customer_a", "customer_b", "shared_products", "similarity")
