"""Repeat purchase probability per customer, using logistic regression on purchase history."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    when,
)

from vaultmart.reports.customers import purchase_dates
from vaultmart.reports.periods import SalesSpan
from vaultmart.storage.scratch import materialize

log = logging.getLogger(__name__)


def repeat_purchase_odds(
    sales: DataFrame,
    horizon_days: int = 90,
    holdout_days: int = 90,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict the ``probability`` that a customer seen by the cutoff buys within ``horizon_days``.

    The model trains on snapshots at earlier cutoffs, spaced one horizon apart, whose labels were
    all known by this cutoff. It uses all snapshots or only the last ``training_periods``. Unless
    both classes are present, it logs a warning and falls back to each customer's purchase rate.
    ``bought_again`` is the actual outcome, to the extent that the holdout period covers it.
    """
    purchases = materialize(purchase_dates(sales))
    cutoff = SalesSpan.of(purchases).days_before_end(holdout_days)
    snapshots = materialize(
        _build_customer_snapshots(purchases, cutoff, horizon_days, training_periods)
    )
    snapshots = snapshots.withColumn("features", _feature_vector())
    training_df = snapshots.filter(col("periods_back") > 0).select(
        "features", col("bought_again").cast("double").alias("label")
    )
    scoring_df = snapshots.filter(col("periods_back") == 0)

    if training_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.005, tol=1e-4).fit(training_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        log.warning(
            "Too little history to fit a model; using each customer's own pace instead."
        )
        probability = -expm1(
            -horizon_days * col("visits") / (col("tenure") + horizon_days)
        )
    return scoring_df.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_customer_snapshots(
    purchases: DataFrame, cutoff: Column, horizon_days: int, periods: int | None
) -> DataFrame:
    """Compute each customer's features and label as of the cutoff and each earlier cutoff."""
    age = col("age")
    past_age = when(age >= 0, age)
    # A purchase contributes to the features of later cutoffs and the label of the preceding one.
    max_period = greatest(
        floor(datediff(cutoff, "sales_date") / horizon_days) + 1, lit(0)
    )
    periods_back = explode(
        sequence(lit(0), least(max_period, lit(periods)).cast("int"))
    )
    return (
        purchases.withColumn("periods_back", periods_back)
        .withColumn(
            "age", datediff(cutoff, "sales_date") - col("periods_back") * horizon_days
        )
        .groupBy("customer_id", "periods_back")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("visits"),
            count_if(past_age < horizon_days).alias("recent_visits"),
            bool_or(age.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )


def _feature_vector() -> Column:
    recency = col("recency_days")
    visits = col("visits")
    # Add a month to the active period so that a single visit does not imply a high purchase rate.
    purchase_rate = visits / (col("tenure") - recency + 30)
    return array_to_vector(
        array(
            sqrt(recency),
            F.log(visits),
            log1p("recent_visits"),
            F.log(purchase_rate),
            log1p(recency * purchase_rate),
        )
    )
