"""Model entry points. ``path`` is a loaded warehouse or a data folder containing raw lines."""

from pyspark.sql import DataFrame, SparkSession

from vaultmart.marts.trade_sources import open_trade_source
from vaultmart.models import (
    forecast,
    line_scores,
    repeat_purchase,
    return_risk,
    segments,
)


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(open_trade_source(spark, path).sales())


def repeat_purchase_model(spark: SparkSession, path: str) -> DataFrame:
    """Predict repeat purchases within 90 days, alongside actual outcomes for the last 90 days."""
    return repeat_purchase.repeat_purchase_odds(open_trade_source(spark, path).sales())


def return_risk_model(spark: SparkSession, path: str) -> DataFrame:
    """Predict which recent sales are returned within 30 days, alongside actual outcomes."""
    return return_risk.predict_return_risk(open_trade_source(spark, path).lines())


def country_sales_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Forecast daily sales per country for the last four weeks, alongside actual sales."""
    return forecast.country_forecast(open_trade_source(spark, path).sales())


def line_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score each sale for price and quantity anomalies against product and customer baselines."""
    return line_scores.line_anomaly_scores(open_trade_source(spark, path).sales())
