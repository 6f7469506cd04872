"""Evaluate models against simple baselines on holdout periods."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.comparing import assert_same_rows
from vaultmart.marts.trade import is_return, is_sale
from vaultmart.marts.trade_sources import open_trade_source
from vaultmart.models.forecast import country_forecast
from vaultmart.models.line_scores import line_anomaly_scores
from vaultmart.models.repeat_purchase import repeat_purchase_odds
from vaultmart.models.return_risk import predict_return_risk
from vaultmart.models.segments import RFM_COLUMNS, customer_segments
from vaultmart.storage.scratch import materialize

PURCHASE_KEY = ["customer_id", "stock_code"]


@pytest.fixture(scope="module")
def trade(spark, medium_data) -> DataFrame:
    return materialize(open_trade_source(spark, medium_data).lines())


@pytest.fixture(scope="module")
def sale_lines(trade) -> DataFrame:
    return trade.where(is_sale())


@pytest.fixture(scope="module")
def sales(sale_lines) -> pd.DataFrame:
    return sale_lines.toArrow().to_pandas()


def get_cutoff_date(sales: pd.DataFrame, days: int):
    return sales.sales_date.max() - timedelta(days=days)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_segments_have_lower_inertia_than_single_feature_quintiles(sale_lines):
    result = customer_segments(sale_lines).toPandas().sort_values("customer_id")
    log_features = np.log1p(result[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = z_scores.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.monetary.is_monotonic_increasing
    nearest_centroid = (
        ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == result.segment).mean() >= 0.98
    for feature in RFM_COLUMNS:
        quintiles = (z_scores[feature].rank(method="first") - 1) * 5 // len(z_scores)
        assert compute_inertia(result.segment) < compute_inertia(quintiles)


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(
    sale_lines, sales
):
    result = (
        repeat_purchase_odds(sale_lines)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    cutoff = get_cutoff_date(sales, 90)
    last_purchase_dates = (
        sales[sales.sales_date <= cutoff].groupby("customer_id").sales_date.max()
    )
    repurchased = last_purchase_dates.index.isin(
        sales[sales.sales_date > cutoff].customer_id
    )

    assert list(result.index) == list(last_purchase_dates.index)
    assert list(result.recency_days) == [
        (cutoff - day).days for day in last_purchase_dates
    ]
    assert list(result.bought_again) == list(repurchased)
    assert result.probability.between(0, 1).all()
    baseline_auc = area_under_curve(result.bought_again, -result.recency_days)
    assert area_under_curve(result.bought_again, result.probability) > baseline_auc
    assert abs(result.probability.mean() - result.bought_again.mean()) < 0.1


def test_return_risk_beats_product_rate_baseline_and_is_calibrated(trade, sales):
    returns = trade.where(is_return()).toArrow().to_pandas()
    pairs = sales.reset_index().merge(
        returns[[*PURCHASE_KEY, "invoice_time"]], on=PURCHASE_KEY
    )
    return_delay = pairs.invoice_time_y - pairs.invoice_time_x
    returned_indices = pairs["index"][
        return_delay.between(timedelta(0), timedelta(days=30))
    ]
    labelled = sales.assign(returned=sales.index.isin(returned_indices))
    train_sales = labelled[labelled.sales_date <= get_cutoff_date(sales, 150)]
    holdout_sales = labelled[
        labelled.sales_date.between(
            get_cutoff_date(sales, 119), get_cutoff_date(sales, 30)
        )
    ]

    result = predict_return_risk(trade).toPandas()
    columns = ["sale_id", *PURCHASE_KEY, "returned"]
    assert sorted(result[columns].itertuples(index=False)) == sorted(
        set(holdout_sales[columns].itertuples(index=False))
    )
    product_rates = train_sales.groupby("stock_code").returned.mean()
    baseline_scores = result.stock_code.map(product_rates).fillna(
        train_sales.returned.mean()
    )
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.returned, result.probability) > area_under_curve(
        result.returned, baseline_scores
    )
    assert 0.7 < result.probability.mean() / result.returned.mean() < 1.4


def test_forecast_beats_weekly_seasonal_naive_baseline(sale_lines, sales):
    result = country_forecast(sale_lines).toPandas()
    cutoff = get_cutoff_date(sales, 28)
    daily_amounts = (
        sales.groupby(["country_name", "sales_date"]).total_amount.sum().to_dict()
    )
    forecast_keys = list(zip(result.country_name, result.sales_date))
    naive_forecast = [
        float(
            daily_amounts.get((country, cutoff - timedelta((cutoff - day).days % 7)), 0)
        )
        for country, day in forecast_keys
    ]

    countries = sales[sales.sales_date <= cutoff].country_name.unique()
    assert sorted(forecast_keys) == sorted(
        (country, cutoff + timedelta(day))
        for country in countries
        for day in range(1, 29)
    )
    assert list(result.actual_amount) == [
        daily_amounts.get(key, 0) for key in forecast_keys
    ]
    actual = result.actual_amount.astype(float)
    assert (result.forecast_amount >= 0).all()
    assert (actual - result.forecast_amount).abs().sum() < 0.9 * (
        actual - naive_forecast
    ).abs().sum()
    assert 0.6 < result.forecast_amount.sum() / actual.sum() < 1.5


def test_anomaly_scores_detect_price_and_quantity_outliers(sale_lines):
    # Inject synthetic outliers by multiplying some prices and quantities.
    hash_bucket = pmod(F.hash("sale_id"), lit(200))
    corrupted_df = sale_lines.withColumns(
        {
            "unit_price": col("unit_price") * when(hash_bucket == 0, 10).otherwise(1),
            "quantity": col("quantity") * when(hash_bucket == 1, 1000).otherwise(1),
        }
    )
    result = (
        line_anomaly_scores(corrupted_df)
        .withColumn("lot", hash_bucket)
        .toArrow()
        .to_pandas()
    )

    assert len(result) == corrupted_df.count()
    assert np.isfinite(result.score).all()
    assert area_under_curve(result.lot < 2, result.score) > 0.97
    assert (result.score[result.lot >= 2] < 5).mean() > 0.98
    assert (result.reason[result.lot == 0] == "high_price").mean() > 0.9
    assert (result.reason[result.lot == 1] == "high_quantity").mean() > 0.9


@pytest.mark.parametrize(
    ("model", "holdout_days", "outcome"),
    [
        (repeat_purchase_odds, 90, "bought_again"),
        (country_forecast, 28, "actual_amount"),
    ],
)
def test_holdout_sales_do_not_leak_into_model(
    sale_lines, sales, model, holdout_days, outcome
):
    holdout_start = get_cutoff_date(sales, holdout_days - 1)
    is_excluded = col("sales_date").between(holdout_start, get_cutoff_date(sales, 1))
    filtered_df = sale_lines.where(~is_excluded)
    assert_same_rows(model(filtered_df).drop(outcome), model(sale_lines).drop(outcome))


def test_returns_after_cutoff_do_not_leak_into_risk_model(trade, sales):
    filtered_df = trade.where(
        is_sale() | (col("sales_date") <= get_cutoff_date(sales, 120))
    )
    assert_same_rows(
        predict_return_risk(filtered_df).drop("returned"),
        predict_return_risk(trade).drop("returned"),
    )


def test_repeat_purchase_model_logs_fallback_without_training_periods(
    sale_lines, caplog
):
    assert not repeat_purchase_odds(sale_lines, training_periods=0).isEmpty()
    assert "own pace" in caplog.text
