"""Daily sales forecast per country.

Most countries have too few orders to model individually, so the forecast is top-down: the total is
forecast as weekly level times seasonal factor times weekday profile, then allocated to countries.
The full history is used, with more weight on recent days. All three factors are based on medians,
which makes the forecast robust to holidays and single large orders.
"""

import math
from collections import defaultdict
from statistics import median

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    zeroifnull,
)

from vaultmart.functions.amounts import MONEY_SUM_TYPE, money_sum, safe_divide
from vaultmart.reports.periods import SalesSpan
from vaultmart.storage.scratch import materialize

WEEKS_PER_YEAR = 52


def country_forecast(
    sales: DataFrame,
    horizon_days: int = 28,
    holdout_days: int = 28,
    level_half_life_days: float = 21,
    share_half_life_days: float = 91,
) -> DataFrame:
    """Return the daily ``forecast_amount`` over the horizon for each country seen by the cutoff.

    The half-lives control the exponential decay of the weights for the level and country shares.
    ``actual_amount`` holds the observed sales for dates covered by the holdout period.
    """
    daily_sales = materialize(
        sales.groupBy("country_name", "sales_date").agg(
            money_sum("total_amount").alias("amount")
        )
    )
    cutoff = SalesSpan.of(daily_sales).days_before_end(holdout_days)
    history = daily_sales.select(
        "country_name",
        datediff(cutoff, "sales_date").alias("age"),
        greatest("amount", lit(0)).alias("amount"),
    ).filter(col("age") >= 0)

    totals = materialize(
        history.groupBy("age").agg(F.sum("amount").cast("double").alias("total"))
    )
    trading_days = totals.filter(col("total") > 0)
    # Safe to collect: at most one row per day of the four centuries the staging contract allows.
    predicted = _forecast_totals(
        dict(trading_days.collect()), horizon_days, level_half_life_days
    )

    days = posexplode(lit(predicted)).alias("day", "total")
    forecasts = _country_shares(history, trading_days, share_half_life_days).select(
        "*", days
    )
    return (
        forecasts.withColumn("sales_date", date_add(cutoff, col("day") + 1))
        .join(daily_sales, ["country_name", "sales_date"], "left")
        .select(
            "country_name",
            "sales_date",
            zeroifnull("amount").cast(MONEY_SUM_TYPE).alias("actual_amount"),
            (col("total") * col("share")).alias("forecast_amount"),
        )
    )


def _forecast_totals(
    totals: dict[int, float], horizon_days: int, half_life: float
) -> list[float]:
    """Forecast daily totals from trading-day totals keyed by days before the cutoff."""
    if not totals:
        return [0.0] * horizon_days
    days_by_week: dict[int, list[float]] = defaultdict(lambda: [0.0] * 7)
    for age, total in sorted(totals.items()):
        days_by_week[age // 7][age % 7] = total
    week_totals = {week: sum(days) for week, days in days_by_week.items()}

    def weighted_median_level(as_of: int) -> float:
        amounts, ages = np.array(
            sorted((week_totals[w], w) for w in week_totals if w >= as_of)
        ).T
        cumulative_weight = np.cumsum(0.5 ** (7 * (ages - ages.min()) / half_life))
        return float(
            amounts[np.searchsorted(cumulative_weight, cumulative_weight[-1] / 2)]
        )

    # For each prior year, take the ratio of the same weeks to the level preceding them. Including
    # a neutral factor of 1 dampens the effect of a single atypical year.
    seasonal_factors = [1.0]
    for lag_weeks in range(WEEKS_PER_YEAR, max(week_totals) + 1, WEEKS_PER_YEAR):
        horizon_weeks = range(lag_weeks - math.ceil(horizon_days / 7), lag_weeks)
        if observed := [
            week_totals[week] for week in horizon_weeks if week in week_totals
        ]:
            seasonal_factors.append(median(observed) / weighted_median_level(lag_weeks))
    level = weighted_median_level(0) * math.exp(median(map(math.log, seasonal_factors)))

    shares = [
        median(days[day] / sum(days) for days in days_by_week.values())
        for day in range(7)
    ]
    weekday_profile = [
        share / sum(shares) if any(shares) else 1 / 7 for share in shares
    ]
    return [level * weekday_profile[-day % 7] for day in range(1, horizon_days + 1)]


def _country_shares(
    sales: DataFrame, trading_days: DataFrame, half_life: float
) -> DataFrame:
    """Compute each country's weighted mean daily share, so a large order affects only one day."""
    weight = F.pow(0.5, col("age") / half_life)
    total_weight = lit(trading_days.agg(F.sum(weight)).first()[0])
    share = zeroifnull(
        safe_divide(F.sum(weight * safe_divide("amount", "total")), total_weight)
    )
    return (
        sales.join(trading_days, "age", "left")
        .groupBy("country_name")
        .agg(share.alias("share"))
    )
