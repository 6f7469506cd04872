"""Tests that approximate queries match exact results within their stated error bounds."""

import itertools
import math
from collections import Counter

import pandas as pd
import pytest

from tests.comparing import run_sql
from vaultmart.definitions import load_sql_definition
from vaultmart.quality import queries as quality
from vaultmart.reports import queries as reports


@pytest.fixture(scope="module")
def sales(medium_data) -> pd.DataFrame:
    return run_sql(load_sql_definition("sale_lines"), medium_data).to_pandas()


def test_daily_quantile_rank_error_is_within_half_a_percent(spark, medium_data, sales):
    rows = reports.approx_daily_quantiles(spark, medium_data).collect()
    estimates = {row.sales_date: row for row in rows}
    assert len(estimates) == sales.sales_date.nunique()
    for sales_date, amounts in sales.groupby("sales_date").total_amount:
        sorted_amounts, row = sorted(map(float, amounts)), estimates[sales_date]
        assert row.line_count == len(sorted_amounts)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[2:]):
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_amounts)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(sorted_amounts)) + 1,
                len(sorted_amounts),
            )
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_distinct_counts_from_sketches_are_within_five_percent(
    spark, medium_data, sales
):
    period_levels = (sales.sales_month, sales.sales_month.str[:4], "all")
    country_levels = ((False, sales.country_name), (True, "all"))
    grouping_sets_df = pd.concat(
        sales.assign(period=period, all_countries=is_total, country_name=country)
        for period, (is_total, country) in itertools.product(
            period_levels, country_levels
        )
    )
    group_keys = ["period", "all_countries", "country_name"]
    exact_df = grouping_sets_df.groupby(group_keys)[
        ["customer_id", "invoice_no", "stock_code"]
    ].nunique()

    estimated_df = (
        reports.approx_distinct_rollup(spark, medium_data)
        .toPandas()
        .set_index(group_keys)
    )
    assert sorted(estimated_df.index) == sorted(exact_df.index)
    abs_error = abs(estimated_df.loc[exact_df.index].to_numpy() - exact_df.to_numpy())
    assert ((abs_error <= 2) | (abs_error <= 0.05 * exact_df.to_numpy())).all()


def test_frequent_keys_have_full_recall_and_bounded_count_error(spark, medium_data):
    lines = run_sql(load_sql_definition("clean_lines"), medium_data)
    exact_counts = Counter(
        (key, str(value))
        for key in ("stock_code", "customer_id", "country")
        for value in lines[key].to_pylist()
    )
    rows = quality.approx_frequent_keys(spark, medium_data).collect()
    estimates = {(row.key_name, row.key_value): row.estimated_rows for row in rows}

    assert {row.total_rows for row in rows} == {len(lines)}
    assert len(estimates) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(lines)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * len(lines)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(lines)


def test_similar_customers_have_exact_jaccard_scores_and_high_recall(
    spark, medium_data, sales
):
    product_sets = sales.groupby("customer_id").stock_code.agg(frozenset)
    product_sets = product_sets[product_sets.map(len) >= 5]
    expected_pairs = {
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(
            product_sets.items(), 2
        )
        if 3 * len(set_a & set_b) >= len(set_a) + len(set_b)
    }
    actual_pairs = [
        tuple(row) for row in reports.similar_customers(spark, medium_data).collect()
    ]

    assert len(actual_pairs) == len(set(actual_pairs))
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) >= 0.9 * len(expected_pairs) > 0
    assert all(similarity < 1 for *_, similarity in expected_pairs - set(actual_pairs))
