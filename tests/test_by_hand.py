"""Tests for queries on small inputs against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.making import reference_hash_key, line, make_raw_table
from vaultmart.query_catalog import discover_queries

QUERIES = discover_queries()
MARCH_6 = datetime(2023, 3, 6, 2)
APRIL_1 = datetime(2023, 4, 1)
MAY_1 = datetime(2023, 5, 1)
DECEMBER_2 = datetime(2023, 12, 2)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 3 January 2022."""
    return date(2022, 1, 3) + timedelta(offset)


def make_sale(day_offset: int, amount: float, **overrides: object) -> dict:
    invoice_fields = {
        "invoice_no": str(day_offset),
        "invoice_date": f"{day(day_offset)} 12:00:00",
    }
    return line(quantity=1, unit_price=float(amount), **invoice_fields) | overrides


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on raw lines and collects the given columns (default: all)."""

    def run_query(name: str, lines: list[dict], columns: str = "") -> list[tuple]:
        pq.write_table(make_raw_table(*lines), tmp_path / "raw_lines.parquet")
        return collect_sorted_rows(
            QUERIES[name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


def test_dimensions(answer):
    lines = [
        line(description="OLD MUG", invoice_date="2023-03-05 09:00:00"),
        line(),
        line(description="ZINC MUG", country="norland"),
        line(stock_code="88", description=None, customer_id=None, country="Sudland"),
        line(stock_code="rejected", quantity=None, customer_id=8, country="Westland"),
    ]
    assert answer("dim_product", lines, "stock_code description product_key") == [
        ("77A", "TIN MUG", reference_hash_key("77A")),
        ("88", None, reference_hash_key("88")),
    ]
    assert set(answer("dim_customer", lines)) == {
        (reference_hash_key("7"), 7, reference_hash_key("Norland")),
        (reference_hash_key("7"), 7, reference_hash_key("norland")),
    }
    assert set(answer("dim_time", lines)) == {
        (reference_hash_key(f"2023-03-05 {hour}:00:00"), date(2023, 3, 5), 2023, 3, 7)
        for hour in ("09", "10")
    }
    countries = answer("dim_country", lines, "country_name country_key")
    assert countries == [
        (name, reference_hash_key(name)) for name in ("Norland", "Sudland", "norland")
    ]


def test_month_restatement_excludes_late_arrivals_for_other_months(answer):
    november_line = line(invoice_date="2023-11-30 23:59:59")
    late_overrides = {"invoice_no": "501", "delivered_at": DECEMBER_2}
    lines = [
        line(),
        line(**late_overrides),
        november_line,
        november_line | late_overrides,
    ]
    assert answer("fact_sales_restate_month", lines) == [
        ("2023-03", 1, 3, 1, 3),
        ("2023-11", 1, 3, 2, 6),
    ]


def test_ignored_corrections_are_compared_with_retained_record(answer):
    lines = [
        line(),
        line(quantity=6, delivered_at=APRIL_1),
        line(quantity=4, delivered_at=APRIL_1),
        line(country="Sudland", delivered_at=MAY_1),
    ]
    columns = "delivered_at kept_quantity offered_quantity amount_change"
    assert answer("ignored_corrections", lines, columns) == [(APRIL_1, 2, 4, 3)]


def test_product_versions_and_monthly_snapshots(answer):
    lines = [
        line(),
        *[line(description="ZINC MUG", unit_price=2.0, delivered_at=APRIL_1)] * 2,
        line(delivered_at=APRIL_1),
        line(invoice_date="2023-01-01 00:00:00", unit_price=9.0, delivered_at=MAY_1),
    ]
    columns = "version_no description effective_from effective_to"
    assert answer("sat_product_history", lines, columns) == [
        (1, "TIN MUG", MARCH_6, APRIL_1),
        (2, "ZINC MUG", APRIL_1, MAY_1),
        (3, "TIN MUG", MAY_1, None),
    ]
    assert answer("product_point_in_time", lines) == [
        (date(2023, 4, 1), "77A", 2, "ZINC MUG", 2),
        (date(2023, 5, 1), "77A", 3, "TIN MUG", 2),
    ]


def test_price_outliers_exclude_factor_of_exactly_five(answer):
    prices = [0, 1.75, 2, *[10] * 6, 50, 50.25]
    small_sample_lines = [
        make_sale(n, price, stock_code="nine rows")
        for n, price in enumerate(prices[2:])
    ]
    lines = [make_sale(n, price) for n, price in enumerate(prices)] + small_sample_lines
    columns = "unit_price median_price direction"
    assert answer("price_outliers", lines, columns) == [
        (1.75, 10, "low"),
        (50.25, 10, "high"),
    ]


def test_volume_anomalies_must_exceed_three_standard_deviations(answer):
    history = [
        make_sale(7 * week + n, (9, 9, 9, 13)[week])
        for week in range(4)
        for n in range(3)
    ]
    actual = answer(
        "daily_volume_anomalies",
        [*history, make_sale(56, 16), make_sale(57, 17), make_sale(58, 3)],
    )
    assert actual[-4:] == [
        (day(23), 13, 3, None, None, "unknown"),
        (day(56), 16, 4, 10, 2, "normal"),
        (day(57), 17, 4, 10, 2, "high"),
        (day(58), 3, 4, 10, 2, "low"),
    ]


def test_upsert_keeps_latest_stored_row_for_unmatched_dates(answer, tmp_path):
    metric_columns = [
        "volume",
        *[f"{name}_total_amount" for name in ("min", "max", "median", "avg")],
    ]
    stored_summary = dict.fromkeys(metric_columns, [7.0, 8.0, 9.0]) | {
        "sales_date": [day(0), day(0), day(1)],
        "written_at": [MAY_1, APRIL_1, datetime(2030, 1, 1)],
    }
    pq.write_table(pa.table(stored_summary), tmp_path / "stored_sales_summary.parquet")
    assert answer(
        "sales_summary_upsert",
        [make_sale(1, 1), make_sale(2, 2)],
        "sales_date volume action",
    ) == [
        (day(0), 7, "kept"),
        (day(1), 1, "replaced"),
        (day(2), 2, "inserted"),
    ]


def test_summary_refresh_handles_date_with_no_remaining_sales(answer):
    late_lines = [
        make_sale(1, 5, quantity=-1),
        make_sale(2, 4),
        make_sale(2, 1, stock_code="88"),
        make_sale(3, 2),
    ]
    lines = [make_sale(0, 9), make_sale(1, 5), make_sale(2, 4)]
    lines += [row | {"delivered_at": DECEMBER_2} for row in late_lines]
    assert answer("sales_summary_refresh", lines) == [
        (day(1), 5, None, None, None, None, None),
        (day(2), 4, 1, 4, 2.5, 2.5, 5),
        (day(3), None, 2, 2, 2, 2, 2),
    ]


def test_raw_column_profile(answer):
    values = [
        ("", 0.0),
        (" é😀", -0.0),
        ("a", math.nan),
        ("a", math.nan),
        (None, math.nan),
    ]
    lines = [line(description=text, unit_price=price) for text, price in values]
    profile = {name: stats for name, *stats in answer("raw_column_profile", lines)}
    assert profile["description"] == [5, 1, 3, 2, 1, 1, 3]
    assert profile["unit_price"] == [5, 0, 2, 3, None, None, None]


def test_delivery_audit(answer):
    april_delivery = [
        line(delivered_at=APRIL_1),
        line(invoice_no="501", delivered_at=APRIL_1),
    ]
    lines = [
        line(),
        line(),
        line(country=None),
        *april_delivery,
        line(stock_code=None, delivered_at=MAY_1),
    ]
    assert answer("delivery_audit", lines) == [
        (MARCH_6, 3, 0, 1, 2, 0, 1, 1, 0),
        (APRIL_1, 2, 0, 0, 2, 2, 27, 1, 1),
        (MAY_1, 1, 1, 0, 0, 0, None, 0, 0),
    ]


def test_completeness_is_null_until_wait_period_has_elapsed(answer):
    lines = [line(), line(invoice_no="501", delivered_at=datetime(2023, 4, 7))]
    assert answer("sales_completeness", lines, "wait_days settled known_share") == [
        *[(wait_days, True, 0.5) for wait_days in (1, 2, 7)],
        *[(wait_days, False, None) for wait_days in (14, 30, 90)],
    ]


def test_top_products_exclude_sales_outside_thirty_day_window(answer):
    lines = [
        make_sale(0, 9),
        make_sale(29, 1, stock_code="88"),
        make_sale(30, 1, stock_code="11"),
    ]
    assert answer("top_products_30d_history", lines)[-4:] == [
        (day(29), 1, "77A", 9, 1),
        (day(29), 2, "88", 1, None),
        (day(30), 1, "11", 1, None),
        (day(30), 2, "88", 1, 2),
    ]


def test_calendar_trend_and_weekday_sales(answer):
    lines = [make_sale(0, 6), make_sale(28, 1), make_sale(29, 7), make_sale(364, 14)]
    trend = {row[1]: row[2:] for row in answer("sales_calendar_trend", lines)}
    assert len(trend) == 365
    assert [trend[day(n)] for n in (1, 28, 35, 364)] == [
        (0, 3, 6, None),
        (1, pytest.approx(1 / 7), 7, None),
        (0, 1, 7, None),
        (14, 2, 14, 6),
    ]
    assert answer("weekday_sales_by_country", lines) == [
        ("Norland", 2022, 7, 7, 0, 0, 0, 0, 0, 14, 1),
        ("Norland", 2023, 14, 0, 0, 0, 0, 0, 0, 14, 1),
    ]


def test_sales_bridge_includes_month_where_sales_fell_to_zero(answer):
    prior_year = [
        make_sale(0, 2, quantity=2),
        make_sale(1, 5, stock_code="lost"),
        make_sale(30, 8),
        make_sale(100, 1),
    ]
    current_year = [
        make_sale(365, 3, quantity=5),
        make_sale(366, 1, stock_code="new"),
        make_sale(430, 1),
    ]
    assert answer("sales_bridge", prior_year + current_year) == [
        ("2023-01", 9, 6, 5, 1, -5, 16),
        ("2023-02", 8, 0, 0, 0, -8, 0),
    ]


def test_abc_class_boundaries_and_top_products(answer):
    amounts = {"a": 60, "b": 20, "c": 15, "d": 2.5, "e": 2.5, "free": 0}
    lines = [make_sale(0, amount, stock_code=code) for code, amount in amounts.items()]
    assert answer("product_abc_classes", lines, "stock_code sales_rank abc_class") == [
        ("a", 1, "A"),
        ("b", 2, "A"),
        ("c", 3, "B"),
        ("d", 4, "C"),
        ("e", 5, "C"),
    ]
    lines += [make_sale(0, 0, stock_code=f"gift {n}") for n in range(5)]
    top_products = answer(
        "top_products_per_country", lines, "sales_rank stock_code sales_share"
    )
    assert (len(top_products), top_products[0], top_products[-1]) == (
        10,
        (1, "a", 0.6),
        (10, "gift 3", 0),
    )


def test_tied_customers_get_equal_rfm_scores(answer):
    purchases = [(1, 0, 5), (2, 3, 5), (3, 3, 5), (4, 3, 8), (5, 4, 5), (5, 9, 5)]
    lines = [
        make_sale(n, amount, customer_id=customer, stock_code=f"s{customer}")
        for customer, n, amount in purchases
    ]
    assert answer("customer_rfm", lines) == [
        (1, 9, 1, 5, 1, 1, 1),
        (2, 6, 1, 5, 2, 1, 1),
        (3, 6, 1, 5, 2, 1, 1),
        (4, 6, 1, 8, 2, 1, 4),
        (5, 0, 2, 10, 5, 5, 5),
    ]


def test_customer_summary_cohort_retention_and_thirty_day_activity(answer):
    lines = [
        make_sale(0, 1),
        make_sale(30, 2),
        make_sale(61, 3, country="Eastland"),
        make_sale(62, 4, quantity=-1),
        make_sale(31, 5, customer_id=8),
    ]
    assert answer("customer_summary", lines) == [
        (7, day(0), day(61), 3, 1, 6, 4, 30.5, "Eastland"),
        (8, day(31), day(31), 1, 1, 5, 0, None, "Norland"),
    ]
    assert answer("customer_cohort_retention", lines) == [
        *[("2022-01", month, 1, 1, 1, month + 1) for month in range(3)],
        ("2022-02", 0, 1, 1, 1, 5),
        ("2022-02", 1, 1, 0, 0, 0),
    ]
    activity = {
        as_of: counts for as_of, *counts in answer("active_customers_30d", lines)
    }
    assert [activity[day(n)] for n in (0, 30, 31, 60, 61)] == [
        [1, 1, 0, 0],
        [1, 0, 0, 0],
        [2, 1, 0, 0],
        [1, 0, 0, 1],
        [1, 0, 1, 1],
    ]
