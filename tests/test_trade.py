"""Test trade lines built directly from raw lines: hot keys, recent sales and physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.making import line, make_raw_df
from vaultmart.marts import trade
from vaultmart.marts.trade_sources import RawTradeSource
from vaultmart.operators.skew import HotKeyDetector
from vaultmart.reports.dashboard import country_ranking
from vaultmart.sources.tables import read_raw_lines
from vaultmart.storage.scratch import materialize


@pytest.mark.parametrize(
    "min_hits", [1, 3, 40], ids=["all lines", "some lines", "only a time"]
)
def test_result_is_independent_of_hot_key_threshold(spark, odd_data, min_hits):
    raw_df = read_raw_lines(spark, odd_data)
    assert_same_rows(
        trade.from_raw(raw_df, HotKeyDetector(1.0, min_hits)), trade.from_raw(raw_df)
    )


@pytest.mark.parametrize("row_count", [15_000, 300_000])
def test_detects_hot_key_with_one_third_of_rows(spark, row_count):
    detector = HotKeyDetector()
    df = spark.range(row_count).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert collect_sorted_rows(detector.hot_keys(detector.sample(df), ["key"])) == [
        (0,)
    ]


def test_undetected_hot_key_is_deduplicated_in_linear_time(spark):
    # Attaching the full list of duplicates to each row would produce 90 billion entries.
    duplicate_index = explode(sequence(lit(1), lit(300_000)))
    raw_df = (
        make_raw_df(spark, line()).withColumn("repeat", duplicate_index).drop("repeat")
    )
    assert collect_sorted_rows(
        trade.from_raw(raw_df, HotKeyDetector(rate=0.0)), "invoice_no"
    ) == [("500",)]


def test_unskewed_plan_shuffles_once_and_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(
        trade.from_raw(read_raw_lines(spark, small_data)).drop("sale_id")
    )
    assert plan.count("Exchange") == 1
    assert "sha2" not in plan
    assert "description" not in plan


def test_timestamp_skew_does_not_change_plan(spark):
    def get_plan_operators(line_count: int) -> list[str]:
        stock_code = explode(sequence(lit(1), lit(line_count)).cast("array<string>"))
        raw_df = materialize(
            make_raw_df(spark, line()).withColumn("stock_code", stock_code)
        )
        return re.findall(r"[+:]- (\w+)", get_physical_plan(trade.from_raw(raw_df)))

    assert get_plan_operators(100_000) == get_plan_operators(2)


def test_recent_sales_window_ends_at_latest_uncancelled_sale(spark):
    raw_df = make_raw_df(
        spark,
        line(invoice_date="2023-03-01 23:59:59", country="a day too early"),
        line(invoice_date="2023-03-02 00:00:00", country="first day"),
        line(invoice_date="2023-03-31 10:00:00", country="last day"),
        line(invoice_date="2023-09-01 10:00:00"),
        line(invoice_date="2023-09-01 10:00:00", invoice_no="C500", quantity=-2),
    )
    for lines_df in (raw_df, raw_df.filter("invoice_date < '2023-04'")):
        ranking_df = country_ranking(RawTradeSource(lines_df).recent_sales(30))
        assert collect_sorted_rows(
            ranking_df, "country_name", "sales_rank", "as_of"
        ) == [
            ("first day", 1, date(2023, 3, 31)),
            ("last day", 1, date(2023, 3, 31)),
        ]
