"""Test file-source streams with a restart for every micro-batch and mid-batch failures."""

import os
import time
from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import CSV_HEADER, line, make_raw_df, make_raw_table, stopping_at
from vaultmart.staging.cleaning import clean
from vaultmart.streaming import live_figures, monitoring
from vaultmart.streaming.live_lines import passed_at_times_of, start_live_lines
from vaultmart.vault.loading import ALL_TABLES, LINE_TABLES

CSV_FILE = f"{CSV_HEADER}\n1,A,MUG,2,2023-03-05 10:00:00,1.5,7,Norland\n"


def day(day_offset: int, seconds: int = 0) -> datetime:
    return datetime(2023, 3, 1, 10) + timedelta(day_offset, seconds)


def sent(delivery_day: int, invoice_day: int = 0, **changes: object) -> dict:
    return (
        line(delivered_at=day(delivery_day), invoice_date=str(day(invoice_day)))
        | changes
    )


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def deliver(warehouse, inbox):
    """Return a helper that writes lines and runs a stream, optionally failing once at a table."""

    def run_stream(
        start_stream, *lines: dict, fail_at_table: str | None = None
    ) -> None:
        if lines:
            pq.write_table(make_raw_table(*lines), inbox / f"{uuid4().hex}.parquet")
        if fail_at_table:
            with stopping_at(fail_at_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_stream(warehouse, str(inbox)).awaitTermination()
        start_stream(warehouse, str(inbox)).awaitTermination()

    return run_stream


def test_streaming_aggregates_count_on_time_lines_exactly_once(warehouse, deliver):
    callbacks = (live_figures.update_daily_sales, live_figures.update_country_sales)
    start_stream = partial(start_live_lines, followers=callbacks)
    deliver(start_stream, sent(1, quantity=4), sent(1, quantity=6), sent(2, quantity=1))
    deliver(
        start_stream,
        sent(3, quantity=1),
        sent(3, 9000, invoice_no="future", customer_id=None),
        sent(30, invoice_no="just in time"),
        sent(30, invoice_no="too late", delivered_at=day(30, seconds=1)),
        fail_at_table="live_lines",
    )

    accepted_rows = collect_sorted_rows(
        warehouse.read("live_lines"), "invoice_no", "quantity"
    )
    assert accepted_rows == [("500", 4), ("future", 2), ("just in time", 2)]
    assert collect_sorted_rows(warehouse.read("late_lines"), "invoice_no") == [
        ("too late",)
    ]
    daily_sales = collect_sorted_rows(live_figures.read_daily_sales(warehouse))
    assert daily_sales == [(date(2023, 3, 1), 2, 3, 6, 4.5, 9)]
    country_sales = collect_sorted_rows(warehouse.read("live_country_sales"))
    assert country_sales == [
        (day(offset).date(), "Norland", 2, 9) for offset in range(30)
    ]


def test_flags_returns_without_matching_purchase_at_arrival_time(warehouse, deliver):
    start_stream = partial(
        start_live_lines, followers=[live_figures.flag_unmatched_returns]
    )
    deliver(start_stream, sent(1))
    deliver(
        start_stream,
        sent(91, 90, invoice_no="Con the last day"),
        sent(91, invoice_no="Cafter it", invoice_date=str(day(90, seconds=1))),
        sent(91, 90, invoice_no="Cbefore its sale came", stock_code="88"),
        sent(92, 89, stock_code="88"),
        fail_at_table="live_lines",
    )
    unmatched_returns = collect_sorted_rows(
        warehouse.read("unmatched_returns"), "invoice_no"
    )
    assert unmatched_returns == [("after it",), ("before its sale came",)]


def test_feed_gauges_resume_after_restart(warehouse, deliver):
    deliver(monitoring.start_feed_gauges, sent(1, customer_id=None, unit_price=0.0))
    next_batch = [sent(2, unit_price=0.0), sent(3), sent(4, country=None)]
    deliver(monitoring.start_feed_gauges, *next_batch, fail_at_table="feed_gauges")
    assert collect_sorted_rows(warehouse.read("feed_gauges").drop("unknown_rows")) == [
        (day(1), 1, None, 0, 0),
        (day(2), 2, 1.0, 1, 0),
        (day(3), 3, 0.5, 1, 0),
    ]


def test_repeat_product_alerts_are_suppressed_for_a_week_across_restarts(
    warehouse, deliver
):
    make_zero_price_line = partial(sent, unit_price=0.0)
    deliver(
        monitoring.start_anomaly_alerts,
        make_zero_price_line(1),
        make_zero_price_line(1),
        make_zero_price_line(2),
    )
    next_batch = [
        make_zero_price_line(7),
        make_zero_price_line(8, quantity=1001),
        make_zero_price_line(9),
    ]
    deliver(
        monitoring.start_anomaly_alerts, *next_batch, fail_at_table="anomaly_alerts"
    )
    assert collect_sorted_rows(warehouse.read("anomaly_alerts")) == [
        ("77A", "quantity", day(8), 1, 0),
        ("77A", "unit_price", day(1), 2, 0),
        ("77A", "unit_price", day(8), 1, 2),
    ]


@pytest.mark.parametrize("max_times", [2, 1], ids=["by time", "by date"])
def test_small_batch_with_one_old_row_prunes_state_by_event_time(
    spark, warehouse, deliver, as_if_large, monkeypatch, max_times
):
    monkeypatch.setattr("vaultmart.streaming.live_lines.MAX_BROADCAST_TIMES", max_times)
    deliver(start_live_lines, *[sent(offset + 1, offset) for offset in range(100)])
    batch_df = clean(make_raw_df(spark, sent(101, 100), sent(101, 72)))
    state_df = passed_at_times_of(warehouse, batch_df)
    assert collect_sorted_rows(state_df, "invoice_date") == [(day(72),)]
    assert "Exchange" not in get_physical_plan(state_df).split("BroadcastExchange")[0]
    scanned_partitions = {
        file.split("/")[-2] for file in state_df.inputFiles() if "live_lines" in file
    }
    assert scanned_partitions == {"invoice_month=2023-05", "invoice_month=2023-06"}
