"""Streaming deduplication of invoice lines for ``live_lines`` and its downstream tables.

Spark's built-in streaming deduplication is unsuitable here: it keeps an arbitrary duplicate, and
with a watermark on invoice time, a single future-dated invoice would make all others late.
Lateness is therefore evaluated per row, and ``live_lines`` serves as the deduplication state. Each
micro-batch scans only the month partitions of its own lines, filtered to its invoice timestamps.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, date_trunc, lag, substring, trunc
from pyspark.sql.streaming import StreamingQuery

from vaultmart.functions.dates import year_month
from vaultmart.operators.selection import min_row_per_key
from vaultmart.operators.skew import DEFAULT_HOT_KEY_DETECTOR
from vaultmart.schemas import LINE_MONTH
from vaultmart.staging.cleaning import (
    LINE_TEXT_KEY,
    clean,
    dedupe_order,
    raw_line_text_key,
)
from vaultmart.storage.warehouse import Warehouse
from vaultmart.streaming.runner import BatchWriter, follow_deliveries

MAX_DELAY = timedelta(days=30)
MAX_BROADCAST_TIMES = 3_000_000
# The business key of a line. The timestamp comes first so that sorting by key also sorts by month.
_EVENT_TIME_ORDER = ["invoice_date", "invoice_no", "stock_code"]


def start_live_lines(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    followers: Sequence[BatchWriter] = (),
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Start a stream that appends the first delivered occurrence of each line to ``live_lines``.

    Rows delivered more than ``max_delay`` after their invoice time go to ``late_lines`` instead.
    ``followers`` are downstream handlers (see ``live_figures``) called with each batch's new lines.
    """

    def process_batch(batch_warehouse: Warehouse, raw_df: DataFrame) -> None:
        is_late = col("delivered_at") > col("invoice_date") + max_delay
        batch_warehouse.side_by_side(
            lambda: _publish_lines(
                batch_warehouse,
                _deduplicate_new_lines(batch_warehouse, raw_df, ~is_late),
                followers,
            ),
            lambda: batch_warehouse["late_lines"].append(clean(raw_df).filter(is_late)),
        )

    return follow_deliveries(warehouse, "live_lines", inbox, process_batch, every)


def read_prior_lines(
    warehouse: Warehouse, lines: DataFrame, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Read previously committed lines for the months spanned by ``lines`` and the ``lookback``."""
    first_month = trunc(col("invoice_date") - lookback, "month")
    last_month = trunc("invoice_date", "month")
    ranges_df = lines.select(
        first_month.alias("first"), last_month.alias("last")
    ).distinct()
    month_starts_df = ranges_df.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS start"
    )
    months = {f"{start:%Y-%m}" for (start,) in month_starts_df.collect()}
    return warehouse["live_lines"].read_partitions(months).drop(LINE_MONTH)


def passed_at_times_of(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return previously committed lines that share an invoice timestamp with ``lines``.

    A broadcast semi join avoids shuffling the table. A batch with too many timestamps to broadcast
    is matched by date instead; the staging contract allows at most 146,097 distinct dates.
    """
    timestamps_df = lines.select("invoice_date").distinct()
    counts_by_month = dict(
        timestamps_df.groupBy(year_month("invoice_date")).count().collect()
    )
    granularity = (
        "second" if sum(counts_by_month.values()) <= MAX_BROADCAST_TIMES else "day"
    )
    join_key = date_trunc(granularity, "invoice_date")
    lookup_df = broadcast(lines.select(join_key.alias("moment")).distinct())
    existing_df = warehouse["live_lines"].read_partitions(counts_by_month)
    return existing_df.join(lookup_df, join_key == col("moment"), "left_semi")


def _deduplicate_new_lines(
    warehouse: Warehouse, raw_df: DataFrame, is_on_time: Column
) -> DataFrame:
    """Return the first on-time row of each line not already committed by an earlier batch.

    Duplicates are rare, so rows are sorted only once, after the shuffle. If a hot key would
    overload a task, rows are also reduced map-side before the shuffle.
    """
    on_time_df = clean(raw_df).filter(is_on_time)
    order_by = ["delivered_at", *dedupe_order()]
    if DEFAULT_HOT_KEY_DETECTOR.hot_keys(
        raw_line_text_key(DEFAULT_HOT_KEY_DETECTOR.sample(raw_df)), LINE_TEXT_KEY
    ).isEmpty():
        prev_delivery = lag("delivered_at").over(
            Window.partitionBy(*_EVENT_TIME_ORDER).orderBy(*order_by)
        )
        deduped_df = (
            on_time_df.withColumn("is_first", prev_delivery.isNull())
            .filter("is_first")
            .drop("is_first")
        )
    else:
        deduped_df = min_row_per_key(on_time_df, _EVENT_TIME_ORDER, order_by)
    if not (months := warehouse["live_lines"].partitions()):
        return deduped_df
    # Valid timestamps start with yyyy-MM, so the lookup can skip rows of new months before cleaning.
    candidates_df = clean(
        raw_df.filter(substring("invoice_date", 1, 7).isin(months))
    ).filter(is_on_time)
    return deduped_df.join(
        passed_at_times_of(warehouse, candidates_df), _EVENT_TIME_ORDER, "left_anti"
    )


def _publish_lines(
    warehouse: Warehouse, new_lines: DataFrame, followers: Sequence[BatchWriter]
) -> None:
    def run_handlers(written_df: DataFrame) -> None:
        warehouse.for_each(
            followers, lambda handler: handler(warehouse, written_df.drop(LINE_MONTH))
        )

    # Commit the lines last: once committed, a replay of the batch finds no new lines to process.
    output_df = new_lines.withColumn(LINE_MONTH, year_month("invoice_date"))
    warehouse["live_lines"].append(output_df, run_handlers if followers else None)
