"""Streaming data quality monitoring over all cleaned rows, including duplicate and late ones."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vaultmart.functions.amounts import safe_divide
from vaultmart.operators.frames import explode_entries
from vaultmart.quality.anomalies import DEFAULT_THRESHOLDS, AnomalyLimits
from vaultmart.session import setting
from vaultmart.staging.cleaning import clean, is_known_customer, is_known_sale
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse
from vaultmart.streaming.runner import follow_deliveries

ALERT_COOLDOWN = timedelta(days=7)
MAX_STATE_PARTITIONS = 200
COUNTERS = (
    "staged_rows",
    "unknown_rows",
    "anomaly_unit_price_count",
    "anomaly_quantity_count",
)


def start_feed_gauges(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    limits: AnomalyLimits = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Start a stream that appends cumulative data quality metrics after each delivery.

    A delivery never spans micro-batches, so the latest stored row is the only state needed.
    """

    def append_metrics(batch_warehouse: Warehouse, raw: DataFrame) -> None:
        table = batch_warehouse["feed_gauges"]
        table.append(_compute_running_metrics(clean(raw), table.read(), limits))

    return follow_deliveries(warehouse, "feed_gauges", inbox, append_metrics, every)


def start_anomaly_alerts(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    limits: AnomalyLimits = DEFAULT_THRESHOLDS,
    quiet_period: timedelta = ALERT_COOLDOWN,
) -> StreamingQuery:
    """Start a stream that appends an alert when a product's sales violate a threshold.

    Alerts are throttled to one per ``quiet_period`` for each product and rule. Suppressed
    violations are counted and reported with the next alert.
    """
    build_alerts = partial(_throttled_alerts, limits=limits, quiet_period=quiet_period)

    def append_alerts(batch_warehouse: Warehouse, alerts_df: DataFrame) -> None:
        # Materialize even if the batch is already committed: state is only saved on evaluation.
        batch_warehouse["anomaly_alerts"].append(materialize(alerts_df))

    # The state is only two numbers per product and rule, but each state partition writes files in
    # every batch. The partition count is fixed when the stream first starts.
    num_cores = warehouse.spark.sparkContext.defaultParallelism
    with setting(
        warehouse.spark,
        "spark.sql.shuffle.partitions",
        min(num_cores, MAX_STATE_PARTITIONS),
    ):
        return follow_deliveries(
            warehouse, "anomaly_alerts", inbox, append_alerts, every, build_alerts
        )


def _compute_running_metrics(
    lines: DataFrame, prior_metrics_df: DataFrame, limits: AnomalyLimits
) -> DataFrame:
    counts_df = lines.groupBy("delivered_at").agg(
        count("*").alias("staged_rows"),
        count_if(~is_known_customer()).alias("unknown_rows"),
        *limits.counts(is_known_sale()),
    )
    prior_totals = prior_metrics_df.agg(*map(F.max, COUNTERS)).first()
    # An unpartitioned window is safe here: there is only one row per delivery in the batch.
    window = Window.orderBy("delivered_at")
    totals_df = counts_df.withColumns(
        {
            name: F.sum(name).over(window) + (offset or 0)
            for name, offset in zip(COUNTERS, prior_totals)
        }
    )
    missing_ratio = safe_divide(
        "unknown_rows", col("staged_rows") - col("unknown_rows")
    )
    return totals_df.withColumn("missing_customer_id_ratio", missing_ratio)


def _throttled_alerts(
    raw: DataFrame, limits: AnomalyLimits, quiet_period: timedelta
) -> DataFrame:
    rules = {"unit_price": limits.bad_price(), "quantity": limits.bad_quantity()}
    violations_df = (
        clean(raw)
        .where(is_known_sale())
        .select(
            "stock_code", "delivered_at", explode_entries(rules, "rule_name", "broken")
        )
        .where("broken")
        .select("stock_code", "rule_name", unix_micros("delivered_at").alias("moment"))
    )
    counts_schema = (
        "stock_code string, rule_name string, moment bigint, row_count bigint"
    )

    # Spark does not allow a streaming aggregation before applyInPandasWithState. Pre-aggregate each
    # Arrow batch instead, so a product with many violations shuffles a few counts, not every row.
    def count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.value_counts(sort=False).reset_index(name="row_count")

    return (
        violations_df.mapInPandas(count_rows, counts_schema)
        .groupBy("stock_code", "rule_name")
        .applyInPandasWithState(
            _make_throttle_func(quiet_period),
            f"{counts_schema}, silenced_rows bigint",
            "last_alert bigint, silenced_rows bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("alerted_at", timestamp_micros("moment"))
        .drop("moment")
    )


def _make_throttle_func(quiet_period: timedelta) -> Callable:
    cooldown_micros = quiet_period // timedelta(microseconds=1)

    def emit_alerts(
        key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        counts_by_delivery: dict[int, int] = {}
        for batch in batches:
            for delivered_at, row_count in zip(
                batch["moment"].tolist(), batch["row_count"].tolist()
            ):
                counts_by_delivery[delivered_at] = (
                    counts_by_delivery.get(delivered_at, 0) + row_count
                )

        last_alert_at, suppressed_count = state.get if state.exists else (None, 0)
        alerts = []
        for delivered_at, row_count in sorted(counts_by_delivery.items()):
            if last_alert_at is None or delivered_at - last_alert_at >= cooldown_micros:
                alerts.append((*key, delivered_at, row_count, suppressed_count))
                last_alert_at, suppressed_count = delivered_at, 0
            else:
                suppressed_count += row_count
        state.update((last_alert_at, suppressed_count))
        if alerts:
            columns = [
                "stock_code",
                "rule_name",
                "moment",
                "row_count",
                "silenced_rows",
            ]
            yield pd.DataFrame(alerts, columns=columns)

    return emit_alerts
