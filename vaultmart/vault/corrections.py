"""Handling of corrections: invoice lines redelivered with different values.

The invoice satellite keeps the first delivered values. This module reports the corrections it
ignored and maintains a separate table with the latest values. Both take cleaned lines as input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from vaultmart.functions.amounts import MONEY_SUM_TYPE
from vaultmart.functions.dates import year_month, descending_time_key
from vaultmart.functions.keys import hash_key
from vaultmart.operators.selection import min_row_per_key, drop_known_unique_keys
from vaultmart.schemas import LINE_KEY, LINE_MONTH, LINE_VALUES
from vaultmart.staging.cleaning import LINE_TEXT_KEY, with_line_text_key
from vaultmart.staging.psa import with_hash_keys
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse


def ignored_corrections(lines: DataFrame) -> DataFrame:
    """Return one row per line and redelivery whose values differ from the line's first delivery."""
    versions_df = materialize(
        drop_known_unique_keys(with_line_text_key(lines), LINE_TEXT_KEY)
        .groupBy(*LINE_TEXT_KEY, "delivered_at")
        .agg(F.min(struct(*LINE_VALUES)).alias("offered"))
    )
    originals_df = versions_df.groupBy(LINE_TEXT_KEY).agg(
        min_by("offered", "delivered_at").alias("kept")
    )
    original = col("kept")
    corrected = col("offered")
    return (
        versions_df.join(materialize(originals_df), LINE_TEXT_KEY)
        .filter(corrected != original)
        .select(
            hash_key(*LINE_TEXT_KEY).alias(LINE_KEY),
            "delivered_at",
            original["quantity"].alias("kept_quantity"),
            corrected["quantity"].alias("offered_quantity"),
            original["unit_price"].alias("kept_unit_price"),
            corrected["unit_price"].alias("offered_unit_price"),
            original["return_status"].alias("kept_status"),
            corrected["return_status"].alias("offered_status"),
            (corrected["total_amount"] - original["total_amount"])
            .cast(MONEY_SUM_TYPE)
            .alias("amount_change"),
        )
    )


def merge_current_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert deliveries into ``current_lines``, rewriting only the affected month partitions.

    The row with the latest ``delivered_at`` is kept, whether existing or incoming, so the merge
    is idempotent and order-independent.
    """
    updates_df = with_hash_keys(lines).select(
        LINE_KEY,
        *LINE_VALUES,
        "delivered_at",
        year_month("invoice_date").alias(LINE_MONTH)
    )

    def keep_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        order_by = [descending_time_key("delivered_at"), *LINE_VALUES]
        return min_row_per_key(
            existing_df.unionByName(incoming_df), [LINE_KEY], order_by
        )

    warehouse["current_lines"].merge(updates_df, keep_latest)


def classify_merge_actions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each post-merge line as ``inserted``, ``updated`` or ``unchanged``."""
    current_values = struct(*LINE_VALUES)
    previous_values = col("previous")
    action = (
        when(previous_values.isNull(), "inserted")
        .when(previous_values != current_values, "updated")
        .otherwise("unchanged")
    )
    return after_df.join(
        before_df.select(LINE_KEY, current_values.alias("previous")), LINE_KEY, "left"
    ).select(LINE_KEY, *LINE_VALUES, "delivered_at", action.alias("action"))
