"""Clean and deduplicate raw invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count

from vaultmart.functions.amounts import LINE_TOTAL, MONEY_TYPE
from vaultmart.operators.selection import min_row_per_key
from vaultmart.operators.validation import require_columns
from vaultmart.schemas import HUB_BUSINESS_KEYS, NORMAL, RETURN, UNKNOWN_CUSTOMER
from vaultmart.staging.rules import INVOICE_TIME, RAW_COLUMNS, is_staged

CANCELLATION_PREFIX = "C"
LINE_BUSINESS_KEY = HUB_BUSINESS_KEYS["invoice"]

LINE_TEXT_KEY = ["number_and_code", "invoice_date"]
"""Inputs of the line hash key. They identify lines exactly as that key does, without hashing."""


def clean(raw_df: DataFrame) -> DataFrame:
    """Return the lines that satisfy the staging contract, cast to their warehouse types.

    Duplicates are kept. A null customer ID defaults to the unknown customer, 0. Cancellations and
    negative quantities are flagged as returns, and then every occurrence of the cancellation
    prefix is removed from the invoice number. The total is computed before the price is rounded.
    """
    require_columns(raw_df, RAW_COLUMNS)
    is_return = f"startswith(invoice_no, '{CANCELLATION_PREFIX}') OR quantity < 0"
    return raw_df.filter(is_staged()).selectExpr(
        f"replace(invoice_no, '{CANCELLATION_PREFIX}') AS invoice_no",
        "stock_code",
        "description",
        "quantity",
        f"{INVOICE_TIME} AS invoice_date",
        f"try_cast(unit_price AS {MONEY_TYPE}) AS unit_price",
        f"try_cast({LINE_TOTAL} AS {MONEY_TYPE}) AS total_amount",
        f"coalesce(customer_id, {UNKNOWN_CUSTOMER}) AS customer_id",
        "country",
        f"if({is_return}, '{RETURN}', '{NORMAL}') AS return_status",
        "delivered_at",
    )


def with_line_text_key(lines_df: DataFrame) -> DataFrame:
    """Add ``number_and_code`` so that cleaned lines have all ``LINE_TEXT_KEY`` columns."""
    return lines_df.withColumn("number_and_code", concat("invoice_no", "stock_code"))


def raw_line_text_key(raw_df: DataFrame) -> DataFrame:
    """Derive ``LINE_TEXT_KEY`` from three raw columns, without validating the lines."""
    return raw_df.selectExpr(
        f"concat(replace(invoice_no, '{CANCELLATION_PREFIX}'), stock_code) AS number_and_code",
        f"{INVOICE_TIME} AS invoice_date",
    ).dropna()


def is_known_customer() -> Column:
    """Check whether a cleaned line has a known customer ID."""
    return col("customer_id") != UNKNOWN_CUSTOMER


def is_known_sale() -> Column:
    """Check whether a cleaned line is a sale (not a return) to a known customer."""
    return (col("return_status") == NORMAL) & is_known_customer()


def dedupe_order() -> list[Column | str]:
    """Return the sort order that picks which duplicate to keep. Distinct rows never tie."""
    return [
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        col("description").isNull(),
        "description",
        "total_amount",
        "return_status",
    ]


def dedupe(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by invoice number, stock code and timestamp, with row counts in ``copies``."""
    return min_row_per_key(
        lines_df.drop("delivered_at"),
        LINE_BUSINESS_KEY,
        dedupe_order(),
        copies=count("*"),
    )
