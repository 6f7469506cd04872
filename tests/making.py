"""Helpers for building small test inputs. All invoices, products and customers are synthetic."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultmart.sources.tables import RAW_LINES_DDL
from vaultmart.storage.table import Table, Version

RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)
NEXT_RUN_TIME = datetime(2024, 1, 2, tzinfo=UTC)
CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)

RAW_SCHEMA = pa.schema(
    {
        "invoice_no": pa.string(),
        "stock_code": pa.string(),
        "description": pa.string(),
        "quantity": pa.int32(),
        "invoice_date": pa.string(),
        "unit_price": pa.float64(),
        "customer_id": pa.int64(),
        "country": pa.string(),
        "delivered_at": pa.timestamp("us"),
    }
)


class Stopped(Exception):
    """Raised to simulate termination of the process running a job."""


def line(**overrides: object) -> dict:
    """Build a raw invoice line from valid defaults and the given overrides."""
    return {
        "invoice_no": "500",
        "stock_code": "77A",
        "description": "TIN MUG",
        "quantity": 2,
        "invoice_date": "2023-03-05 10:00:00",
        "unit_price": 1.5,
        "customer_id": 7,
        "country": "Norland",
        "delivered_at": datetime(2023, 3, 6, 2),
    } | overrides


def make_raw_table(*lines: dict) -> pa.Table:
    """Build an Arrow table of raw lines with the source Parquet schema."""
    return pa.Table.from_pylist(list(lines), RAW_SCHEMA)


def make_raw_df(spark: SparkSession, *lines: dict) -> DataFrame:
    """Build a DataFrame of raw lines with the schema that jobs expect."""
    return spark.createDataFrame(make_raw_table(*lines), RAW_LINES_DDL)


def reference_hash_key(*key_parts: str) -> str:
    """Compute the expected hash key without Spark."""
    return str(
        uuid.UUID(bytes=hashlib.sha256("".join(key_parts).encode()).digest()[:16])
    )


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Make writes to this table raise ``Stopped`` after writing data files but before committing."""
    original_publish = Table.publish

    def publish_or_raise(table: Table, version: Version) -> None:
        if table.spec.name == table_name and version.folders:
            raise Stopped(table_name)
        original_publish(table, version)

    with patch.object(Table, "publish", publish_or_raise):
        yield
