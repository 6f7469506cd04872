"""Fact tables for sales, returns and invoice lines with an unknown customer.

*Fact rows* are the union of all three tables, with ``source_table`` as the discriminator column.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from vaultmart.functions.amounts import money_sum
from vaultmart.functions.dates import year_month
from vaultmart.functions.keys import hash_key
from vaultmart.operators.frames import union_all
from vaultmart.schemas import (
    FACT_TABLES,
    LINE_KEY,
    LINE_VALUES,
    NORMAL,
    RETURN,
    RETURNS_TABLE,
    SALES_TABLE,
    TABLES,
    UNKNOWN_CUSTOMER,
    UNKNOWN_CUSTOMER_TABLE,
    hub_key,
    linked_keys,
)
from vaultmart.storage.scratch import cached
from vaultmart.storage.table import Table
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault.loading import LINE_TABLES, invoice_month_filter
from vaultmart.vault.satellites import get_current_rows

DIMENSION_HUBS = ("product", "customer", "time", "country")
MEASURES = ("quantity", "unit_price", "total_amount")
# Minimum lines per bucket at which there are enough sales to justify one file per bucket and month.
FULL_BUCKET_LINES = 100_000


def fact_table_name(is_unknown_customer: Column) -> Column:
    """Return a row's fact table, or null for a known customer with an invalid ``return_status``."""
    status = col("return_status")
    return (
        when(is_unknown_customer, UNKNOWN_CUSTOMER_TABLE)
        .when(status == NORMAL, SALES_TABLE)
        .when(status == RETURN, RETURNS_TABLE)
    )


def build_from_vault(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Join the six line tables, keyed by name, into fact rows with ``FACT_CALENDAR`` columns.

    Each line produces one row per combination of its linked invoice numbers and hub keys, which is
    almost always one. All joins use the line key, so the plan needs no shuffle on bucketed tables.
    Tables that may contain duplicates must go through ``deduplicate_line_table`` first.
    """
    df = vault["sat_invoice"].select(LINE_KEY, *LINE_VALUES)
    line_tables = [vault["hub_invoice"].select(LINE_KEY, "invoice_no", "invoice_date")]
    line_tables += [
        vault[f"link_invoice_{hub}"].select(LINE_KEY, hub_key(hub))
        for hub in DIMENSION_HUBS
    ]
    for line_table in line_tables:
        # Every table has a row per line, so none is worth broadcasting.
        df = df.join(line_table.hint("merge"), LINE_KEY)

    source_table = fact_table_name(
        col(hub_key("customer")) == hash_key(str(UNKNOWN_CUSTOMER))
    )
    return df.select(
        source_table.alias("source_table"),
        col(LINE_KEY).alias("sale_id"),
        "invoice_no",
        *[col(hub_key(hub)).alias(f"{hub}_key") for hub in DIMENSION_HUBS],
        *MEASURES,
        to_date("invoice_date").alias("sales_date"),
        year_month("invoice_date").alias("sales_month"),
    )


def deduplicate_line_table(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate a line table stored without key constraints, for use in ``build_from_vault``."""
    if table == "sat_invoice":
        return get_current_rows(df.drop("record_source"), LINE_KEY)
    if table == "hub_invoice":
        return df.groupBy(LINE_KEY, "invoice_no").agg(
            F.min("invoice_date").alias("invoice_date")
        )
    return df.select(*linked_keys(table)).distinct()


def write_facts(
    warehouse: Warehouse,
    fact_rows: DataFrame,
    tables: Sequence[str] = FACT_TABLES,
    months: Sequence[str] | None = None,
    add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite each fact table with its subset of ``fact_rows``, which is computed only once.

    If ``months`` (``yyyy-MM``) is given, only those partitions are overwritten; other files are
    untouched. ``add_keys`` adds derived key columns after the shuffle by month.
    """

    def write_table(table: str) -> None:
        # Rebalance to avoid small files: otherwise every bucket would write one file per month.
        df = fact_rows.filter(col("source_table") == table).hint(
            "rebalance", "sales_month"
        )
        _overwrite_table(
            warehouse[table], _select_table_rows(add_keys(df), table), months
        )

    with cached(fact_rows) if len(tables) > 1 else nullcontext():
        warehouse.for_each(tables, write_table)


def build_from_warehouse_vault(
    warehouse: Warehouse, months: Sequence[str] | None = None
) -> DataFrame:
    """Build fact rows from the warehouse's current vault, covering at least ``months`` if given."""

    def read_line_table(name: str) -> DataFrame:
        table = warehouse[name]
        df = (
            table.read()
            if months is None
            else table.read().filter(invoice_month_filter(months))
        )
        # Only tables populated entirely by the vault load are guaranteed to have no duplicates.
        return df if table.version().is_keyed else deduplicate_line_table(name, df)

    return build_from_vault({name: read_line_table(name) for name in LINE_TABLES})


def rebuild_facts(
    warehouse: Warehouse,
    tables: Sequence[str] = FACT_TABLES,
    months: Sequence[str] | None = None,
) -> None:
    """Rebuild fact tables, or only the given ``months``, from the warehouse's vault.

    Fact rows carry five hash keys and are expensive to cache or shuffle. When the vault's buckets
    are large enough, the largest table is therefore written directly from the join: sales or, if
    sales are not requested, the unknown-customer table. The rest share a second run of the join.
    """
    fact_rows = build_from_warehouse_vault(warehouse, months)
    largest_table = SALES_TABLE if SALES_TABLE in tables else UNKNOWN_CUSTOMER_TABLE
    if largest_table in tables and _has_full_buckets(warehouse["hub_invoice"]):
        _overwrite_table(
            warehouse[largest_table],
            _select_table_rows(fact_rows, largest_table),
            months,
        )
        tables = [table for table in tables if table != largest_table]
    if tables:
        write_facts(
            warehouse,
            fact_rows.filter(col("source_table").isin(*tables)),
            tables,
            months,
        )


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read and union the stored fact tables, tagging each row with its ``source_table``."""
    return union_all(
        warehouse.read(table).select(lit(table).alias("source_table"), "*")
        for table in FACT_TABLES
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate ``row_count`` and ``amount`` by ``sales_month``."""
    return sales.groupBy("sales_month").agg(
        count("*").alias("row_count"), money_sum("total_amount").alias("amount")
    )


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly row counts and amounts between two snapshots of the sales fact."""
    snapshots = union_all(
        sales.select("sales_month", col("total_amount").alias(label))
        for label, sales in (("before", before), ("after", after))
    )
    return snapshots.groupBy("sales_month").agg(
        count("before").alias("rows_before"),
        money_sum("before").alias("amount_before"),
        count("after").alias("rows_after"),
        money_sum("after").alias("amount_after"),
    )


def _select_table_rows(fact_rows: DataFrame, table: str) -> DataFrame:
    return fact_rows.filter(col("source_table") == table).select(TABLES[table].columns)


def _overwrite_table(table: Table, df: DataFrame, months: Sequence[str] | None) -> None:
    if months is None:
        table.replace(df)
    else:
        table.replace_partitions(months, df)


def _has_full_buckets(table: Table) -> bool:
    n_buckets = table.version().buckets
    return n_buckets > 0 and table.read().count() >= n_buckets * FULL_BUCKET_LINES
