"""Tests for insert-only vault loads and the fact tables derived from the vault."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.making import NEXT_RUN_TIME, RUN_TIME, reference_hash_key, line, make_raw_df
from vaultmart import Warehouse
from vaultmart.data_folder import copy_stored_vault
from vaultmart.marts import facts
from vaultmart.sources.tables import read_stored
from vaultmart.staging.cleaning import clean
from vaultmart.staging.psa import stage
from vaultmart.storage.buckets import BUCKET_BYTES, estimate_bucket_count
from vaultmart.storage.table import Table
from vaultmart.vault import corrections, satellites
from vaultmart.vault.loading import (
    ALL_TABLES,
    LINE_TABLES,
    load_line_tables,
    load_vault,
)

LATER_RUN_TIME = datetime(2023, 4, 1, 2)


@pytest.fixture
def load(spark, warehouse):
    def load_lines(*lines, run_time=RUN_TIME, target=warehouse, tables=ALL_TABLES):
        load_vault(target, stage(clean(make_raw_df(spark, *lines)), run_time), tables)

    return load_lines


def test_incremental_load_inserts_new_keys_and_preserves_existing_rows(warehouse, load):
    load(line(), line())
    before = {table: collect_sorted_rows(warehouse.read(table)) for table in ALL_TABLES}
    load(
        line(quantity=1, description="NEW NAME", customer_id=8), run_time=NEXT_RUN_TIME
    )

    tables_with_new_keys = (
        "hub_customer",
        "link_invoice_customer",
        "link_customer_country",
    )
    for table, (existing_row,) in before.items():
        after = collect_sorted_rows(warehouse.read(table))
        assert existing_row in after
        assert len(after) == (2 if table in tables_with_new_keys else 1), table


def test_backfill_matches_incremental_loads(spark, warehouse, load):
    first_batch = [
        line(quantity=5, description=None),
        line(quantity=4, description=None),
    ]
    second_batch = [
        line(quantity=1, country="Sudland", delivered_at=LATER_RUN_TIME),
        line(invoice_no="5007", stock_code="7A", delivered_at=LATER_RUN_TIME),
        line(invoice_no="501", delivered_at=LATER_RUN_TIME),
    ]
    incremental_warehouse = Warehouse.in_scratch(spark)
    load(*first_batch, run_time=None, target=incremental_warehouse)
    load(*second_batch, run_time=None, target=incremental_warehouse)
    load(*second_batch, *first_batch, run_time=None)
    for table in ALL_TABLES:
        assert_same_rows(warehouse.read(table), incremental_warehouse.read(table))


def test_facts_have_one_row_per_line_customer_and_country(warehouse, load):
    load(
        line(),
        line(customer_id=None, country="Sudland"),
        line(invoice_no="501"),
        line(invoice_no="C501", quantity=-2),
        tables=LINE_TABLES,
    )
    columns = ("source_table", "invoice_no", "customer_key", "country_key", "quantity")
    assert set(
        collect_sorted_rows(facts.build_from_warehouse_vault(warehouse), *columns)
    ) == {
        (
            "fact_sales",
            "500",
            reference_hash_key("7"),
            reference_hash_key("Norland"),
            2,
        ),
        (
            "fact_sales",
            "500",
            reference_hash_key("7"),
            reference_hash_key("Sudland"),
            2,
        ),
        (
            "anomaly_customer_invoices",
            "500",
            reference_hash_key("0"),
            reference_hash_key("Norland"),
            2,
        ),
        (
            "anomaly_customer_invoices",
            "500",
            reference_hash_key("0"),
            reference_hash_key("Sudland"),
            2,
        ),
        (
            "fact_sale_returns",
            "501",
            reference_hash_key("7"),
            reference_hash_key("Norland"),
            -2,
        ),
    }


def test_fact_joins_avoid_shuffle_after_multiple_loads(spark, warehouse, load):
    load(line(), tables=LINE_TABLES[:2])
    reopened = Warehouse(spark, warehouse.root, buckets=5)
    load(line(), line(invoice_no="501"), target=reopened, tables=LINE_TABLES)
    facts_df = facts.build_from_warehouse_vault(reopened)
    assert "Exchange" not in get_physical_plan(facts_df)
    assert facts_df.count() == 2


def test_month_filter_is_pushed_down_to_every_line_table(warehouse, load):
    load(line(), line(invoice_date="2023-04-01 00:00:00"), tables=LINE_TABLES)
    facts_df = facts.build_from_warehouse_vault(warehouse, ["2023-04"])
    assert get_physical_plan(facts_df).count("EqualTo(invoice_month,2023-04)") == len(
        LINE_TABLES
    )
    assert collect_sorted_rows(facts_df, "sales_month") == [("2023-04",)]


def test_load_deduplicates_heavily_skewed_line_key(spark, warehouse):
    quantity = explode(sequence(lit(1), lit(100_000)))
    duplicates_df = make_raw_df(spark, line()).withColumn("quantity", quantity)
    raw_df = duplicates_df.withColumn("customer_id", expr("bigint(quantity % 3)"))
    load_vault(warehouse, stage(clean(raw_df), RUN_TIME), LINE_TABLES)
    assert collect_sorted_rows(warehouse.read("sat_invoice"), "quantity") == [(1,)]
    assert warehouse.read("link_invoice_customer").count() == 3


def test_bucket_count_scales_with_input_size(spark):
    assert estimate_bucket_count(spark.range(9, numPartitions=1)) == 3
    assert estimate_bucket_count(spark.range(99, numPartitions=40)) == 40
    assert (
        estimate_bucket_count(spark.range(9, numPartitions=1), 50 * BUCKET_BYTES) == 50
    )


def test_large_load_after_small_load_adds_partitions_but_not_output_files(spark, load):
    warehouse = Warehouse.in_scratch(spark)
    load(line(), target=warehouse, tables=LINE_TABLES)
    assert facts.build_from_warehouse_vault(warehouse).rdd.getNumPartitions() == 3
    large_df = make_raw_df(
        spark, *[line(invoice_no=f"N{n}") for n in range(500)]
    ).repartition(16)
    load_vault(warehouse, stage(clean(large_df), NEXT_RUN_TIME), LINE_TABLES)

    facts_df = facts.build_from_warehouse_vault(warehouse)
    assert "Exchange" not in get_physical_plan(facts_df)
    assert (facts_df.rdd.getNumPartitions(), facts_df.count()) == (16, 501)
    facts.rebuild_facts(warehouse, ["fact_sales"])
    assert len(warehouse.read("fact_sales").inputFiles()) == 1


def test_new_keys_are_counted_independently_of_final_row_count(spark, warehouse, load):
    load(line(), line(invoice_no="1"), tables=LINE_TABLES)
    staged_df = stage(
        clean(make_raw_df(spark, line(), line(customer_id=8))), NEXT_RUN_TIME
    )

    def load_and_get_counts(table: str) -> list[tuple]:
        counts_df = load_line_tables(warehouse, staged_df)
        return collect_sorted_rows(
            counts_df.filter(col("table_name") == table).drop("table_name")
        )

    with patch.object(Table, "append_missing"):
        assert load_and_get_counts("link_invoice_customer") == [(2, 1, 1, 2)]
    assert load_and_get_counts("link_invoice_customer") == [(2, 1, 1, 3)]
    assert load_and_get_counts("hub_invoice") == [(2, 1, 0, 2)]


def test_duplicates_in_imported_vault_do_not_duplicate_facts(spark, odd_data):
    facts_df = facts.build_from_warehouse_vault(copy_stored_vault(spark, odd_data))
    assert facts_df.count() == facts_df.distinct().count() > 0


def test_satellite_compaction_is_idempotent(spark, warehouse, odd_data):
    table = warehouse["sat_invoice"]
    table.replace(read_stored(spark, odd_data, "sat_invoice"))
    satellites.compact(table)
    compacted_df = table.read()
    assert set(collect_sorted_rows(satellites.compact(table), "replaced_rows")) == {
        (0,)
    }
    assert_same_rows(table.read(), compacted_df)


def test_merge_keeps_latest_correction_regardless_of_order(spark, warehouse):
    correction = line(quantity=9, delivered_at=LATER_RUN_TIME)
    for record in (line(), correction, line(), correction):
        corrections.merge_current_lines(warehouse, clean(make_raw_df(spark, record)))
    assert collect_sorted_rows(
        warehouse.read("current_lines"), "quantity", "delivered_at"
    ) == [(9, LATER_RUN_TIME)]
