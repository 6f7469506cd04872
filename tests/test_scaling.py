"""Task sizes stay bounded as tables grow, and wide rows are not shuffled."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, reverse
from pyspark.sql.readwriter import DataFrameWriter

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.making import RUN_TIME, line, make_raw_df
from vaultmart import Warehouse
from vaultmart.marts import facts
from vaultmart.marts.queries import fact_sales_restate_month
from vaultmart.models import line_scores
from vaultmart.reports import dashboard
from vaultmart.session import setting
from vaultmart.sources.tables import read_raw_lines
from vaultmart.staging.cleaning import clean, dedupe
from vaultmart.staging.psa import stage
from vaultmart.storage.buckets import estimate_bucket_count
from vaultmart.vault import loading


@contextmanager
def plans_of_writes(table: str) -> Iterator[list[str]]:
    """Capture the physical plans of writes whose target name contains ``table``."""
    plans, explain_lock = [], Lock()

    def with_plan_capture(write):
        def wrapper(writer, target, *args, **kwargs):
            if table in target.rpartition("/warehouse/")[2]:
                # The limit mimics a write node: Spark drops a redundant repartition only below the root.
                with explain_lock:
                    plans.append(get_physical_plan(writer._df.limit(10**9)))
            write(writer, target, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "insertInto")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


def count_shuffles(plans: list[str], column: str = "") -> int:
    assert plans
    return sum(plan.count(f"Exchange hashpartitioning({column}") for plan in plans)


def make_staged_df(spark, *lines: dict) -> DataFrame:
    return stage(clean(make_raw_df(spark, *lines)), RUN_TIME)


@pytest.fixture
def vault(spark, warehouse, as_if_large) -> Warehouse:
    lines = [line(), line(invoice_no="C501"), line(invoice_no="502", customer_id=None)]
    loading.load_vault(warehouse, make_staged_df(spark, *lines), loading.LINE_TABLES)
    return warehouse


def test_bucket_count_scales_with_rows_despite_few_input_partitions(spark):
    assert estimate_bucket_count(spark.range(40_000_000, numPartitions=2)) == 100


def test_sales_in_full_buckets_are_not_cached_or_shuffled(vault, monkeypatch):
    monkeypatch.setattr(facts, "FULL_BUCKET_LINES", 1)
    with plans_of_writes("fact_sales") as plans:
        facts.rebuild_facts(vault)
    assert count_shuffles(plans) == 0
    assert "InMemoryTableScan" not in plans[0]
    assert_same_rows(facts.read_facts(vault), facts.build_from_warehouse_vault(vault))
    assert collect_sorted_rows(
        facts.read_facts(vault).agg(count_distinct("source_table"))
    ) == [(3,)]


def make_synthetic_sales(spark) -> DataFrame:
    """Generate synthetic sales with 150 invoices, 25 customers and 40 products."""
    return spark.range(600).selectExpr(
        "'fact_sales' AS source_table",
        "string(id div 4) AS invoice_no",
        "1L + pmod(hash(id div 4), 25) AS customer_id",
        "string(pmod(hash(id, 1), 40)) AS stock_code",
        "if(id div 4 % 5 = 0, 'Sudland', 'Norland') AS country_name",
        "date_add(date'2022-01-01', int(id div 4) * 3) AS sales_date",
        "timestamp(sales_date) AS invoice_time",
        "cast(pmod(hash(id, 2), 7) - 1 AS decimal(10,4)) AS total_amount",
    )


def test_incremental_load_finds_new_links_per_bucket(spark, vault):
    with plans_of_writes("link_invoice") as plans:
        loading.load_vault(
            vault,
            make_staged_df(spark, line(), line(customer_id=8)),
            loading.LINE_TABLES,
        )
    assert not any("ENSURE_REQUIREMENTS" in plan for plan in plans)
    assert count_shuffles(plans, "link_invoice") == 0
    assert vault.read("link_invoice_customer").count() == 4


def test_imported_vault_is_bucketed_and_mismatched_keys_count_as_existing(spark, vault):
    imported_vault = Warehouse.in_scratch(spark)
    for table in loading.LINE_TABLES:
        imported_vault[table].replace(vault.read(table).union(vault.read(table)))
    # Inject a fault: these links reference line keys that their hash keys were not derived from.
    corrupted_links_df = vault.read("link_invoice_time").withColumn(
        facts.LINE_KEY, reverse(facts.LINE_KEY)
    )
    imported_vault["link_invoice_time"].replace(corrupted_links_df)

    load_counts_df = loading.load_line_tables(
        imported_vault, make_staged_df(spark, line(), line(invoice_no="9"))
    )
    assert set(collect_sorted_rows(load_counts_df)) == {
        (table, 3, 1, 1, 4) for table in loading.LINE_TABLES
    }
    facts_df = facts.build_from_warehouse_vault(imported_vault)
    assert count_shuffles([get_physical_plan(facts_df)]) == 0
    assert collect_sorted_rows(facts_df, "invoice_no") == [("9",)]


def test_anomaly_scoring_does_not_shuffle_lines(spark, as_if_large):
    extra_columns = {
        "sale_id": col("invoice_no"),
        "unit_price": lit(2.5),
        "quantity": lit(1),
    }
    scores_df = line_scores.line_anomaly_scores(
        make_synthetic_sales(spark).withColumns(extra_columns)
    )
    assert count_shuffles([get_physical_plan(scores_df)]) == 0
    assert collect_sorted_rows(scores_df.groupBy("score").count()) == [(0.0, 600)]


def test_ranking_history_prunes_candidates_without_changing_top_n(spark):
    sales_df = make_synthetic_sales(spark)
    full_ranking_df = dashboard.top_products_history(sales_df, top=40).drop(
        "previous_rank"
    )
    with patch.object(
        dashboard, "top_per_key", wraps=dashboard.top_per_key
    ) as ranking_spy:
        top_n_df = dashboard.top_products_history(sales_df, top=2).drop("previous_rank")
    assert ranking_spy.call_args.args[0].count() < full_ranking_df.count() / 3
    assert_same_rows(top_n_df, full_ranking_df.filter(col("sales_rank") <= 2))


def test_single_line_table_is_shuffled_once_and_sorted_by_bucket(spark, warehouse):
    with plans_of_writes("sat_invoice") as plans:
        loading.load_vault(
            warehouse, make_staged_df(spark, line(), line(quantity=1)), ["sat_invoice"]
        )
    assert count_shuffles(plans) == 1
    assert "Sort" not in plans[0].partition("Exchange hashpartitioning")[2]
    assert collect_sorted_rows(warehouse.read("sat_invoice"), "quantity") == [(1,)]


def test_sales_restatement_adds_dimension_keys_after_shuffle(spark, tmp_path):
    make_raw_df(spark, line()).write.parquet(str(tmp_path / "raw_lines.parquet"))
    with plans_of_writes("fact_sales") as plans:
        summary_df = fact_sales_restate_month(spark, str(tmp_path), "2023-03")
    assert ["product_key" in plan.partition("Exchange")[2] for plan in plans] == [
        False,
        False,
    ]
    assert collect_sorted_rows(
        summary_df, "sales_month", "rows_before", "rows_after"
    ) == [("2023-03", 1, 1)]


def test_input_splits_are_small_and_shuffle_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaultmart.session.ROWS_PER_PARTITION", 2)
    make_raw_df(spark, *[line()] * 34).write.parquet(
        str(tmp_path / "raw_lines.parquet")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 3):
        lines_df = dedupe(clean(read_raw_lines(spark, str(tmp_path))))
        assert ", 17), ENSURE_REQUIREMENTS" in get_physical_plan(lines_df)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert collect_sorted_rows(lines_df, "copies") == [(34,)]
