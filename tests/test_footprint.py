"""Jobs avoid unnecessary writes, shuffles and file retention. All test data is synthetic."""

from contextlib import suppress
from datetime import datetime
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import reference_hash_key, line, make_raw_df
from tests.test_scaling import plans_of_writes, count_shuffles, make_staged_df
from vaultmart import Warehouse
from vaultmart.marts import facts
from vaultmart.operators import graphs
from vaultmart.schemas import CORE_TABLES, LINE_KEY
from vaultmart.session import setting
from vaultmart.storage.scratch import cached, materialize
from vaultmart.streaming import live_lines
from vaultmart.vault import loading
from vaultmart.vault.queries import vault_load_links


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write two deliveries, including a line whose null country can be filled from its invoice."""
    later_line = line(invoice_no="501", delivered_at=datetime(2023, 12, 6))
    raw_df = make_raw_df(spark, line(), later_line, line(stock_code="78", country=None))
    raw_df.write.parquet(str(tmp_path / "raw_lines.parquet"))
    return str(tmp_path)


@pytest.fixture
def scratch_warehouse(spark, monkeypatch) -> Warehouse:
    """Return the scratch warehouse that the query under test will use."""
    warehouse = Warehouse.in_scratch(spark)
    monkeypatch.setattr(Warehouse, "in_scratch", lambda spark: warehouse)
    return warehouse


def unused_folders(warehouse: Warehouse) -> list[str]:
    return [
        folder
        for spec in CORE_TABLES
        for folder in warehouse[spec.name].unused_folders()
    ]


def test_cached_removes_shuffle_files_on_exit(spark):
    def list_shuffle_index_files() -> set[Path]:
        # The unusual partition count gives this shuffle's index files a distinctive size.
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        index_files = set()
        for index_file in local_dir.glob("blockmgr-*/*/shuffle_*.index"):
            with suppress(FileNotFoundError):
                if index_file.stat().st_size == 8 * (41 + 1):
                    index_files.add(index_file)
        return index_files

    files_before = list_shuffle_index_files()
    with cached(spark.range(100).repartition(41, "id")) as df:
        assert list_shuffle_index_files() - files_before
    assert not list_shuffle_index_files() - files_before
    assert collect_sorted_rows(df) == [(i,) for i in range(100)]


def test_warehouse_with_explicit_path_retains_replaced_files(spark, warehouse):
    df = spark.range(1).selectExpr("'key' AS country_key", "'Norland' AS country_name")
    for _ in range(2):
        warehouse["dim_country"].replace(df)
    warehouse.reclaim_scratch()
    assert len(unused_folders(warehouse)) == 1


def test_bucket_repartition_excludes_line_key_from_shuffle(
    spark, warehouse, as_if_large
):
    lines_df = loading._repartition_to_buckets(
        make_staged_df(spark, line(), line(quantity=1)), 2
    )
    key_counts_df = lines_df.groupBy(LINE_KEY).count()
    assert count_shuffles([get_physical_plan(key_counts_df)]) == 1
    assert LINE_KEY not in get_physical_plan(key_counts_df).partition("Exchange")[2]
    assert collect_sorted_rows(key_counts_df) == [
        (reference_hash_key("500", "77A", "2023-03-05 10:00:00"), 2)
    ]

    with plans_of_writes("invoice") as plans:
        loading.load_vault(
            warehouse, make_staged_df(spark, line()), loading.LINE_TABLES
        )
    assert count_shuffles(plans, LINE_KEY) == 0


def test_unknown_customer_lines_in_full_buckets_are_not_shuffled(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(facts, "FULL_BUCKET_LINES", 1)
    lines_df = make_staged_df(spark, line(), line(invoice_no="502", customer_id=None))
    loading.load_vault(warehouse, lines_df, loading.LINE_TABLES)
    with plans_of_writes("anomaly_customer_invoices") as plans:
        facts.rebuild_facts(warehouse, ["anomaly_customer_invoices"])
    assert count_shuffles(plans) == 0
    assert collect_sorted_rows(
        warehouse.read("anomaly_customer_invoices"), "invoice_no"
    ) == [("502",)]


def test_hub_time_load_does_not_scan_cached_bucketed_lines(spark, warehouse):
    lines_df = make_staged_df(spark, line(), line(stock_code="78"))
    with plans_of_writes("hub_time") as plans:
        loading.load_vault(
            warehouse, lines_df, ["hub_invoice", "sat_invoice", "hub_time"]
        )
    assert "InMemoryTableScan" not in plans[0]
    assert warehouse.read("hub_time").count() == 1


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_exported_keys_use_zstd_unless_codec_is_configured(
    spark, data_dir, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    vault_load_links(session, data_dir).coalesce(1).write.parquet(
        str(tmp_path / "links")
    )
    (file,) = (tmp_path / "links").glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert (row_group.num_rows, row_group.column(1).compression) == (9, used)


@pytest.mark.parametrize("copies", [1, 20_000])
def test_micro_batch_looks_up_only_lines_in_existing_months(
    spark, warehouse, tmp_path, copies
):
    def ingest(*lines: dict) -> None:
        make_raw_df(spark, *lines).write.mode("append").parquet(str(tmp_path / "inbox"))
        live_lines.start_live_lines(
            warehouse, str(tmp_path / "inbox")
        ).awaitTermination()

    ingest(line())
    april_line = line(
        invoice_date="2023-04-01 09:00:00",
        delivered_at=datetime(2023, 4, 2),
        quantity=5,
    )
    redelivered_line = line(quantity=1, delivered_at=datetime(2023, 4, 2))
    original_lookup = live_lines.passed_at_times_of
    with patch.object(live_lines, "passed_at_times_of") as lookup_spy:
        row_counts = []
        lookup_spy.side_effect = lambda *args: row_counts.append(
            args[1].count()
        ) or original_lookup(*args)
        ingest(redelivered_line, *[april_line] * copies, april_line | {"quantity": 4})
    assert row_counts == [1]
    assert collect_sorted_rows(warehouse.read("live_lines"), "quantity") == [(2,), (4,)]


def test_batch_callbacks_read_live_lines_files_before_commit(
    spark, warehouse, data_dir
):
    observations = []

    def record_batch(target: Warehouse, new_lines_df) -> None:
        observations.append(
            (set(new_lines_df.inputFiles()), target.read("live_lines").count())
        )

    inbox = f"{data_dir}/raw_lines.parquet"
    live_lines.start_live_lines(
        warehouse, inbox, followers=[record_batch]
    ).awaitTermination()
    assert observations == [(set(warehouse.read("live_lines").inputFiles()), 0)]
    assert warehouse.read("live_lines").count() == 1


def test_page_rank_colocates_edges_by_target(spark, as_if_large, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges_df = spark.range(400).selectExpr(
        "id div 20 AS first", "id % 20 AS second", "1L AS weight"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        ranks_df = graphs.weighted_page_rank(edges_df.filter("first < second"), 1, 0.85)
    (directed_edges_df,) = [df for df in materialized_dfs if "share" in df.columns]
    assert (
        directed_edges_df.select("target_number", "_metadata.file_name")
        .distinct()
        .count()
        == 20
    )
    assert collect_sorted_rows(ranks_df, "score") == [(pytest.approx(0.05),)] * 20
