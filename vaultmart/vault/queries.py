"""Vault jobs that run on a data folder or a warehouse. They write to scratch space only."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultmart.data_folder import (
    read_clean_lines,
    build_scratch_vault,
    copy_stored_vault,
)
from vaultmart.operators.frames import union_all
from vaultmart.runs import DEFAULT_RUN_TIME, split_by_delivery
from vaultmart.schemas import HUBS, LINE_MONTH, LINKS
from vaultmart.sources.tables import STORED_VAULT_NAMES, read_stored, read_stored_vault
from vaultmart.staging.psa import stage
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault import corrections, history, loading, same_as, satellites

DEFAULT_MERGE_TIME = datetime(2023, 7, 1, tzinfo=UTC)
DEFAULT_FAULTY_PERIOD = (
    datetime(2022, 11, 1, tzinfo=UTC),
    datetime(2022, 12, 1, tzinfo=UTC),
)


def vault_load_hubs(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the five hubs and return their union, with business keys cast to strings."""
    warehouse = build_scratch_vault(
        spark, data_dir, [hub.name for hub in HUBS], run_time
    )
    return union_all(
        warehouse.read(hub.name).select(
            lit(hub.name).alias("hub_name"),
            col(hub.columns[0]).alias("hash_key"),
            col(hub.columns[1]).cast("string").alias("business_key"),
            *hub.columns[2:],
        )
        for hub in HUBS
    ).drop(LINE_MONTH)


def vault_load_links(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the five links and return their union."""
    warehouse = build_scratch_vault(
        spark, data_dir, [link.name for link in LINKS], run_time
    )
    return union_all(
        warehouse.read(link.name)
        .drop(LINE_MONTH)
        .toDF("link_hash_key", "first_hub_key", "second_hub_key", *loading.LOAD_COLUMNS)
        .select(lit(link.name).alias("link_name"), "*")
        for link in LINKS
    )


def sat_invoice(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the invoice satellite: one quantity, price, amount and status per line."""
    warehouse = build_scratch_vault(spark, data_dir, ["sat_invoice"], run_time)
    return warehouse.read("sat_invoice").drop(LINE_MONTH)


def sat_product(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the product satellite: the most recently used description of each product."""
    return build_scratch_vault(spark, data_dir, ["sat_product"], run_time).read(
        "sat_product"
    )


def sat_time(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the time satellite: date, year, month and weekday of each invoice time."""
    return build_scratch_vault(spark, data_dir, ["sat_time"], run_time).read("sat_time")


def vault_backfill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the vault in one pass, as if loaded per delivery; return the invoice satellite."""
    warehouse = build_scratch_vault(spark, data_dir, loading.ALL_TABLES, run_time=None)
    return warehouse.read("sat_invoice").drop(LINE_MONTH)


def vault_append_new(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the lines into a copy of the stored vault, and count the keys skipped and added."""
    staged = stage(read_clean_lines(spark, data_dir), run_time)
    key_counts = loading.load_line_tables(copy_stored_vault(spark, data_dir), staged)
    return _with_export_names(key_counts, data_dir)


def satellite_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the stored invoice satellite to the latest write of each version."""
    table = Warehouse.in_scratch(spark)["sat_invoice"]
    table.replace(read_stored(spark, data_dir, "sat_invoice"))
    return satellites.compact(table).drop(LINE_MONTH)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List line corrections from later deliveries, which the insert-only satellite ignores."""
    return corrections.ignored_corrections(read_clean_lines(spark, data_dir))


def merge_corrected_lines(
    spark: SparkSession, data_dir: str, merge_from: datetime = DEFAULT_MERGE_TIME
) -> DataFrame:
    """Upsert deliveries from ``merge_from`` onward into current lines built from earlier ones."""
    earlier, later = split_by_delivery(read_clean_lines(spark, data_dir), merge_from)
    warehouse = Warehouse.in_scratch(spark)
    corrections.merge_current_lines(warehouse, earlier)
    before_merge = warehouse.read("current_lines")
    corrections.merge_current_lines(warehouse, later)
    return corrections.classify_merge_actions(
        before_merge, warehouse.read("current_lines")
    )


def sat_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every product description, with its hash and validity period."""
    table = Warehouse.in_scratch(spark)["sat_product_history"]
    table.replace(history.description_versions(read_clean_lines(spark, data_dir)))
    return table.read()


def product_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's description and last price as of the start of every month."""
    versions = sat_product_history(spark, data_dir)
    table = Warehouse.in_scratch(spark)["product_point_in_time"]
    table.replace(
        history.monthly_product_snapshots(read_clean_lines(spark, data_dir), versions)
    )
    return table.read()


def customer_country_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's history into periods with one billing country."""
    return history.country_periods(read_clean_lines(spark, data_dir))


def product_relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared names to find products listed under several codes."""
    return same_as.group_relisted_products(read_clean_lines(spark, data_dir))


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared invoice lines to find customers with several IDs."""
    return same_as.group_linked_accounts(read_clean_lines(spark, data_dir))


def _with_export_names(df: DataFrame, data_dir: str) -> DataFrame:
    """Map ``table_name`` values to their export names, unless ``data_dir`` is a warehouse."""
    is_warehouse = "hub_invoice" in Warehouse(df.sparkSession, data_dir)
    return df if is_warehouse else df.replace(STORED_VAULT_NAMES, subset="table_name")
