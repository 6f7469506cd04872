"""Build the staging and vault layers on demand from a data folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmart.sources.tables import read_raw_lines, read_stored_vault
from vaultmart.staging.cleaning import clean
from vaultmart.staging.psa import stage
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault.loading import load_vault


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw invoice lines in ``data_dir``."""
    return clean(read_raw_lines(spark, data_dir))


def build_scratch_vault(
    spark: SparkSession, data_dir: str, tables: Sequence[str], run_time: datetime | None
) -> Warehouse:
    """Load the given vault tables into a scratch warehouse. See ``stage`` for ``run_time``."""
    warehouse = Warehouse.in_scratch(spark)
    load_vault(warehouse, stage(read_clean_lines(spark, data_dir), run_time), tables)
    return warehouse


def copy_stored_vault(spark: SparkSession, data_dir: str) -> Warehouse:
    """Copy the vault in ``data_dir`` into a scratch warehouse, including any invalid rows."""
    source_dfs = read_stored_vault(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.for_each(
        source_dfs, lambda table: warehouse[table].replace(source_dfs[table])
    )
    return warehouse
