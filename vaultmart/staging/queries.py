"""Staging queries that run on the raw lines in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmart.runs import DEFAULT_RUN_TIME
from vaultmart.sources.tables import read_raw_lines
from vaultmart.staging import cleaning, psa
from vaultmart.storage.warehouse import Warehouse


def clean_lines(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Validate and clean the raw lines, quarantining those that fail validation."""
    raw_df = read_raw_lines(spark, data_dir)
    psa.quarantine_invalid_lines(Warehouse.in_scratch(spark), raw_df, run_time)
    return cleaning.clean(raw_df)


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned lines by invoice number, stock code and timestamp, with row counts."""
    return cleaning.dedupe(cleaning.clean(read_raw_lines(spark, data_dir)))


def psa_build(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the cleaned lines and their ten hash keys to the PSA, then read it back."""
    warehouse = Warehouse.in_scratch(spark)
    psa.load_psa(warehouse, read_raw_lines(spark, data_dir), run_time)
    return warehouse.read("psa")


def psa_contract_gate(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage the raw lines only if none is rejected, and return violation counts per rule."""
    raw_df = read_raw_lines(spark, data_dir)
    return psa.load_psa_if_valid(Warehouse.in_scratch(spark), raw_df, run_time)


def psa_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Quarantine invalid raw lines for repair and return them with their failure reasons."""
    warehouse = Warehouse.in_scratch(spark)
    psa.quarantine_invalid_lines(warehouse, read_raw_lines(spark, data_dir), run_time)
    return warehouse.read("psa_quarantine").drop("run_id")
