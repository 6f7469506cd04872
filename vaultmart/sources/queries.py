"""File ingestion queries that run on a data directory or a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from vaultmart.sources import csv_files
from vaultmart.sources.tables import read_landing_lines
from vaultmart.storage.warehouse import Warehouse


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the acceptance status and record counts of every delivered CSV file."""
    if "raw_retail" in (warehouse := Warehouse(spark, data_dir)):
        return warehouse.read("landed_files")
    return csv_files.file_report(
        csv_files.parse_and_validate_lines(read_landing_lines(spark, data_dir))
    )
