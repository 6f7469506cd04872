"""Read Parquet inputs with their declared schemas.

A *data directory* holds one Parquet table per input, named ``<table>.parquet``. If given the root
of a loaded warehouse instead, the readers return that warehouse's tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vaultmart.operators.validation import require_columns
from vaultmart.schemas import LINE_MONTH, SOURCE_DDL, TABLES
from vaultmart.session import configure_session, scale_shuffle_partitions
from vaultmart.storage.warehouse import Warehouse

RAW_LINES_DDL = f"{SOURCE_DDL}, delivered_at timestamp"
LANDING_LINES_DDL = "file_name string, line_no bigint, line_text string"

STORED_VAULT_NAMES = {
    "hub_invoice": "stored_hub_invoice",
    "link_invoice_product": "stored_link_product",
    "link_invoice_customer": "stored_link_customer",
    "link_invoice_time": "stored_link_time",
    "link_invoice_country": "stored_link_country",
    "sat_invoice": "stored_sat_invoice",
}
STORED_NAMES = STORED_VAULT_NAMES | {
    "data_quality": "stored_data_quality",
    "sales_summary": "stored_sales_summary",
}
"""Maps warehouse table names to their export names in a data directory."""


def read_parquet(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Parquet table with exactly the declared columns, treating naive timestamps as UTC."""
    schema = StructType.fromDDL(ddl)
    # Validate first: with an explicit schema, Spark silently fills missing columns with nulls.
    require_columns(configure_session(spark).read.parquet(path), schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but uncleaned invoice lines with their delivery timestamps.

    Also scales the session's shuffle partitions to the row count, which comes from Parquet
    metadata and needs no data scan.
    """
    if "raw_retail" in (warehouse := Warehouse(spark, data_dir)):
        raw_df = warehouse.read("raw_retail").drop("total_amount", "file_name")
    else:
        raw_df = read_parquet(spark, f"{data_dir}/raw_lines.parquet", RAW_LINES_DDL)
    scale_shuffle_partitions(spark, raw_df.count())
    return raw_df


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per physical line."""
    return read_parquet(spark, f"{data_dir}/landing_lines.parquet", LANDING_LINES_DDL)


def read_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table exported from an external system, with no key constraints or invoice month."""
    if table in (warehouse := Warehouse(spark, data_dir)):
        return warehouse.read(table)
    spec = TABLES[table]
    export_schema = StructType(
        [field for field in spec.schema if field.name != LINE_MONTH]
    )
    df = read_parquet(
        spark, f"{data_dir}/{STORED_NAMES[table]}.parquet", export_schema.toDDL()
    )
    return df.withColumn(LINE_MONTH, lit(None).cast("string")).select(spec.columns)


def read_stored_vault(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the exports of the six invoice line vault tables, keyed by table name."""
    return {table: read_stored(spark, data_dir, table) for table in STORED_VAULT_NAMES}
