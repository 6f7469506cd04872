"""Trade lines: fact rows denormalised with dimension attributes, used by reports and models.

Trade lines have the ``COLUMNS`` below and are built either from a stored star schema or directly
from raw lines. Both paths produce the same rows for the same input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    left,
    length,
    row_number,
    struct,
    substr,
    to_date,
)

from vaultmart.functions.dates import year_month
from vaultmart.functions.keys import hash_key
from vaultmart.marts.facts import MEASURES, fact_table_name
from vaultmart.operators.skew import DEFAULT_HOT_KEY_DETECTOR, HotKeyDetector
from vaultmart.schemas import LINE_VALUES, RETURNS_TABLE, SALES_TABLE, UNKNOWN_CUSTOMER
from vaultmart.staging.cleaning import (
    LINE_TEXT_KEY,
    clean,
    is_known_customer,
    raw_line_text_key,
    with_line_text_key,
)
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse

COLUMNS = (
    "source_table",
    "sale_id",
    "invoice_no",
    "stock_code",
    "customer_id",
    "country_name",
    "invoice_time",
    "sales_date",
    *MEASURES,
)


def is_sale() -> Column:
    """Return whether a fact row or trade line is a sale to a known customer."""
    return col("source_table") == SALES_TABLE


def is_return() -> Column:
    """Return whether a fact row or trade line is a return by a known customer."""
    return col("source_table") == RETURNS_TABLE


def from_facts(warehouse: Warehouse, fact_rows: DataFrame) -> DataFrame:
    """Build trade lines by joining stored fact rows to the warehouse's dimensions.

    Each dimension is deduplicated to one row per key, so customers with several countries cause no
    join fan-out. This also lets Spark eliminate joins to dimensions whose attribute is unused.
    """
    times = warehouse.read("hub_time").withColumnsRenamed(
        {"hub_time_hash_key": "time_key", "invoice_date": "invoice_time"}
    )
    lookups = (
        (times, "time_key", "invoice_time"),
        (warehouse.read("dim_product"), "product_key", "stock_code"),
        (warehouse.read("dim_customer"), "customer_key", "customer_id"),
        (warehouse.read("dim_country"), "country_key", "country_name"),
    )
    df = fact_rows
    for dimension, join_key, attribute in lookups:
        # Spark only splits skewed join partitions if the join is not directly above an aggregation.
        lookup = (
            dimension.groupBy(join_key)
            .agg(F.min(attribute).alias(attribute))
            .hint("rebalance")
        )
        df = df.join(lookup, join_key, "left")
    return df.fillna({"customer_id": UNKNOWN_CUSTOMER}).select(*COLUMNS)


def from_raw(
    raw: DataFrame, detector: HotKeyDetector = DEFAULT_HOT_KEY_DETECTOR
) -> DataFrame:
    """Build the trade lines a single load of ``raw`` would produce, without building a vault.

    Each line takes the smallest ``LINE_VALUES`` tuple among its versions and produces one row per
    combination of its invoice numbers, stock codes, customers and countries. A single shuffle on
    the full line key groups the versions without skew from frequent timestamps or large invoices.
    Only hot keys found by ``detector`` (lines received thousands of times) fall back to joins.
    """
    versions = _prepare_line_versions(raw)
    hot_keys = detector.hot_keys(raw_line_text_key(detector.sample(raw)), LINE_TEXT_KEY)
    if hot_keys.isEmpty():
        df = _combine_without_joins(versions)
    else:
        hot_keys = materialize(hot_keys)
        df = _combine_without_joins(
            versions.join(hot_keys, LINE_TEXT_KEY, "left_anti")
        ).unionByName(
            _combine_by_joins(versions.join(hot_keys, LINE_TEXT_KEY, "left_semi"))
        )
    return df.select(
        fact_table_name(~is_known_customer()).alias("source_table"),
        hash_key(*LINE_TEXT_KEY).alias("sale_id"),
        left("number_and_code", "number_cut").alias("invoice_no"),
        substr("number_and_code", col("code_cut") + 1).alias("stock_code"),
        "customer_id",
        col("country").alias("country_name"),
        col("invoice_date").alias("invoice_time"),
        to_date("invoice_date").alias("sales_date"),
        *MEASURES,
    )


def with_dimension_keys(trade: DataFrame) -> DataFrame:
    """Add the four dimension keys and ``sales_month`` so trade lines can be used as fact rows."""
    return trade.withColumns(
        {
            "product_key": hash_key("stock_code"),
            "customer_key": hash_key("customer_id"),
            "time_key": hash_key("invoice_time"),
            "country_key": hash_key("country_name"),
            "sales_month": year_month("invoice_time"),
        }
    )


def _prepare_line_versions(raw: DataFrame) -> DataFrame:
    """Clean raw lines and add ``cut``, the invoice number's end offset in ``number_and_code``."""
    return with_line_text_key(clean(raw)).withColumn("cut", length("invoice_no"))


def _combine_without_joins(versions: DataFrame) -> DataFrame:
    def explode_distinct(field: str) -> Column:
        field_path = f"sent.{field}"
        return expr(
            f"explode(if(size(sent) = 1, {field_path}, array_distinct({field_path})))"
        )

    rank_window = Window.partitionBy("invoice_date", "number_and_code").orderBy(
        *LINE_VALUES
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # This array is copied to every row in the window, so use a set to stop duplicates growing it.
    variants = collect_set(struct("cut", "customer_id", "country")).over(full_window)
    df = (
        versions.withColumns(
            {"place": row_number().over(rank_window), "sent": variants}
        )
        .filter(col("place") == 1)
        .withColumn("customer_id", explode_distinct("customer_id"))
        .withColumn("country", explode_distinct("country"))
    )
    return _expand_key_splits(df, explode_distinct("cut"))


def _combine_by_joins(versions: DataFrame) -> DataFrame:
    variants = materialize(
        versions.groupBy(*LINE_TEXT_KEY, "cut", "customer_id", "country").agg(
            F.min(struct(*LINE_VALUES)).alias("winner")
        )
    )
    # The number of split offsets per line is bounded by the length of its text key.
    df = variants.groupBy(LINE_TEXT_KEY).agg(
        F.min("winner").alias("winner"), collect_set("cut").alias("cuts")
    )
    for column in ("country", "customer_id"):
        distinct_values = variants.select(*LINE_TEXT_KEY, column).distinct()
        df = materialize(df).join(materialize(distinct_values), LINE_TEXT_KEY)
    return _expand_key_splits(df.select("*", "winner.*"), explode("cuts"))


def _expand_key_splits(df: DataFrame, exploded_offsets: Column) -> DataFrame:
    """Expand each line to all its invoice number and stock code combinations (usually just one)."""
    return (
        df.withColumn("number_cut", exploded_offsets)
        .withColumn("code_cut", exploded_offsets)
        .select(
            *LINE_TEXT_KEY,
            *LINE_VALUES,
            "number_cut",
            "code_cut",
            "customer_id",
            "country",
        )
    )
