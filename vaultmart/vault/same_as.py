"""Entity resolution for business keys that refer to the same product or customer."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, translate, trim, when

from vaultmart.operators.graphs import connected_groups
from vaultmart.operators.selection import drop_known_unique_keys
from vaultmart.schemas import NORMAL
from vaultmart.staging.cleaning import (
    LINE_TEXT_KEY,
    is_known_customer,
    with_line_text_key,
)
from vaultmart.storage.scratch import materialize


def group_relisted_products(lines: DataFrame) -> DataFrame:
    """Group the stock codes in cleaned lines that were ever sold under the same name.

    Names come from priced sales only: write-offs and returns carry notes such as "damaged", which
    would link unrelated products. Names are trimmed and compared ignoring ASCII case.
    """
    is_priced_sale = (col("return_status") == NORMAL) & (col("unit_price") > 0)
    raw_name = when(is_priced_sale, col("description")).alias("name")
    code_name_pairs = materialize(lines.select("stock_code", raw_name).distinct())
    normalized_name = translate(
        trim("name"), string.ascii_lowercase, string.ascii_uppercase
    )
    edges = code_name_pairs.withColumn("name", normalized_name).filter(
        col("name") != ""
    )
    stock_codes = code_name_pairs.select("stock_code").distinct()
    groups = connected_groups(stock_codes, edges, "stock_code", "name")
    return groups.withColumnRenamed("group", "group_code")


def group_linked_accounts(lines: DataFrame) -> DataFrame:
    """Group the known customers in cleaned lines who were billed for the same invoice line."""
    customer_lines = with_line_text_key(lines.filter(is_known_customer()))
    edges = drop_known_unique_keys(customer_lines, LINE_TEXT_KEY).withColumn(
        "line", struct(*LINE_TEXT_KEY)
    )
    groups = connected_groups(
        customer_lines.select("customer_id").distinct(), edges, "customer_id", "line"
    )
    return groups.withColumnRenamed("group", "group_id")
