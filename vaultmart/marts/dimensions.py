"""Builders for the four dimension tables. Parameters are named after their source vault tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultmart.staging.cleaning import is_known_customer
from vaultmart.storage.warehouse import Warehouse
from vaultmart.vault.satellites import get_current_rows


def products(hub_product: DataFrame, sat_product: DataFrame) -> DataFrame:
    """Return one row per stock code, with its current description."""
    key = "hub_product_hash_key"
    return hub_product.join(get_current_rows(sat_product, key), key).select(
        col(key).alias("product_key"), "stock_code", "description"
    )


def customers(hub_customer: DataFrame, link_customer_country: DataFrame) -> DataFrame:
    """Return one row per known customer and billing country."""
    key = "hub_customer_hash_key"
    return link_customer_country.join(
        hub_customer.filter(is_known_customer()), key
    ).select(
        col(key).alias("customer_key"),
        "customer_id",
        col("hub_country_hash_key").alias("country_key"),
    )


def times(hub_time: DataFrame, sat_time: DataFrame) -> DataFrame:
    """Return one row per invoice timestamp (second grain), with its calendar attributes."""
    key = "hub_time_hash_key"
    return hub_time.join(get_current_rows(sat_time, key), key).select(
        col(key).alias("time_key"), "date", "year", "month", "day_of_week"
    )


def countries(hub_country: DataFrame) -> DataFrame:
    """Return one row per distinct spelling of a country name."""
    return hub_country.select(
        col("hub_country_hash_key").alias("country_key"),
        col("country").alias("country_name"),
    )


class DimensionSpec(NamedTuple):
    """A dimension's build function and source vault tables."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


DIMENSIONS = {
    "dim_product": DimensionSpec(products, ("hub_product", "sat_product")),
    "dim_customer": DimensionSpec(customers, ("hub_customer", "link_customer_country")),
    "dim_time": DimensionSpec(times, ("hub_time", "sat_time")),
    "dim_country": DimensionSpec(countries, ("hub_country",)),
}


def rebuild_dimension(warehouse: Warehouse, name: str) -> None:
    """Rebuild and overwrite one dimension table from the stored vault."""
    build, sources = DIMENSIONS[name]
    warehouse[name].replace(build(*map(warehouse.read, sources)))
