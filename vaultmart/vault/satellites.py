"""Read and compact satellites that hold several rows per key.

A satellite row is one *write* of one *version*: ``effective_from`` identifies the version and
``load_datetime`` the write. Ties are broken by the remaining columns, ascending, in column order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vaultmart.functions.dates import descending_time_key
from vaultmart.operators.selection import min_row_per_key
from vaultmart.storage.scratch import materialize
from vaultmart.storage.table import Table


def get_current_rows(satellite: DataFrame, key: str) -> DataFrame:
    """Return the latest write of the latest version for each hub key."""
    order_by = [
        descending_time_key("effective_from"),
        *_latest_write_order(satellite, key),
    ]
    return min_row_per_key(satellite, [key], order_by)


def compact(table: Table) -> DataFrame:
    """Deduplicate a satellite table, keeping only the latest write of each version.

    Returns the retained rows with ``replaced_rows``, the number of rows that each superseded,
    and ``is_current``, which marks the latest version of a key.
    """
    key, satellite = table.spec.key[0], table.read()
    deduplicated = materialize(
        min_row_per_key(
            satellite,
            [key, "effective_from"],
            _latest_write_order(satellite, key),
            replaced_rows=count("*") - 1,
        )
    )
    table.replace(deduplicated.drop("replaced_rows"))
    latest_versions = deduplicated.groupBy(key).agg(
        F.max("effective_from").alias("newest")
    )
    return deduplicated.join(materialize(latest_versions), key).select(
        *deduplicated.columns,
        (col("effective_from") == col("newest")).alias("is_current")
    )


def _latest_write_order(satellite: DataFrame, key: str) -> list[Column | str]:
    key_columns = (key, "effective_from", "load_datetime")
    tiebreakers = [name for name in satellite.columns if name not in key_columns]
    return [descending_time_key("load_datetime"), *tiebreakers]
