"""Document keys, and helpers that preserve input columns through a job.

A document is keyed by its id and a hash of its text, so null and duplicate ids are handled safely.
Its columns are packed into one struct to avoid name collisions with a job's own columns.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from vaultmart.llm.columns import null_to_empty
from vaultmart.operators.selection import top_per_key

KEY_DDL = "struct<doc_id: bigint, text_hash: bigint>"
KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])


def document_key(*extra_cols: str) -> Column:
    """Build the ``key`` column, which sorts by id. Its hash covers the text and ``extra_cols``."""
    # Cast to the exact type used in stored tables, so a join on the key can reuse an earlier shuffle.
    return (
        struct("doc_id", xxhash64(null_to_empty("text"), *extra_cols))
        .cast(KEY_DDL)
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document as its ``key`` and a ``row`` struct of all its columns."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Like ``to_keyed_rows``, but deterministically keep one row per key."""
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    return top_per_key(
        to_keyed_rows(docs, *extra_cols), ["key"], [tiebreaker], 1, "copy_no"
    ).drop("copy_no")


def unpack_rows(keyed_rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, which replace columns of the same name."""
    names = [
        name
        for name in keyed_rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Compute the results first, or their references could resolve to a column unpacked in the same select.
    computed = keyed_rows.select(
        "row", *[result.alias(name) for name, result in results.items()]
    )
    return computed.select(
        *[col("row").getField(name).alias(name) for name in names], *results
    )


def filter_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row, with all its columns, per document whose ``key`` is in ``selected_keys``."""
    return unpack_rows(
        deduplicate_by_key(docs).join(selected_keys.select("key"), "key", "left_semi")
    )
