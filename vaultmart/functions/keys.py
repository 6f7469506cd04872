"""Hash key generation for the data vault."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Start and length of the five groups of hex digits in a UUID.
UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def hash_key(*exprs: str) -> Column:
    """Hash columns or SQL expressions with SHA-256 and format the first 16 bytes as a UUID.

    Values are concatenated as strings without a separator, so ("1", "12") and ("11", "2") collide.
    Nulls are treated as empty strings.
    """
    return _format_as_uuid(_digest_sql(exprs))


def with_keys(df: DataFrame, key_exprs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a ``hash_key`` column for each entry in ``key_exprs``. Prefer this after an aggregation.

    In that case, Spark recomputes the digest for each UUID group unless it has its own column.
    """
    digests_df = df.withColumns(
        {key: F.expr(_digest_sql(key_exprs[key])) for key in key_exprs}
    )
    return digests_df.withColumns({key: _format_as_uuid(key) for key in key_exprs})


def _digest_sql(exprs: Sequence[str]) -> str:
    concat_args = ", ".join(f"string({expr})" for expr in exprs)
    # Slicing binary is cheaper than slicing a string, which requires scanning character boundaries.
    return f"binary(sha2(concat_ws('', {concat_args}), 256))"


def _format_as_uuid(digest: str) -> Column:
    groups = [f"substr({digest}, {start}, {length})" for start, length in UUID_GROUPS]
    concat_args = ", binary('-'), ".join(groups)
    # Coalesce makes the key non-nullable, so Spark does not recompute it for a join's null check.
    return F.expr(f"coalesce(string(concat({concat_args})), '')")
