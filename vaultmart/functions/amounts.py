"""Monetary types and column expressions for exact sums and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(10,4)"
MONEY_SUM_TYPE = "decimal(20,4)"

# The smallest magnitude that rounds to 1,000,000 at four decimal places and overflows MONEY_TYPE.
MONEY_LIMIT = 999_999.99995

LINE_TOTAL = "quantity * unit_price"
"""SQL expression for the total of a raw invoice line, using the unrounded unit price."""


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def count_sum(count: Column | str) -> Column:
    """Return the sum of integer counts, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    operands = [
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    ]
    return try_divide(*[col.cast("double") for col in operands])
