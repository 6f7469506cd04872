"""Run identifiers and run timestamps.

Jobs take the run time as an argument instead of reading the clock, so reruns are deterministic.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultmart.functions.dates import to_utc, timestamp_literal

RECORD_SOURCE = "retail_file"

DEFAULT_RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)
"""Default run time for queries on a data directory."""

DEFAULT_PREVIOUS_RUN_TIME = datetime(2023, 12, 1, tzinfo=UTC)
"""Default previous run time for incremental queries on a data directory."""


def run_id(run_time: datetime) -> str:
    """Return the run ID used to partition quarantined rows."""
    return f"run_{to_utc(run_time):%Y%m%dT%H%M%S}"


def split_by_delivery(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows delivered before ``cutoff`` and rows delivered at or after it."""
    is_before_cutoff = col("delivered_at") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
