"""Detection of hot keys that have too many rows to process in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class HotKeyDetector:
    """Flags a key as *hot* if it occurs at least ``min_hits`` times in a sample taken at ``rate``.

    Detection only selects between two exact strategies for processing a key, so it never affects
    results. With the defaults, the probability of missing a key with 10,000 rows is below 1e-22.
    """

    rate: float = 0.01
    min_hits: int = 20

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample rows for detection. Call this early so expensive steps run only on the sample."""
        return df.sample(self.rate, seed=0)

    def hot_keys(self, sample: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the values of ``keys`` that occur at least ``min_hits`` times in the sample."""
        return (
            sample.groupBy(*keys)
            .count()
            .filter(col("count") >= self.min_hits)
            .drop("count")
        )


DEFAULT_HOT_KEY_DETECTOR = HotKeyDetector()
