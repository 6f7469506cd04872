"""Spark session helpers for corpus jobs: ship this package to executors and limit disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vaultmart.session import configure_session, setting
from vaultmart.storage.scratch import materialize
from vaultmart.workers import ship_package

# Keep Arrow batches small, since tokens and words use many times the memory of the raw text.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset, and make this package importable on all Python workers."""
    if configure_session(spark).conf.get(_ARROW_BATCH_SIZE_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_SIZE_CONF)
    ship_package(spark)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write."""
    configure_session(spark)
    with (
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        setting(spark, "parquet.compression.codec.zstd.level", 1),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Write a compressed checkpoint to shared scratch space and clean up its shuffle files."""
    with sparing_disk(df.sparkSession):
        return materialize(df)
