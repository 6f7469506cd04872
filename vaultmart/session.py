"""Spark session settings that the warehouse jobs rely on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from vaultmart.schemas import KEY_DICTIONARY_OPTIONS

# Performance defaults, applied to any session unless already set. They do not affect results.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning and hashing are CPU-bound, so even a few megabytes benefit from parallel tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
    # A raw line takes about ten bytes in Parquet, and twenty times that in memory during a sort.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Rows are far larger in memory than in Parquet; broadcast size estimates must reflect that.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Cap file listing parallelism so thousands of delivery directories don't get one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Coalesce small partitions of cached results too, to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Applied only to sessions that this library starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load runs several hundred distinct stages, and a stream repeats them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Hash keys are hex strings, which Snappy cannot compress but zstd level 1 halves in size.
KEY_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

ROWS_PER_PARTITION = 400_000
SPLITS_PER_CORE = 4
MIN_SPLIT_BYTES = 1 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the warehouse defaults to an existing session and return it.

    The time zone is always set to UTC, because hash keys and calendar dates are defined in it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def configure_key_compression(spark: SparkSession) -> None:
    """Use the tables' compression and dictionary settings for exports, unless already set."""
    for settings in (KEY_COMPRESSION_SETTINGS, KEY_DICTIONARY_OPTIONS):
        if all(spark.conf.get(name, None) is None for name in settings):
            for name, value in settings.items():
                spark.conf.set(name, value)


def scale_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Increase the session's initial shuffle partition count to fit ``row_count`` rows.

    The count is never lowered. AQE coalesces the partitions of smaller shuffles.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = spark.conf.get(name, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if (target_partitions := row_count // ROWS_PER_PARTITION) > int(current_partitions):
        spark.conf.set(name, target_partitions)


def scale_scan_partitions(spark: SparkSession, byte_count: int) -> None:
    """Increase scan parallelism to several splits per core if ``byte_count`` is large enough.

    With about one split per core, one extra split doubles the scan time. The partition count is
    never lowered.
    """
    name = "spark.sql.files.minPartitionNum"
    cores = spark.sparkContext.defaultParallelism
    target_partitions = min(SPLITS_PER_CORE * cores, byte_count // MIN_SPLIT_BYTES)
    if target_partitions > int(spark.conf.get(name, None) or cores):
        spark.conf.set(name, target_partitions)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("vaultmart")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
