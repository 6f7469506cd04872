"""Read and write hash-bucketed tables.

Tables with the same bucket column and count are joined on that column without a shuffle. Spark
keeps bucketing metadata only in its catalog, so the table directory is registered there as an
external table with one partition per write.
"""

import hashlib
import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultmart.schemas import TableSpec
from vaultmart.session import setting
from vaultmart.storage.scratch import drop_table_on_cleanup

WRITE_ID = "write_id"
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000
BUCKET_BYTES = 32 << 20
# Each task of the fact join sorts one bucket from each of six tables in memory.
BUCKET_ROWS = 400_000


def estimate_bucket_count(df: DataFrame, stored_bytes: int = 0) -> int:
    """Estimate the bucket count needed to sort ``df`` and the existing data without spilling.

    Inputs too small to fill a bucket on every core get one bucket per core or input split.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = math.ceil(df.count() / BUCKET_ROWS)
    if num_buckets < cores:
        num_buckets = max(cores, df.select().rdd.getNumPartitions())
    return min(max(num_buckets, stored_bytes // BUCKET_BYTES), MAX_BUCKETS)


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow shuffle-free joins on the bucket column plus additional join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


class BucketedFiles:
    """An external table at ``path`` with ``num_buckets`` buckets on ``spec.bucket_by``."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, num_buckets: int
    ):
        path_hash = hashlib.sha256(path.encode()).hexdigest()[:16]
        self.spark = spark
        self.name = f"vaultmart_{spec.name}_{num_buckets}_{path_hash}"
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in spec.parquet_options.items()
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        sort_clause = f"SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({spec.ddl}, {WRITE_ID} string)
            USING parquet OPTIONS ({options})
            PARTITIONED BY ({WRITE_ID})
            CLUSTERED BY ({spec.bucket_by}) {sort_clause} INTO {num_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        drop_table_on_cleanup(spark, self.name, path)

    def read(self, write_ids: list[str]) -> DataFrame:
        """Register and read the partitions for ``write_ids``."""
        partitions = " ".join(
            f"PARTITION ({WRITE_ID} = '{write_id}')" for write_id in write_ids
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(self.name).filter(col(WRITE_ID).isin(write_ids))

    def write(self, df: DataFrame, write_id: str) -> None:
        """Write ``df`` to a new ``write_id`` partition. Columns must be in schema order."""
        df.withColumn(WRITE_ID, lit(write_id)).write.insertInto(self.name)
