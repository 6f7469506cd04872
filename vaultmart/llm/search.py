"""Exact top-k inner product search using one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. Shards are searched in waves of increasing size. Each query's
current kth score is a lower bound for the next wave, where it prunes the trees and filters out
almost all rows before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vaultmart.llm.ball_tree import NO_SCORE, BallTree, TopKSearch
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch
from vaultmart.operators.frames import create_empty_df
from vaultmart.operators.selection import top_per_key
from vaultmart.storage.scratch import releasing_scratch

WAVE_GROWTH_FACTOR = 16

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class ShardingOptions:
    """Shard, block and leaf sizes. These bound per-task memory and never affect results."""

    shard_rows: int = 32_768
    block_queries: int = 16_384
    leaf_rows: int = 256
    min_shards: int = 8


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null unless all components are finite."""
    is_finite = forall(vector, lambda x: ~isnan(x) & (F.abs(x) != math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@releasing_scratch
def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sharding: ShardingOptions = ShardingOptions(),
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. If there are fewer than k candidates,
    all are returned. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the smallest vector. Shorter or empty vectors are zero-padded. Empty input
    returns no rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = checkpoint_to_scratch(_clean_vectors(vectors))
    queries = checkpoint_to_scratch(_clean_vectors(queries))
    n_shards = max(
        sharding.min_shards, math.ceil(vectors.count() / sharding.shard_rows)
    )
    n_blocks = max(1, math.ceil(queries.count() / sharding.block_queries))
    vectors = vectors.withColumn("shard", _hash_partition_id(n_shards))
    queries = queries.withColumn("block", _hash_partition_id(n_blocks))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, sharding.leaf_rows)

    hits_schema = from_arrow_schema(_HITS_SCHEMA)
    top_k = create_empty_df(spark, hits_schema).withColumn("rank", lit(0))
    for wave in _iter_shard_waves(n_shards):
        lower_bounds = (
            top_k.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        wave_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "shard", _explode_range(wave)
        )
        wave_vectors = vectors.where(col("shard").between(wave[0], wave[-1]))
        hits = (
            wave_vectors.withColumn("block", _explode_range(range(n_blocks)))
            .groupBy("shard", "block")
            .cogroup(wave_queries.groupBy("shard", "block"))
            .applyInArrow(search, hits_schema)
        )
        candidates = hits.unionByName(top_k.drop("rank"))
        top_k = checkpoint_to_scratch(
            top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return typed.where(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * WAVE_GROWTH_FACTOR


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        return _HITS_SCHEMA.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )

    def to_padded_matrix(table: pa.Table) -> np.ndarray:
        mask = (
            np.arange(n_dims)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        matrix = np.zeros(mask.shape, np.int64)
        matrix[mask] = pc.list_flatten(table["vector"]).to_numpy()
        return matrix

    tree = BallTree(shard["vec_id"].to_numpy(), to_padded_matrix(shard), leaf_rows)
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
    search = TopKSearch(
        tree, block["vec_id"].to_numpy(), to_padded_matrix(block), lower_bounds, k
    )
    return pa.table(list(search.hits()), schema=_HITS_SCHEMA)
