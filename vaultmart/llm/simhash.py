"""SimHash near-deduplication by anchor-point covering.

Anchors are the 64-bit values whose low 63 bits form a Hamming codeword, so every fingerprint is
within one bit of exactly one anchor, its *home* anchor. If two fingerprints differ in at most d
bits, each is within d + 1 bits of the other's home anchor. Each fingerprint therefore probes all
anchors within that radius and is compared with the fingerprints assigned to them. An anchor has at
most 64 assigned fingerprints, so bucket size is bounded regardless of corpus size. See Afrati et
al., "Fuzzy Joins Using MapReduce".
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    shiftleft,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.documents import document_key, filter_documents_by_key
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch
from vaultmart.operators.graphs import component_stars
from vaultmart.storage.scratch import releasing_scratch

FINGERPRINT_BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1
# Bounds the broadcast table of bit flips at 679,121 rows; a distance of 2 needs 43,745.
MAX_SUPPORTED_DISTANCE = 3
EDGES_PER_FOREST = 500_000

# Parity check j of the Hamming code covers the bits whose 1-based position has bit j set.
PARITY_CHECKS = [
    sum(1 << bit for bit in range(63) if (bit + 1) >> j & 1) for j in range(6)
]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


@releasing_scratch
def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    Returns one row per input row: ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the
    component's smallest id) and ``first_key`` (the key of that document).

    Texts are never truncated, and only A-Z is lowercased. A text shorter than a shingle is treated
    as a single shingle. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows share a component, and ``component_id`` is null only if all its ids are null.
    Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], "int64"
        )

    hashed_docs = checkpoint_to_scratch(
        docs.select(
            document_key(), simhash_udf(to_utf8_bytes("text")).alias("fingerprint")
        )
    )
    nulls_last = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = checkpoint_to_scratch(
        hashed_docs.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )

    edges = checkpoint_to_scratch(find_fingerprint_pairs(fingerprints, max_distance))
    components = component_stars(
        edges.mapInArrow(_spanning_forests, "high bigint, low bigint")
    )
    labelled = checkpoint_to_scratch(
        fingerprints.join(
            components.withColumnRenamed("high", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "first", coalesce("low", "fingerprint").alias("label"))
    )
    canonical_keys = checkpoint_to_scratch(
        labelled.groupBy("label").agg(F.min("first")["key"].alias("first_key"))
    )
    return hashed_docs.join(
        labelled.join(canonical_keys, "label"), "fingerprint"
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("first_key.doc_id").alias("component_id"),
        "first_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_copies`` component, unchanged."""
    components = find_near_copies(docs, shingle_words, max_distance)
    return filter_documents_by_key(
        docs, components.filter(col("key") == col("first_key"))
    )


def find_fingerprint_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Given distinct fingerprints, return all (``high``, ``low``) pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    spark = fingerprints.sparkSession
    simhash = col("fingerprint")
    syndrome = col("syndrome")
    error_mask = call_function("shiftleft", lit(1).cast("bigint"), syndrome - 1)
    home_anchor = when(syndrome == 0, simhash).otherwise(simhash.bitwiseXOR(error_mask))
    anchored = fingerprints.select(simhash, _syndrome(simhash)).withColumn(
        "home", home_anchor
    )
    build_side = anchored.select(col("home").alias("anchor"), simhash.alias("resident"))

    # Repartition first: the input is small, but this join fans out by a factor of hundreds. Only
    # the higher of a pair's two home anchors needs probing, which halves the replication.
    probe_side = (
        anchored.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), simhash
        )
        .join(broadcast(_bit_flips(spark, COVERING_RADIUS + max_distance)), "syndrome")
        .withColumn("anchor", simhash.bitwiseXOR(col("flips")))
        .filter(col("anchor") >= col("home"))
        .select("anchor", "flips")
    )
    probe_hash = col("anchor").bitwiseXOR(col("flips"))
    build_hash = col("resident")
    is_home_anchor = bit_count("flips") <= COVERING_RADIUS
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(bit_count(probe_hash.bitwiseXOR(build_hash)) <= max_distance)
        .filter(~is_home_anchor | (probe_hash < build_hash))
        .select(greatest(probe_hash, build_hash), least(probe_hash, build_hash))
        .toDF("high", "low")
    )


def _syndrome(value: Column) -> Column:
    """Return the 1-based position of the bit that differs from the home anchor, or 0 if none."""
    syndrome_bits = [
        shiftleft(bit_count(value.bitwiseAND(check)).bitwiseAND(1), j)
        for j, check in enumerate(PARITY_CHECKS)
    ]
    return reduce(lambda left, right: left + right, syndrome_bits).alias("syndrome")


def _bit_flips(spark: SparkSession, radius: int) -> DataFrame:
    """Build all XOR masks with up to ``radius`` bits set, along with their syndromes.

    Applying a mask to a fingerprint with the same syndrome yields an anchor.
    """
    bits = [1 << bit for bit in range(FINGERPRINT_BITS)]
    masks = [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
    table = pa.table({"flips": np.array(masks, np.uint64).view(np.int64)})
    return spark.createDataFrame(table).select("flips", _syndrome(col("flips")))


def _spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to flattened union-find forests with the same connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def build_forest_batch() -> pa.RecordBatch:
        nodes = list(parents)
        return pa.record_batch(
            {
                "high": pa.array(nodes, "int64"),
                "low": pa.array(map(find_root, nodes), "int64"),
            }
        )

    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= EDGES_PER_FOREST:
            yield build_forest_batch()
            parents.clear()
    yield build_forest_batch()
