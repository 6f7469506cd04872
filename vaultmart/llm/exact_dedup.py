"""Exact deduplication using skew-safe, multi-stage aggregation.

Duplicates are aggregated in three stages: within each task, within the salted groups of a digest,
and across the winners of those groups. Every stage groups on the full content, so the digest is
only used for partitioning. A text with a billion duplicates reaches the final stage as at most one
row per salt.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.documents import (
    KEY_DDL,
    KEY_TYPE,
    document_key,
    filter_documents_by_key,
)
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch

NUM_SALTS = 1024
# A task flushes its buffered groups at this size, counting each member as MEMBER_BYTES.
LOCAL_BUFFER_BYTES = 8 << 20
MEMBER_BYTES = 256

DigestFunction = Callable[[bytes], str]


def sha256_hex(content: bytes) -> str:
    """Return the SHA-256 hex digest. This is the default digest function."""
    return hashlib.sha256(content).hexdigest()


def find_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256_hex
) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``key``, ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and the ``digest`` of the lower-cased text. Null text is treated as
    empty, and texts are compared in full regardless of length. A null id sorts before all others.
    Exactly one row per group is kept, even among identical rows. Other columns are ignored, and
    empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(document_key(), to_utf8_bytes("text").alias("text"))
    shared_digests = checkpoint_to_scratch(_find_shared_digests(texts, digest, salts))
    salted = checkpoint_to_scratch(
        _merge_salted_groups(
            group_local_duplicates(texts, digest), shared_digests, salts
        )
    )

    content_window = Window.partitionBy("digest", "content")
    winners = salted.filter(col("candidate") == col("salt_winner")).select(
        "salt_winner",
        F.max("salt_winner").over(content_window).alias("winner"),
        F.sum("salt_size").over(content_window).alias("group_size"),
    )
    members = salted.join(checkpoint_to_scratch(winners), "salt_winner").select(
        "digest",
        "candidate",
        "winner",
        "group_size",
        posexplode(sort_array("members", asc=False)).alias("place", "key"),
    )
    return members.select(
        "key",
        "key.doc_id",
        col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        ((col("candidate") == col("winner")) & (col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns unchanged."""
    return filter_documents_by_key(docs, find_duplicates(docs).filter("kept"))


def group_local_duplicates(
    texts: DataFrame, digest: DigestFunction = sha256_hex
) -> DataFrame:
    """Group duplicates among each partition's ``key`` and binary ``text`` rows, before any shuffle.

    A group's members determine its shuffle partition, so the rows are sorted first: a task retried
    after executor loss must produce the same groups regardless of input order. Sorting by length
    also brings together duplicates that are far apart in the partition.
    """
    return texts.sortWithinPartitions(length("text"), "key").mapInArrow(
        partial(_combine_locally, digest=digest),
        f"digest string, content binary, members array<{KEY_DDL}>",
    )


def _combine_locally(
    batches: Iterator[pa.RecordBatch], digest: DigestFunction
) -> Iterator[pa.RecordBatch]:
    groups: dict[bytes, list[dict]] = {}
    buffered_bytes = 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "digest": pa.array(map(digest, groups), pa.string()),
                "content": pa.array(list(groups), pa.binary()),
                "members": pa.array(list(groups.values()), pa.list_(KEY_TYPE)),
            }
        )

    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            members = groups.setdefault(text.lower(), [])
            buffered_bytes += MEMBER_BYTES + (0 if members else len(text))
            members.append(key)
        if buffered_bytes >= LOCAL_BUFFER_BYTES:
            yield build_batch()
            groups.clear()
            buffered_bytes = 0
    yield build_batch()


def _compute_salt(key: Column | str, salts: int) -> Column:
    return pmod(xxhash64(key), lit(salts))


def _find_shared_digests(
    texts: DataFrame, digest: DigestFunction, salts: int
) -> DataFrame:
    """Return each ``digest`` shared by multiple documents, with every ``salt`` they can map to."""

    @arrow_udf("string")
    def compute_digests(contents: pa.Array) -> pa.Array:
        return pa.array(
            [digest(text.lower()) for text in contents.to_pylist()], pa.string()
        )

    return (
        texts.select(
            compute_digests("text").alias("digest"),
            _compute_salt("key", salts).alias("salt"),
        )
        .groupBy("digest")
        .agg(count("*").alias("documents"), collect_set("salt").alias("salts"))
        .filter(col("documents") > 1)
        .select("digest", explode("salts").alias("salt"), lit(True).alias("contested"))
    )


def _merge_salted_groups(
    local_groups: DataFrame, shared_digests: DataFrame, salts: int
) -> DataFrame:
    """Select a winner among the local groups with the same text and salt.

    Only winners keep their content for the final stage, and only if another document shares their
    digest, so a unique text is shuffled just once.
    """
    max_key = array_max("members")
    candidate = struct(max_key.alias("key"), monotonically_increasing_id().alias("tie"))
    salt_window = Window.partitionBy("digest", "salt", "content")
    merged = (
        local_groups.withColumns(
            {"candidate": candidate, "salt": _compute_salt(max_key, salts)}
        )
        .join(shared_digests.hint("merge"), ["digest", "salt"], "left")
        .withColumn("salt_winner", F.max("candidate").over(salt_window))
        .withColumn("salt_size", F.sum(size("members")).over(salt_window))
    )
    needs_content = col("contested") & (col("candidate") == col("salt_winner"))
    return merged.withColumn("content", when(needs_content, col("content"))).drop(
        "salt", "contested"
    )
