"""Durable checkpoints for pipeline stages, so an interrupted run can resume.

Each attempt writes to its own directory, and a marker file then points to the successful one. The
marker name includes a digest of the stage's dependencies, so stale results are never reused::

    2_exact_dedup/5c0f.../part-00000.zstd.parquet
    2_exact_dedup/finished-9b41...

Nothing is overwritten or deleted, and partial output from an interrupted attempt is never read.
"""

import hashlib
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from vaultmart.llm.runtime import sparing_disk
from vaultmart.storage.folders import Folder
from vaultmart.storage.scratch import scratch_scope


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash file metadata (not contents) at ``path`` to detect added, removed or rewritten files."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return files.agg(concat_ws("-", count("*"), F.hex(bit_xor(metadata_hash)))).first()[
        0
    ]


def write_if_stale(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    depends_on: Sequence,
) -> str:
    """Return the Parquet directory holding the result of ``compute``, writing it if needed.

    ``compute`` runs only if ``path`` has no completed result for the same ``repr(depends_on)``.
    """
    folder = Folder(spark, path)
    marker = f"finished-{hashlib.sha256(repr(depends_on).encode()).hexdigest()}"
    if not folder.names(marker):
        attempt_id = uuid4().hex
        with scratch_scope():
            df = compute()
            with sparing_disk(spark):
                df.write.parquet(f"{folder.path}/{attempt_id}")
        folder.create_file(marker, attempt_id.encode())
    return f"{folder.path}/{folder.read_text(marker)}"
