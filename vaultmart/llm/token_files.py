"""A tokenised corpus as a folder of Arrow sequence files, written and read by the executors.

The Parquet table ``manifest`` in the folder lists the files in document order. Each task attempt
writes a uniquely named file, which is committed only once the manifest lists it, so failed or
retried tasks cannot corrupt the output.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.part_memo import BatchEncoder, items, with_word_cache
from vaultmart.llm.runtime import prepare_workers
from vaultmart.llm.sequence_file import SequenceLayout, SequenceFile, write_sequences
from vaultmart.llm.tokenizing import (
    ID_TYPE,
    load_tokenizer,
    packed,
    read_tokenizer_json,
)
from vaultmart.storage.folders import Folder

# About 80 MB in each Python worker.
WORD_CACHE_SIZE = 1_500_000
TOKENS_PER_READ_BATCH = 1 << 20

_FILES_SCHEMA = pa.schema(
    {
        "file_no": pa.int32(),
        "name": pa.string(),
        "n_tokens": pa.int64(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: SequenceLayout = SequenceLayout(),
) -> None:
    """Encode documents with the tokenizers library and write token ids in ``doc_id`` order.

    ``folder`` must be shared by all executors, be accessible to PyArrow and not contain a manifest.
    One file is written per shuffle partition. The manifest records its ``file_no``, ``name``,
    ``n_tokens``, ``n_sequences``, ``first_token``, ``first_sequence`` and ``batch_offsets``.

    Each document is written untruncated and followed by ``end_id``; null or empty text produces
    only ``end_id``. Null ids sort first, ties are broken by a hash of the text, and duplicate rows
    are preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_path))
    target = Folder(spark, folder)
    target.file_system.mkdirs(target.location)
    uri = _get_folder_uri(target)

    def encode_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            encode, _ = _encoder(definition.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), items(encode(batch["text"]))
            ):
                yield doc_id, ids + packed([end_id])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encode_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        (_, max_id), encoded = _encoder(definition.value), chain([first_row], rows)
        file_no = TaskContext.get().partitionId()
        name = f"tokens-{file_no:06d}-{uuid4().hex}.arrows"
        metadata = write_sequences(
            f"{uri}/{name}", encoded, layout, max(max_id, end_id)
        )
        yield pa.record_batch(
            [[value] for value in (file_no, name, *metadata)], schema=_FILES_SCHEMA
        )

    sort_keys = ["doc_id", xxhash64("text")]
    files = (
        docs.select(col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
        .withColumn("n_sequences", ceil(col("n_tokens") / layout.sequence_length))
    )
    preceding_files = Window.orderBy("file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = files.withColumns(
        {
            "first_token": zeroifnull(F.sum("n_tokens").over(preceding_files)),
            "first_sequence": zeroifnull(F.sum("n_sequences").over(preceding_files)),
        }
    )
    manifest.write.parquet(f"{target.path}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest written by ``write_token_files``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. ``ids`` holds its
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    uri = _get_folder_uri(Folder(spark, folder))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_tokens = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with SequenceFile(f"{uri}/{entry['name']}", entry["batch_offsets"]) as file:
                for doc_id, start, ids in file.documents():
                    packed_ids = ids.astype(ID_TYPE).tobytes()
                    rows.append(
                        (doc_id, entry["first_token"] + start, len(ids), packed_ids)
                    )
                    buffered_tokens += len(ids)
                    if buffered_tokens >= TOKENS_PER_READ_BATCH:
                        yield pa.record_batch(
                            list(zip(*rows)), schema=_DOCUMENTS_SCHEMA
                        )
                        rows, buffered_tokens = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_DOCUMENTS_SCHEMA)

    manifest = read_manifest(spark, folder)
    partitioned_by_file = manifest.repartitionByRange(
        max(manifest.count(), 1), "file_no"
    )
    return partitioned_by_file.mapInArrow(
        read_files, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _get_folder_uri(folder: Folder) -> str:
    return folder.location.toUri().toASCIIString()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[BatchEncoder, int]:
    """Return the worker's cached encoder (UTF-8 to packed ids) and its maximum token id."""
    tokenizer = load_tokenizer(definition)

    def encode_text(text: bytes) -> bytes:
        return packed(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def encode_batch(texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(map(encode_text, items(texts)), pa.binary())

    return with_word_cache(encode_batch, WORD_CACHE_SIZE), max(
        tokenizer.get_vocab().values()
    )
