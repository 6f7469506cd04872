"""Reader and writer for token sequence files in the Arrow IPC stream format.

Each row is one sequence: ``ids`` and ``mask`` are fixed-size lists, and ``starts`` lists the
documents that begin in it. Documents can span sequences. Only the last sequence in a file is
padded, with the mask set to false for padding. Any Arrow reader can stream the file. All batches
except the last have the same row count, so their byte offsets also allow random access.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from vaultmart.llm.tokenizing import ID_BYTES, ID_TYPE

PAD_ID = 0

_DOC_START_TYPE = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())])


@dataclass(frozen=True)
class SequenceLayout:
    """Number of tokens per sequence and sequences per record batch."""

    sequence_length: int = 2048
    batch_sequences: int = 256


def write_sequences(
    uri: str,
    documents: Iterable[tuple[int | None, bytes]],
    layout: SequenceLayout,
    max_id: int,
) -> tuple[int, list[int]]:
    """Write (doc_id, packed ids) pairs in order and return the token count and batch offsets."""
    length = layout.sequence_length
    id_type = pa.uint16() if max_id < 2**16 else pa.uint32()
    schema = pa.schema(
        {
            "ids": pa.list_(id_type, length),
            "mask": pa.list_(pa.bool_(), length),
            "starts": pa.list_(_DOC_START_TYPE),
        },
        metadata={"batch_sequences": str(layout.batch_sequences)},
    )
    file_system, path = fs.FileSystem.from_uri(uri)
    n_tokens, offsets = 0, []
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for ids, starts in _iter_token_batches(
            documents, length * layout.batch_sequences
        ):
            batch = _to_sequence_batch(ids, starts, schema)
            writer.write_batch(batch)
            offsets.append(sink.tell() - pa.ipc.get_record_batch_size(batch))
            n_tokens += len(ids)
    return n_tokens, offsets


class SequenceFile:
    """Sequence file reader with random and sequential access. Local files are memory-mapped."""

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._offsets = batch_offsets
        self._schema = pa.ipc.read_schema(self._source)
        self._batch_sequences = int(self._schema.metadata[b"batch_sequences"])

    def __enter__(self) -> "SequenceFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of a sequence as zero-copy views."""
        batch_index, row = divmod(index, self._batch_sequences)
        batch = self._batch_at(self._offsets[batch_index])
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (doc_id, token offset in the file, token ids) for each document."""
        length = self._schema.field("ids").type.list_size
        current_doc, chunks, batch_start = None, [], 0
        for batch in map(self._batch_at, self._offsets):
            mask = batch["mask"].flatten().to_numpy(zero_copy_only=False)
            ids = batch["ids"].flatten().to_numpy()[mask]
            starts = batch["starts"]
            doc_ids, offsets = starts.flatten().flatten()
            splits = (
                starts.value_parent_indices().to_numpy() * length + offsets.to_numpy()
            ).tolist()
            continuation, *first_chunks = np.split(ids, splits)
            chunks.append(continuation)
            for doc_id, split, chunk in zip(doc_ids.to_pylist(), splits, first_chunks):
                if current_doc:
                    yield *current_doc, np.concatenate(chunks)
                current_doc = (doc_id, batch_start + split)
                chunks = [chunk]
            batch_start += len(ids)
        if current_doc:
            yield *current_doc, np.concatenate(chunks)

    def _batch_at(self, offset: int) -> pa.RecordBatch:
        self._source.seek(offset)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)


def _iter_token_batches(
    documents: Iterable[tuple[int | None, bytes]], batch_size: int
) -> Iterator[tuple[np.ndarray, list[tuple[int, int | None]]]]:
    """Yield batches of up to ``batch_size`` tokens with their (offset, doc_id) document starts."""
    buffer, starts, batch_start = bytearray(), deque(), 0

    def pop_batch():
        nonlocal batch_start
        ids = np.frombuffer(buffer[: batch_size * ID_BYTES], ID_TYPE)
        del buffer[: batch_size * ID_BYTES]
        doc_starts = []
        while starts and starts[0][0] < batch_start + len(ids):
            offset, doc_id = starts.popleft()
            doc_starts.append((offset - batch_start, doc_id))
        batch_start += len(ids)
        return ids, doc_starts

    for doc_id, packed_ids in documents:
        starts.append((batch_start + len(buffer) // ID_BYTES, doc_id))
        buffer += packed_ids
        while len(buffer) >= batch_size * ID_BYTES:
            yield pop_batch()
    if buffer:
        yield pop_batch()


def _to_sequence_batch(
    ids: np.ndarray, starts: list[tuple[int, int | None]], schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("ids").type
    length = list_type.list_size
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=PAD_ID)
    starts_by_sequence = [[] for _ in range(len(padded) // length)]
    for offset, doc_id in starts:
        starts_by_sequence[offset // length].append((doc_id, offset % length))
    columns = [
        pa.FixedSizeListArray.from_arrays(
            pa.array(padded, list_type.value_type), length
        ),
        pa.FixedSizeListArray.from_arrays(np.arange(len(padded)) < len(ids), length),
        pa.array(starts_by_sequence, pa.list_(_DOC_START_TYPE)),
    ]
    return pa.record_batch(columns, schema=schema)
