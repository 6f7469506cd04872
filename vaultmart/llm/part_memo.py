"""Cached encoding of text parts, so that a repeated word or piece costs only a lookup."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each byte string to its packed token ids.
BatchEncoder = Callable[[pa.BinaryArray], pa.BinaryArray]

MAX_CACHED_PART_BYTES = 48
# Pending entries are merged into the cache once they exceed this fraction of its size.
_MERGE_FRACTION = 1 / 8


class CachedPartEncoder:
    """Encodes lists of parts, with an LRU cache of token ids for up to ``capacity`` parts.

    Entries are stored in Arrow columns sorted by hash, which takes about a quarter of the memory of
    a dictionary. The hash only locates an entry; the part is always compared, so collisions are safe.
    """

    def __init__(self, encode: BatchEncoder, capacity: int):
        self._encode, self._capacity = encode, capacity
        self._known = pa.record_batch(
            {"hash": [hash(b"")], "part": [b""], "ids": [b""]}
        )
        self._last_used = np.zeros(1, np.int32)
        self._new: list[pa.RecordBatch] = []
        self._calls = 0

    def __len__(self) -> int:
        return len(self._known)

    def __call__(self, part_lists: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated packed token ids of each list's parts."""
        parts = part_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(parts.indices)
        return pc.binary_join(pa.ListArray.from_arrays(part_lists.offsets, ids), b"")

    def _ids_of(self, distinct_parts: pa.BinaryArray) -> pa.BinaryArray:
        self._calls += 1
        hashes = np.fromiter(
            map(hash, items(distinct_parts)), np.int64, len(distinct_parts)
        )
        positions = np.searchsorted(self._known["hash"].to_numpy()[:-1], hashes)
        candidates = self._known.take(positions)
        is_miss = items(pc.not_equal(candidates["part"], distinct_parts))
        self._last_used[positions[~is_miss]] = self._calls

        new_parts = distinct_parts.filter(is_miss)
        new_entries = pa.record_batch(
            {"hash": hashes[is_miss], "part": new_parts, "ids": self._encode(new_parts)}
        )
        self._new.append(
            new_entries.filter(
                pc.less_equal(pc.binary_length(new_parts), MAX_CACHED_PART_BYTES)
            )
        )
        if sum(len(batch) + 1 for batch in self._new) > _MERGE_FRACTION * len(
            self._known
        ):
            self._merge_new()
        return pc.replace_with_mask(
            candidates["ids"], pa.array(is_miss), new_entries["ids"]
        )

    def _merge_new(self) -> None:
        pending = pa.concat_batches(self._new)
        pending = pending.take(
            np.unique(pending["hash"].to_numpy(), return_index=True)[1]
        )
        self._known, self._new = pa.concat_batches([self._known, pending]), []
        last_used = np.append(
            self._last_used, np.full(len(pending), self._calls, np.int32)
        )
        keep_indexes = np.argsort(last_used)[-self._capacity :]
        keep_indexes = keep_indexes[
            np.argsort(self._known["hash"].to_numpy()[keep_indexes])
        ]
        self._known, self._last_used = (
            self._known.take(keep_indexes),
            last_used[keep_indexes],
        )
        pa.default_memory_pool().release_unused()


def with_word_cache(encode: BatchEncoder, capacity: int) -> BatchEncoder:
    """Wrap the encoder in a word-level cache if it drops whitespace; otherwise return it unchanged.

    For such an encoder, a text's ids are the concatenated ids of its words. Most words are cache
    hits, which makes encoding many times faster.
    """
    combined_ids, first_ids, second_ids = items(
        encode(pa.array([b"a \t\n\x0b\x0c\rb", b"a", b"b"]))
    )
    if combined_ids != first_ids + second_ids:
        return encode
    cached_encoder = CachedPartEncoder(encode, capacity)
    return lambda texts: cached_encoder(
        pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    )


def items(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, which is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
