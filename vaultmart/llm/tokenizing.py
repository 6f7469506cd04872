"""Helpers shared by both tokenisation paths: tokenizer loading, id packing and a bounded cache."""

import os
from collections.abc import Callable, Hashable, Sequence
from pathlib import Path
from struct import pack

from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token ids are serialised as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4


def read_tokenizer_json(path: str | None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word BPE in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    return file.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed(ids: Sequence[int]) -> bytes:
    """Pack token ids into bytes as ``ID_TYPE``."""
    return pack(f"<{len(ids)}I", *ids)


class BoundedCache(dict):
    """Cache that computes values on a miss and holds up to ``capacity`` entries.

    When full, it evicts the newest entries, because frequent keys tend to be requested early.
    A cache hit is a plain dictionary lookup.
    """

    def __init__(self, compute: Callable, capacity: int):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if len(self) >= self.capacity:
            for _ in range(1 + self.capacity // 4):
                self.popitem()
        self[key] = value
        return value
