"""Test cached word and piece encoding against uncached encoding."""

import random

import pyarrow as pa
import pytest

from vaultmart.llm import part_memo
from vaultmart.llm.part_memo import (
    MAX_CACHED_PART_BYTES,
    CachedPartEncoder,
    with_word_cache,
)


def bracketed(parts: list[bytes]) -> bytes:
    return b"".join(b"<%s>" % part for part in parts if part)


class RecordingEncoder(list):
    """Fake encoder that wraps each word in angle brackets and records its inputs."""

    def __call__(self, texts: pa.Array) -> pa.Array:
        self.extend(texts.to_pylist())
        return pa.array(
            [bracketed(text.split()) for text in texts.to_pylist()], pa.binary()
        )


def encode_lists(
    cached_encoder: CachedPartEncoder, *part_lists: list[bytes]
) -> list[bytes]:
    return cached_encoder(pa.array(part_lists, pa.list_(pa.binary()))).to_pylist()


@pytest.mark.parametrize(
    "hashing", [hash, len], ids=["distinct hashes", "colliding hashes"]
)
def test_results_are_correct_under_cache_eviction(monkeypatch, hashing):
    monkeypatch.setattr(part_memo, "hash", hashing, raising=False)
    rng = random.Random(0)
    cached_encoder = CachedPartEncoder(RecordingEncoder(), capacity=50)
    parts = [b"", b"\xff\x00", *[b"%d" % i for i in range(300)]]
    for _ in range(200):
        part_lists = [
            rng.choices(parts, k=rng.randrange(9)) for _ in range(rng.randrange(5))
        ]
        assert encode_lists(cached_encoder, *part_lists) == list(
            map(bracketed, part_lists)
        )
        assert len(cached_encoder) <= 50


def test_frequent_part_is_encoded_once_and_oversized_part_is_not_cached():
    recorder = RecordingEncoder()
    oversized_part = b"x" * (MAX_CACHED_PART_BYTES + 1)
    cached_encoder = CachedPartEncoder(recorder, capacity=8)
    for i in range(100):
        encode_lists(cached_encoder, [b"the", b"rare%d" % i, oversized_part, b"the"])
    assert (recorder.count(b"the"), recorder.count(oversized_part)) == (1, 100)


def test_splits_words_on_ascii_whitespace_only():
    texts = [b"skipped", b"", b" \t\n", b" a\x1cb\x0b\x0cc\r\n", b"\xc2\xa0\x85 \xff a"]
    encode = with_word_cache(RecordingEncoder(), capacity=100)
    actual = encode(pa.array(texts, pa.large_binary())[1:])
    assert actual.to_pylist() == [bracketed(text.split()) for text in texts[1:]]
