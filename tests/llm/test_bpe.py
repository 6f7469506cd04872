"""Test backtracking BPE encoding and decoding against rank-based merging and ``tokenizers``."""

import os
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from vaultmart.llm.backtracking import BacktrackingEncoder
from vaultmart.llm.bpe import BytePairCodec
from vaultmart.llm.queries import bpe_round_trip
from vaultmart.llm.tokenizing import DEFAULT_TOKENIZER, BoundedCache


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merge_by_rank(text, merges):
    tokens = list(text)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_rank_based_merging_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(vocab), rng.choice(vocab[:5])
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, suffix=""
    )
    for text in map("".join, product("ab", repeat=9)):
        assert [vocab[token_id] for token_id in encoder.encode(text)] == merge_by_rank(
            text, merges
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_codec_matches_reference_tokenizer_on_edge_case_random_and_long_texts(
    spark, name
):
    rng = random.Random(0)
    alphabet = [*"aaabeenorst  '.!1\n", *map(chr, rng.sample(range(0xD800), 60))]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        "ab" * 50_000,
        "!" * 9_999,
        generate_text(1, 50_000),
    ]
    texts += ["".join(rng.choices(alphabet[: 9 + n % 70], k=200)) for n in range(300)]
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    encoded_df = docs.withColumn("ids", codec.encode("text"))
    actual = collect_sorted_rows(
        encoded_df.withColumn("decoded", codec.decode("ids")),
        "doc_id",
        "ids",
        "decoded",
    )
    for text, (_, ids, decoded) in zip(texts, actual, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_query_matches_reference_tokenizer_on_sample_data(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[sha256(payload).hexdigest() for payload in payloads])
        )
    assert collect_sorted_rows(bpe_round_trip(spark, small_data)) == sorted(expected)


def test_codec_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    codec = BytePairCodec(spark)
    rows = [(1, None), (2, [None, 0, -5, 10**6, 1]), (3, [10**6]), (4, [2])]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1)
    decoded_df = ids_df.select("n", codec.decode("ids").alias("text"))
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, '! "'), (3, ""), (4, "#")]
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_bounded_cache_does_not_exceed_capacity():
    cache = BoundedCache(str.upper, capacity=8)
    keys = list(map(str, range(100)))
    assert [cache[key] for key in keys] == [key.upper() for key in keys]
    assert len(cache) <= 8 and keys[0] in cache
