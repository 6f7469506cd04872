"""Tests for mixing sources to target weights."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from vaultmart.llm.mix_schedule import (
    MixOptions,
    Schedule,
    permute,
    compute_source_targets,
)
from vaultmart.llm.mixing import mix_sources
from vaultmart.llm.queries import source_mix

OPTIONS = MixOptions(budget=1.5, block_words=16, shard_blocks=8)
SOURCES = ("a", "B", "é", None)
ROWS = [
    *[
        (n, generate_text(n, n % 50).replace(" w1", "\nw1"), SOURCES[n % 4])
        for n in range(90)
    ],
    *[(100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)],
    (200, generate_text(200, 5000), "a"),
    (201, None, "silent"),
]


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        uncapped = [source for source in sources if source not in capped_targets]
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(map(weights.get, uncapped))
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped_targets |= newly_capped


def assert_meets_targets(usage_df, rows):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = reference_targets(source_sizes)
    usage_by_id = {row.doc_id: row for row in usage_df.collect()}
    for doc_id, text, source in rows:
        row = usage_by_id.pop(doc_id)
        assert (row.size, row.source_size) == (len(words(text)), source_sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[source] += row.taken
    assert not usage_by_id
    assert all(
        abs(sampled_counts[source] - targets[source]) < 1 for source in source_sizes
    )


def test_source_mix_query_meets_targets_on_sample_data(spark, small_data):
    usage_df = source_mix(spark, small_data)
    assert_meets_targets(
        usage_df, read_table_rows(small_data, "documents", "doc_id", "text", "source")
    )
    assert "regexp_extract_all" not in get_physical_plan(usage_df)
    assert "SortMergeJoin [source_no" in get_physical_plan(usage_df)


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, as_if_large):
    usage_df = mix_sources(documents(spark, ROWS), (3, 1, 2), OPTIONS).usage()
    assert_meets_targets(usage_df, ROWS)
    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1]).repartition(7), (3, 1, 2), OPTIONS
    )
    assert collect_sorted_rows(repartitioned_mix.usage()) == collect_sorted_rows(
        usage_df
    )


def test_blocks_and_documents_contain_sampled_words(spark):
    mix = mix_sources(
        with_conflicting_columns(documents(spark, ROWS)), (3, 1, 2), OPTIONS
    )
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    blocks = mix.blocks.collect()
    assert len({(block.shard, block.position) for block in blocks}) == len(blocks)
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != 16
    )
    assert set(partial_block_counts.values()) == {1}

    sampled_positions = defaultdict(list)
    for block in blocks:
        expected_tokens = []
        for piece in block.pieces:
            word_range = range(piece.first_word, piece.first_word + piece.n_words)
            expected_tokens += words(texts[piece.key.doc_id])[
                word_range.start : word_range.stop
            ]
            sampled_positions[piece.key.doc_id, block.epoch] += word_range
        assert block.tokens == expected_tokens

    def build_sampled_text(doc_id, positions):
        doc_words = words(texts[doc_id])
        return (
            texts[doc_id]
            if len(positions) == len(doc_words)
            else " ".join(doc_words[i] for i in sorted(positions))
        )

    mixed_df = mix.documents()
    expected = [
        (doc_id, build_sampled_text(doc_id, positions))
        for (doc_id, _), positions in sampled_positions.items()
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "text") == sorted(expected)
    assert mixed_df.first()[3:] == tuple(CONFLICTING_COLUMNS)


def test_handles_named_weights_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e f g h", "unlisted"),
    ]
    usage_df = mix_sources(documents(spark, rows), {"x": 1}).usage()
    assert collect_sorted_rows(usage_df) == [
        (None, 2, 4, 8.0, 4),
        (1, 2, 4, 8.0, 4),
        (2, 4, 4, 0.0, 0),
    ]
    assert collect_sorted_rows(
        mix_sources(documents(spark, [(1, None)]), [1]).usage()
    ) == [(1, 0, 0, 0.0, 0)]
    assert mix_sources(documents(spark, []), [1]).documents().count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    def get_permutation(key):
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(get_permutation(1)) == list(range(size))
    assert size < 16 or get_permutation(1) != get_permutation(2)


def test_shard_counts_have_multinomial_variance_and_sum_to_targets():
    options = MixOptions(budget=0.5, block_words=10, shard_blocks=400)
    source_sizes = [400_003, 400_000]
    targets = compute_source_targets(source_sizes, [3, 1], options)
    schedule = Schedule(source_sizes, targets, options)
    shards = [
        shard
        for shard_group in range(schedule.deals)
        for shard in schedule.slots(shard_group)
    ]
    second_source_counts = [shard["source_no"].to_numpy().sum() for shard in shards]
    assert np.std(second_source_counts) == pytest.approx(
        math.sqrt(400 * 0.25 * 0.75), rel=0.3
    )
    slots = pa.Table.from_batches(shards).to_pandas()
    assert slots.groupby("source_no").n_tokens.sum().tolist() == list(
        map(math.floor, targets)
    )
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
