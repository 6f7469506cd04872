"""Tests for SimHash near-deduplication against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from vaultmart.llm.queries import near_copies
from vaultmart.llm.simhash import (
    find_fingerprint_pairs,
    drop_near_duplicates,
    find_near_copies,
)


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingle_starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def test_near_copies_matches_brute_force_on_sample_data(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    labels = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_rows(near_copies(spark, medium_data)) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, as_if_large, distance):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, 2**63, rng.getrandbits(64), rng.getrandbits(64)):
        bit_masks = [1 << bit for bit in (0, 62, 63, *rng.sample(range(1, 62), 5))]
        fingerprints |= {
            centre ^ sum(rng.sample(bit_masks, rng.randrange(5))) for _ in range(60)
        }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint bigint"
    )
    assert collect_sorted_rows(
        find_fingerprint_pairs(fingerprints_df, distance), "low", "high"
    ) == [
        (low, high)
        for low, high in combinations(signed_fingerprints, 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    ]


def test_clusters_transitive_near_duplicates_and_edge_case_texts(spark, as_if_large):
    tokens = words(generate_text(2, 2300))
    sliding_windows = [" ".join(tokens[n : n + 2000]) for n in range(0, 120)]
    rows = list(
        enumerate([*sliding_windows, *EDGE_CASE_TEXTS, "ONE", generate_text(3, 60_000)])
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    labels = reference_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[labels[doc_id]]).bit_count() > 2
        for doc_id in fingerprints
    )
    result_df = find_near_copies(documents(spark, rows))
    assert [
        (doc_id, fingerprint % 2**64, label)
        for doc_id, fingerprint, label in collect_sorted_rows(
            result_df, "doc_id", "fingerprint", "component_id"
        )
    ] == [(doc_id, fingerprints[doc_id], labels[doc_id]) for doc_id in fingerprints]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert set(collect_sorted_rows(drop_near_duplicates(docs_df))) == {
        (*row, None, *CONFLICTING_COLUMNS)
        for row in [(5, text_a), (5, text_b), (None, text_c)]
    }
    assert drop_near_duplicates(docs_df).count() == 3
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
