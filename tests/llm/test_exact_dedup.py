"""Tests for exact deduplication."""

from pyspark.sql.functions import col, concat, lit, repeat, sort_array, xxhash64

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.documents import document_key, filter_documents_by_key
from vaultmart.llm.exact_dedup import (
    LOCAL_BUFFER_BYTES,
    drop_exact_duplicates,
    find_duplicates,
    group_local_duplicates,
)
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    rows = [(1, "Abc"), (2, "aBC"), (3, "abc "), (4, "É"), (5, "é"), (6, None), (7, "")]
    assert collect_sorted_rows(
        find_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_resolves_hash_collisions_by_content(spark, as_if_large):
    docs = documents(spark, [(n, f"text {n % 7}") for n in range(70)])
    result_df = find_duplicates(docs, salts=2, digest=lambda content: "same")
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (n, 63 + n % 7, 10, n >= 63) for n in range(70)
    ]


def test_skewed_duplicates_form_single_group(spark, as_if_large):
    docs = documents(
        spark, [(n, f"own {n}" if n % 3 else "common") for n in range(3000)]
    )
    result_df = find_duplicates(docs.repartition(12)).filter("group_size > 1")
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (n, 2997, 1000, n == 2997) for n in range(0, 3000, 3)
    ]


def test_local_grouping_is_deterministic_when_task_retry_reorders_rows(spark):
    prepare_workers(spark)
    text = concat(
        (col("id") % 30).cast("string"), repeat(lit("x"), LOCAL_BUFFER_BYTES // 20)
    )
    docs = spark.range(60, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )

    def collect_local_groups(sort_key):
        sorted_df = checkpoint_to_scratch(docs.sortWithinPartitions(sort_key)).coalesce(
            1
        )
        texts_df = sorted_df.select(document_key(), to_utf8_bytes("text").alias("text"))
        return collect_sorted_rows(
            group_local_duplicates(texts_df).select(sort_array("members.doc_id"))
        )

    assert collect_local_groups(col("doc_id")) == collect_local_groups(
        xxhash64("doc_id")
    )


def test_compares_long_texts_without_truncation(spark):
    text = generate_text(1, 400_000)
    docs = documents(spark, [(1, f"{text} a"), (2, f"{text} b"), (3, f"{text} A")])
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id") == [(2,), (3,)]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_or_reused_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (1, "b"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = documents(spark, rows)
    result_df = find_duplicates(docs)
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id", "group_size") == [
        (None, 2),
        (1, 3),
        (2, 3),
    ]
    deduped_rows = [
        (doc_id, text.lower())
        for doc_id, text, _ in collect_sorted_rows(drop_exact_duplicates(docs))
    ]
    assert deduped_rows == [(None, "c"), (1, "a"), (2, "b")]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "a", "s"), (2, "A", None)]))
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        (2, "A", None, *CONFLICTING_COLUMNS)
    ]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_filter_by_key_shuffles_each_join_side_once(spark, as_if_large):
    docs = checkpoint_to_scratch(documents(spark, [(1, "a")]))
    assert (
        get_physical_plan(
            filter_documents_by_key(docs, checkpoint_to_scratch(find_duplicates(docs)))
        ).count("Exchange")
        == 2
    )
