"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, regexp_replace

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from vaultmart.llm import corpus
from vaultmart.llm.corpus import read_table
from vaultmart.llm.runtime import checkpoint_to_scratch
from vaultmart.llm.tokenizing import load_tokenizer, read_tokenizer_json

FIRST_NEAR_DUPLICATE_ID = 1_000_000


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint_to_scratch(
                stage(spark, results[-1] if results else docs, data_dir)
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture
def data_dir(spark, medium_data, tmp_path):
    """Write the sample dataset plus near-duplicates that differ only in whitespace."""
    docs = read_table(spark, medium_data, "documents")
    near_duplicates_df = docs.filter("doc_id < 50").withColumns(
        {
            "doc_id": col("doc_id") + FIRST_NEAR_DUPLICATE_ID,
            "text": regexp_replace("text", " ", "\t"),
        }
    )
    docs.union(near_duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, medium_data, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    *text_dfs, encoded_df = run_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    filtered, exact_deduped, near_deduped, mixed = [
        collect_sorted_rows(result, "doc_id", "text") for result in text_dfs
    ]

    filtered_by_id = dict(filtered)
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered_by_id) == quality for doc_id, quality in labels
    ) >= 0.95 * len(labels)
    assert (
        sorted(
            {
                text.encode().lower(): (doc_id, text) for doc_id, text in filtered
            }.values()
        )
        == exact_deduped
    )
    assert set(near_deduped) < set(exact_deduped)
    assert max(dict(near_deduped)) < FIRST_NEAR_DUPLICATE_ID
    word_counts = [
        sum(len(words(text)) for _, text in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=20)
    counts_by_id = Counter(doc_id for doc_id, _ in mixed)
    assert (
        counts_by_id.keys() <= dict(near_deduped).keys()
        and max(counts_by_id.values()) == 2
    )
    assert text_dfs[-1].filter("n_chars <> length(text)").isEmpty()

    tokenizer = load_tokenizer(read_tokenizer_json(None))
    expected = sorted(
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == expected
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids")
        == expected
    )


def test_each_stage_handles_edge_case_rows(spark, small_data):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id", "s")] * 2,
        (9, generate_text(9, 100_000), "s"),
    ]
    docs = checkpoint_to_scratch(with_conflicting_columns(documents(spark, rows)))
    for name, stage in corpus_pipeline.STAGES:
        result_df = checkpoint_to_scratch(stage(spark, docs, small_data))
        assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes


def test_empty_input_produces_empty_output(spark, small_data):
    empty_df = read_table(spark, small_data, "documents").limit(0)
    assert all(result.isEmpty() for result in run_stages(spark, empty_df, small_data))


def test_failed_run_resumes_at_incomplete_stage(
    spark, small_data, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        corpus_pipeline.main([small_data, str(tmp_path)])

    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(corpus_pipeline.remove_exact_copies, failing_stage)
    run_pipeline(failing_stage, corpus_pipeline.encode_and_decode)

    rows = sorted(read_table_rows(small_data, "documents", "doc_id", "text"))
    expected_ids = sorted(
        {text.encode().lower(): (doc_id,) for doc_id, text in rows}.values()
    )
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [row[:2] for row in report] == [
        ["first", str(len(expected_ids))],
        ["second", str(len(expected_ids))],
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(report[-1][2]), "doc_id") == expected_ids
    )


def test_rerun_starts_at_first_stage_with_changed_input_or_settings(
    spark, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/output"
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    passthrough_stages = [
        (name, lambda spark, docs, data_dir: docs) for name in stage_names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", passthrough_stages)
    stage_paths = {}

    def append_rows(table_name):
        spark.range(3).write.mode("append").parquet(f"{input_dir}/{table_name}.parquet")

    def run_and_list_executed_stages():
        previous_paths = stage_paths.copy()
        stage_paths.update(
            corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
        )
        return [
            name
            for name in stage_names
            if stage_paths[name] != previous_paths.get(name)
        ]

    append_rows("documents")
    append_rows("labels")
    assert run_and_list_executed_stages() == stage_names
    assert run_and_list_executed_stages() == []
    monkeypatch.setattr(corpus, "SOURCE_WEIGHTS", (1, 1))
    assert run_and_list_executed_stages() == ["source_mixing", "bpe_encoding"]
    for table_name in ("labels", "documents"):
        append_rows(table_name)
        assert run_and_list_executed_stages() == stage_names
    assert spark.read.parquet(stage_paths["bpe_encoding"]).count() == 6
