"""Tests for the rule ensemble and the quality classifier on held-out data."""

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, when

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from vaultmart.llm.corpus import is_held_out, read_table
from vaultmart.llm.quality import (
    keep_good,
    quality_score,
    text_statistics,
    train_quality_model,
)
from vaultmart.llm.queries import quality_scores
from vaultmart.llm.rule_ensemble import FitOptions, fit_rule_ensemble


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels_on_sample_data(spark, medium_data):
    scores_df = quality_scores(spark, medium_data)
    predictions = {row.doc_id: row for row in scores_df.collect()}
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    true_labels = read_table_rows(medium_data, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id].predicted == quality
        for doc_id, quality in true_labels
        if predictions[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.95
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scores_df))


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    read_table(spark, small_data, "documents").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_table(spark, small_data, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before_df = quality_scores(spark, small_data)
    after_df = quality_scores(spark, str(tmp_path))
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)


def test_long_concatenation_of_high_quality_texts_passes_filter(spark, medium_data):
    docs, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    high_quality_rows = collect_sorted_rows(
        docs.join(labels_df.filter("quality = 1"), "doc_id").select("text").distinct()
    )
    concatenated_df = documents(
        spark, [(0, "\n".join(text for (text,) in high_quality_rows))]
    )
    assert keep_good(concatenated_df, train_quality_model(docs, labels_df)).count() == 1


def test_ensemble_learns_conjunction_with_few_rules_and_spark_scores_match_numpy(spark):
    features = dict(zip("wxyz", np.random.default_rng(0).random((4, 3000))))
    true_labels = (features["x"] > 0.3) & (features["y"] <= 0.6)
    train_features = {name: values[:2000] for name, values in features.items()}
    model = fit_rule_ensemble(train_features, true_labels[:2000].astype(float))
    assert 0 < len(model.weights) <= 20
    assert (
        fit_rule_ensemble(
            train_features, true_labels[:2000].astype(float), FitOptions(penalty=1)
        ).weights
        == {}
    )

    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(struct(*"wxyz"))
    )
    scores = scores_df.toArrow().column(0).to_numpy()
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores[2000:] > 0.5) == true_labels[2000:]) > 0.99


def test_text_statistics_for_short_and_null_text(spark):
    docs = documents(spark, [(1, "É 1\n\nÉ 1\na!."), (2, None)]).orderBy("doc_id")
    short_stats, null_stats = [
        row[0] for row in docs.select(text_statistics("text")).collect()
    ]
    assert short_stats[:6] == pytest.approx((5, 12 / 5, 5 / 3, 2 / 5, 0, 1 / 3))
    assert short_stats[6:] == pytest.approx((2 / 12, 2 / 12, 1 / 12, 1 / 12))
    assert set(null_stats) == {0}


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 30 + n) if n % 3 else "spam " * (30 + n))
        for n in range(60)
    ]
    rows += [
        rows[1],
        (None, generate_text(70, 50)),
        (71, f"{generate_text(71, 500)} {'spam ' * 300_000}"),
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(40)]
    labels_df = labels(spark, [*label_rows, (1, 1), (None, 0), (41, None)])
    docs = with_conflicting_columns(documents(spark, rows))
    model = train_quality_model(docs, labels_df)
    filtered_df = keep_good(docs, model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *[(n,) for n in range(60) if n % 3],
    ]
    assert filtered_df.first()[3:] == tuple(CONFLICTING_COLUMNS)
    edge_case_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", quality_score(model).alias("s")
    )
    scores = [score for _, score in collect_sorted_rows(edge_case_df)]
    assert scores[0] == scores[1] and all(0 < score < 1 for score in scores)


def test_training_sample_is_capped_and_missing_labels_give_constant_score(spark):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(30)])
    model = train_quality_model(
        docs, labels(spark, [(n, 1) for n in range(99)]), max_rows=8
    )
    assert docs.select(quality_score(model)).first()[0] == pytest.approx(9 / 10)
    untrained_model = train_quality_model(docs.limit(0), labels(spark, []))
    assert keep_good(docs, untrained_model, min_score=0.5).count() == 30
