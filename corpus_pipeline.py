"""Convert raw documents to token ids: quality filtering, deduplication, source mixing, encoding.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve their input columns, including arbitrarily named extra columns.
Every stage processes text without truncation, treats null text as empty, allows nulls in all
other columns, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from vaultmart.llm import corpus
from vaultmart.llm.bpe import BytePairCodec
from vaultmart.llm.exact_dedup import drop_exact_duplicates
from vaultmart.llm.mixing import mix_sources
from vaultmart.llm.quality import (
    MIN_QUALITY_SCORE,
    MAX_TRAINING_ROWS,
    keep_good,
    train_quality_model,
)
from vaultmart.llm.runtime import checkpoint_to_scratch
from vaultmart.llm.simhash import drop_near_duplicates
from vaultmart.llm.stage_results import fingerprint_files, write_if_stale
from vaultmart.llm.tokenizing import read_tokenizer_json
from vaultmart.session import build_session
from vaultmart.storage.scratch import releasing_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Empty texts are scored normally, the threshold is inclusive, and duplicate rows are preserved.
    """
    return keep_good(
        docs, train_quality_model(docs, corpus.read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    Empty texts form one group, null ids sort first, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group.

    Texts with no words form one group, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, using documents twice, once, partly or not at all.

    Texts with no words are dropped, null is a separate source, and duplicate rows count once.
    """
    mixed_df = mix_sources(docs, corpus.SOURCE_WEIGHTS, corpus.MIX_OPTIONS).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids and the SHA-256 digest of the decoded text.

    Empty text yields no tokens, duplicate rows are all encoded, and extra columns are dropped.
    """
    encoded_df = docs.select(
        "doc_id", "source", BytePairCodec(spark).round_trip("text").alias("bpe")
    )
    return encoded_df.select(
        "doc_id",
        "source",
        size("bpe.token_ids").cast("bigint").alias("n_tokens"),
        "bpe.token_ids",
        sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


@releasing_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to scratch storage."""

    @releasing_scratch
    def run_stage(stage: Callable, docs: DataFrame) -> DataFrame:
        return checkpoint_to_scratch(stage(spark, docs, sf_dir))

    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(stage, docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Like ``run``, but persist stage results under ``output`` and return their paths by name.

    A stage already completed in ``output`` is rerun only if its input or settings changed.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    stage_paths = {}
    upstream = fingerprint_files(spark, f"{sf_dir}/documents.parquet")
    dependencies = _stage_dependencies(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        compute = partial(stage, spark, docs, sf_dir)
        depends_on = [upstream, dependencies.get(name)]
        upstream = stage_paths[name] = write_if_stale(
            spark, f"{output}/{stage_number}_{name}", compute, depends_on
        )
        docs = spark.read.parquet(upstream)
    return stage_paths


def _stage_dependencies(spark: SparkSession, sf_dir: str) -> dict[str, list]:
    """Return each stage's dependencies other than its input documents."""
    labels_fingerprint = fingerprint_files(spark, f"{sf_dir}/labels.parquet")
    return {
        "quality_classifier": [
            labels_fingerprint,
            corpus.FOLDS,
            MAX_TRAINING_ROWS,
            MIN_QUALITY_SCORE,
        ],
        "simhash_near_dedup": [corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE],
        "source_mixing": [corpus.SOURCE_WEIGHTS, corpus.MIX_OPTIONS],
        "bpe_encoding": [read_tokenizer_json(None)],
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the corpus pipeline, and print each stage's number of rows and its folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="folder for the results; the same again resumes a run"
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in run_with_checkpoints(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
