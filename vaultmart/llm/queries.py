"""Queries that run each corpus operator over its full input table in a data directory.

Texts and token ids are reported as counts and digests, so that two runs are easy to compare.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from vaultmart.llm import corpus
from vaultmart.llm.bpe import BytePairCodec
from vaultmart.llm.corpus import read_table
from vaultmart.llm.exact_dedup import find_duplicates
from vaultmart.llm.html_text import extract_main_text
from vaultmart.llm.mixing import mix_sources
from vaultmart.llm.personal_data import PATTERNS
from vaultmart.llm.quality import MIN_QUALITY_SCORE, quality_score, train_quality_model
from vaultmart.llm.repeats import Winnowing, remove_repeats
from vaultmart.llm.sanitising import sanitise
from vaultmart.llm.search import quantise, top_inner_products
from vaultmart.llm.simhash import find_near_copies
from vaultmart.llm.token_files import read_token_files, write_token_files
from vaultmart.llm.tokenizing import ID_TYPE
from vaultmart.storage.scratch import create_scratch_folder


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal identifiers and of terms that would reveal them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""

    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(results: pa.Array) -> pa.Array:
        ids, decoded = results.flatten()
        packed_ids = (row.values.to_numpy().astype(ID_TYPE) for row in ids)
        columns = {
            "n_tokens": ids.value_lengths().cast("int64"),
            "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed_ids],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    summary = compute_digests(BytePairCodec(spark).round_trip("text")).alias("summary")
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", summary)
        .select("doc_id", "summary.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word passages found in earlier documents."""
    return remove_repeats(_read_texts(spark, data_dir), Winnowing(min_words=13)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, corpus.SOURCE_WEIGHTS, corpus.MIX_OPTIONS).usage()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(docs, corpus.read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        quality_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product, using every 100th embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", scale=1024).alias("vector")
    )
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    write_token_files(_read_texts(spark, data_dir), output_dir, end_id=1)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = find_near_copies(
        _read_texts(spark, data_dir), corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
