"""Substring deduplication: find maximal repeats by seed-and-extend matching on winnowed anchors.

Winnowing assigns every window of ``min_words`` words an *anchor*, its word n-gram with the
smallest hash. Identical windows have the same anchor, and adjacent windows usually share one, so
only about a fifth of all positions are shuffled.

Each occurrence of an anchor is joined only to the earliest one, and the match is extended word by
word in both directions. The cost stays linear even if a passage occurs in a third of all
documents. Two later occurrences may still share a window that the earliest lacks. Such windows are
reseeded, each as its own anchor, so that no repeat is missed. Hashes only generate candidates;
matches are verified by comparing the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    first,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from vaultmart.llm.columns import evaluate_once, to_utf8_bytes, split_words
from vaultmart.llm.documents import (
    deduplicate_by_key,
    document_key,
    to_keyed_rows,
    unpack_rows,
)
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch
from vaultmart.storage.scratch import releasing_scratch

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A seed is an anchor at ``position``; words ``start`` to ``end`` span the windows that selected it.
_SEEDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "anchor": pa.int64(),
        "earliest": pa.bool_(),
        "start": pa.int32(),
        "position": pa.int32(),
        "end": pa.int32(),
        "before": pa.binary(),
        "onward": pa.binary(),
    }
)


@dataclass(frozen=True)
class Winnowing:
    """Anchor selection for repeats of at least ``min_words``. ``seed_words`` only affects cost."""

    min_words: int = 13
    seed_words: int = 5

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")

    def anchors(self, words: list[bytes]) -> np.ndarray:
        """Return one (hash, start, position, end) row per anchor, with offsets in words."""
        if len(words) < self.min_words:
            return np.empty((0, 4), np.int64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_seeds = len(words) - self.seed_words + 1
        seed_hashes = word_hashes[:n_seeds]
        for offset in range(1, self.seed_words):
            seed_hashes = (
                seed_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_seeds]
            )
        windows = sliding_window_view(seed_hashes, self.min_words - self.seed_words + 1)
        selected = windows.argmin(axis=1) + np.arange(len(windows))
        positions, starts, n_windows = np.unique(
            selected, return_index=True, return_counts=True
        )
        ends = starts + n_windows - 1 + self.min_words
        return np.column_stack(
            [seed_hashes[positions].view(np.int64), starts, positions, ends]
        )


def remove_repeats(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Remove every passage that also occurs in the input text of a document with a smaller id.

    Returns all rows and columns, plus ``repeats`` (maximal removed word ranges, zero-based and
    end-exclusive), ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by
    single spaces); these overwrite columns of the same names. Texts are never truncated, and null
    or empty texts have no words. Rows with the same id are not deduplicated against each other, so
    duplicate rows get identical results. Rows with a null id are excluded from matching. Empty
    input returns no rows.
    """
    joined = to_keyed_rows(docs).join(find_repeats(docs, winnowing), "key", "left")
    repeats = coalesce("repeats", array())

    def build_kept_text(words: Column) -> Column:
        gap_starts = array_prepend(repeats["end"], 0)
        gap_ends = array_append(repeats["start"], size(words))
        gaps = zip_with(gap_starts, gap_ends, lambda a, b: F.slice(words, a + 1, b - a))
        return concat_ws(" ", flatten(gaps))

    n_removed = aggregate(
        repeats, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpack_rows(
        joined.withColumn("words", split_words("row.text")),
        repeats=repeats,
        n_words=size("words").cast("bigint"),
        n_removed=n_removed.cast("bigint"),
        kept_text=evaluate_once(col("words"), build_kept_text),
    )


@releasing_scratch
def find_repeats(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Return ``key`` and ``repeats`` for each document that ``remove_repeats`` would shorten."""
    prepare_workers(docs.sparkSession)
    docs_with_id = docs.select("doc_id", "text").where(col("doc_id").isNotNull())
    matches = _build_extended_seeds(docs_with_id, winnowing)
    meets_min_length = col("match_end") - col("match_start") >= winnowing.min_words
    spans = matches.where(col("is_later") & meets_min_length).select(
        "key", col("match_start").alias("start"), col("match_end").alias("end")
    )
    return checkpoint_to_scratch(
        _merge_spans(spans.unionByName(_reseed(matches, winnowing.min_words)))
    )


@releasing_scratch
def _build_extended_seeds(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    seeds = checkpoint_to_scratch(
        deduplicate_by_key(docs)
        .join(_find_shared_anchors(docs, winnowing), "key")
        .select("key.*", to_utf8_bytes("row.text").alias("text"), "shared", "earliest")
        .mapInArrow(
            lambda batches: _extract_seeds(batches, winnowing),
            from_arrow_schema(_SEEDS),
        )
    )
    return checkpoint_to_scratch(_extend_seeds(seeds))


@releasing_scratch
def _find_shared_anchors(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each document's ``shared`` anchors and those that first occur in it (``earliest``)."""

    @arrow_udf("array<bigint>")
    def extract_anchors(texts: pa.Array) -> pa.Array:
        hashes = [
            np.unique(winnowing.anchors(text.split())[:, 0])
            for text in texts.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    # Shuffle each anchor with a row number, which compresses far better than the document key.
    hashed = docs.select(
        document_key(), extract_anchors(to_utf8_bytes("text")).alias("anchors")
    )
    numbered = checkpoint_to_scratch(
        hashed.withColumn("number", monotonically_increasing_id())
    )
    anchors = numbered.select(
        "key.doc_id", "number", explode("anchors").alias("anchor")
    )
    shared_anchors = checkpoint_to_scratch(
        anchors.groupBy("anchor")
        .agg(
            min_by("number", "doc_id").alias("first"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    anchor_if_first = when(col("number") == col("first"), col("anchor"))
    by_row = (
        anchors.join(shared_anchors, "anchor")
        .groupBy("number")
        .agg(
            collect_list("anchor").alias("shared"),
            collect_list(anchor_if_first).alias("earliest"),
        )
        .join(numbered.select("number", "key"), "number")
    )
    # Duplicate rows get different row numbers, so merge them by document key.
    by_key = by_row.groupBy("key").agg(
        first("shared"), flatten(collect_set("earliest"))
    )
    return checkpoint_to_scratch(by_key.toDF("key", "shared", "earliest"))


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing
) -> Iterator[pa.RecordBatch]:
    """Extract each occurrence of a shared anchor together with its surrounding words."""
    for batch in batches:
        seeds = []
        for doc_id, text_hash, text, shared, earliest in zip(*batch.columns):
            key = (doc_id.as_py(), text_hash.as_py())
            words = text.as_py().split()
            anchors = winnowing.anchors(words)
            anchors = anchors[np.isin(anchors[:, 0], shared.values.to_numpy())]
            unseen = set(earliest.values.to_numpy().tolist())
            for anchor, start, position, end in anchors.tolist():
                context = b" ".join(words[start:position]), b" ".join(
                    words[position:end]
                )
                seeds.append(
                    (*key, anchor, anchor in unseen, start, position, end, *context)
                )
                unseen.discard(anchor)
        if seeds:
            yield pa.record_batch(list(zip(*seeds)), schema=_SEEDS)


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend each later seed's match with the earliest, setting ``passage`` on partial matches."""
    position = col("position")
    start = col("start")
    end = col("end")
    earliest_seeds = seeds.where("earliest").select(
        "anchor",
        col("doc_id").alias("first_id"),
        col("before").alias("first_before"),
        col("onward").alias("first_onward"),
    )

    def count_matching_words(side: str, max_words: Column) -> Column:
        current = col(side)
        reference = col(f"first_{side}")
        words = [split(context.cast("string"), " ") for context in (current, reference)]
        words_from_anchor = map(reverse, words) if side == "before" else words
        is_equal = zip_with(*words_from_anchor, lambda a, b: a.eqNullSafe(b))
        first_mismatch = array_position(is_equal, False).cast("int")
        return when(current == reference, max_words).otherwise(first_mismatch - 1)

    matches = (
        seeds.where(~col("earliest"))
        .join(earliest_seeds, "anchor")
        .withColumn(
            "match_start", position - count_matching_words("before", position - start)
        )
        .withColumn(
            "match_end", position + count_matching_words("onward", end - position)
        )
    )
    is_partial_match = (col("match_start") > start) | (col("match_end") < end)
    passage = concat_ws(" ", col("before").cast("string"), col("onward").cast("string"))
    return matches.select(
        struct("doc_id", "text_hash").alias("key"),
        (col("doc_id") > col("first_id")).alias("is_later"),
        "start",
        "end",
        "match_start",
        "match_end",
        when(is_partial_match, passage).alias("passage"),
    )


def _reseed(matches: DataFrame, min_words: int) -> DataFrame:
    """Find repeats among the windows that differ from their anchor's earliest occurrence."""
    start = col("window")
    end = col("window") + min_words
    window_text = concat_ws(" ", F.slice("words", start - col("start") + 1, min_words))
    windows = (
        matches.where(col("passage").isNotNull())
        .withColumn("words", split_words("passage"))
        .withColumn("window", explode(sequence("start", col("end") - min_words)))
        .where((start < col("match_start")) | (end > col("match_end")))
        .select(
            "key", start.alias("start"), end.alias("end"), window_text.alias("wording")
        )
    )
    shared_windows = checkpoint_to_scratch(
        windows.groupBy("wording")
        .agg(
            F.min("key.doc_id").alias("first_id"), F.max("key.doc_id").alias("last_id")
        )
        .where(col("first_id") < col("last_id"))
    )
    repeats = windows.join(shared_windows, "wording").where(
        col("key.doc_id") > col("first_id")
    )
    return repeats.select("key", "start", "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into maximal spans."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
    merged = (
        spans.withColumn("opens", starts_new_span)
        .withColumn("repeat_no", F.sum("opens").over(window_spec))
        .groupBy("key", "repeat_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )
