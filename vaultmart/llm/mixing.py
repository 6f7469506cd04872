"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and packed into blocks. Each output shard samples a block
count per source, its slots are mapped to block indexes by a pseudorandom permutation per source and
epoch, and a join on the block index fills them. No step groups by source alone, so a very large
source does not become a hot key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from vaultmart.llm.columns import evaluate_once, split_words
from vaultmart.llm.documents import deduplicate_by_key, document_key, unpack_rows
from vaultmart.llm.mix_schedule import (
    SLOTS_DDL,
    MixOptions,
    Schedule,
    compute_source_targets,
)
from vaultmart.llm.runtime import prepare_workers, checkpoint_to_scratch
from vaultmart.operators.ordered import running_totals

# The source table is collected and broadcast. Exceeding this limit raises rather than truncates.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The result of mixing ``docs``. ``placed`` has each document's size and offset in its source.

    ``blocks`` has one row per slot: ``shard``, ``position``, ``source``, ``epoch``, ``block``,
    ``n_tokens``, the ``tokens``, and the document ``pieces`` they come from. Only the last block of
    a source's epoch can be shorter than the others.
    """

    docs: DataFrame
    placed: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per document."""
        sampled_counts = (
            self._pieces().groupBy("key").agg(F.sum("n_words").alias("taken"))
        )
        return self.placed.join(sampled_counts, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with a row per document for each epoch that samples it.

        Fully sampled texts are unchanged. Others contain only the sampled words, joined by spaces.
        """
        ranges = sort_array(collect_list(struct("first_word", "n_words")))
        epoch_usage = (
            self._pieces()
            .groupBy("key", "epoch")
            .agg(ranges.alias("ranges"), F.sum("n_words").alias("taken"))
            .join(self.placed.select("key", "size"), "key")
        )

        def build_excerpt(words: Column) -> Column:
            slices = transform(
                "ranges",
                lambda span: F.slice(words, span["first_word"] + 1, span["n_words"]),
            )
            return concat_ws(" ", flatten(slices))

        text = when(col("taken") == col("size"), col("row.text")).otherwise(
            evaluate_once(split_words("row.text"), build_excerpt)
        )
        sampled_docs = deduplicate_by_key(self.docs, "source").join(
            checkpoint_to_scratch(epoch_usage), "key"
        )
        return unpack_rows(
            sampled_docs.withColumn("row", col("row").withField("text", text))
        )

    def _pieces(self) -> DataFrame:
        return self.blocks.select("epoch", inline("pieces"))


def mix_sources(
    docs: DataFrame, weights: Weights, options: MixOptions = MixOptions()
) -> Mix:
    """Mix documents by ``source``; each source contributes its target word count, rounded down.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list that is cycled
    over the sources in code point order. Null is a separate source and sorts last. Null and empty
    texts contribute no words; long texts span as many blocks as needed. Rows with the same id
    (including null), source and text count as one document. Other columns are ignored, empty input
    gives an empty mix, and the result does not depend on input order or partitioning.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    doc_sizes = checkpoint_to_scratch(
        docs.select(
            document_key("source"),
            col("source").cast("string"),
            size(split_words("text")).cast("bigint").alias("size"),
        ).distinct()
    )
    source_table = _build_source_table(doc_sizes, weights, options)
    sources = broadcast(spark.createDataFrame(source_table))
    with_sources = doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )
    end_offsets = running_totals(
        with_sources, ["source_no", xxhash64("key"), "key"], end=col("size")
    )
    start = col("end") - col("size") - col("words_before")
    doc_offsets = checkpoint_to_scratch(
        end_offsets.withColumn("start", start).drop("end", "words_before")
    )

    schedule = Schedule(
        source_table["source_size"].to_pylist(),
        source_table["target"].to_pylist(),
        options,
    )

    def generate_slots(batches):
        for batch in batches:
            for group_id in batch["id"].to_pylist():
                yield from schedule.slots(group_id)

    # Without the hint, Spark would estimate the slots' size from the few shard groups and broadcast them.
    slots = (
        spark.range(schedule.deals).mapInArrow(generate_slots, SLOTS_DDL).hint("merge")
    )
    filled_slots = slots.join(
        _pack_blocks(docs, doc_offsets, options.block_words), ["source_no", "block"]
    )
    n_tokens = col("n_tokens").cast("int")
    pieces = transform(
        F.filter("pieces", lambda piece: piece["offset"] < n_tokens),
        lambda piece: piece.withField(
            "n_words", least(piece["n_words"], n_tokens - piece["offset"])
        ),
    )
    blocks = filled_slots.select(
        "shard",
        "position",
        "source",
        "epoch",
        "block",
        n_tokens,
        F.slice(split("text", " "), 1, n_tokens).alias("tokens"),
        pieces.alias("pieces"),
    )
    return Mix(docs, doc_offsets, blocks)


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, options: MixOptions
) -> pa.Table:
    """Build a sorted table of the sources with their sizes and targets."""
    totals = dict(
        checkpoint_to_scratch(doc_sizes.groupBy("source").agg(F.sum("size"))).take(
            MAX_SOURCES + 1
        )
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = np.array([totals[name] for name in names], np.int64)
    if isinstance(weights, Mapping):
        source_weights = [weights.get(name, 0) for name in names]
    else:
        source_weights = list(islice(cycle(weights), len(names)))
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "words_before": sizes.cumsum() - sizes,
            "target": pa.array(
                compute_source_targets(sizes.tolist(), source_weights, options),
                pa.float64(),
            ),
        }
    )


def _pack_blocks(
    docs: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    """Pack each source's documents into blocks, each with its ``text`` and document ``pieces``."""
    start = col("start")
    end = col("start") + col("size")
    spanned_blocks = sequence(
        expr(f"start div {block_words}"), expr(f"(start + size - 1) div {block_words}")
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + block_words)
    pieces = (
        deduplicate_by_key(docs.select("doc_id", "source", "text"), "source")
        .join(doc_offsets.filter(col("size") > 0), "key")
        .withColumn("words", split_words("row.text"))
        .withColumn("block", explode(spanned_blocks))
        .withColumns(
            {
                "offset": (piece_start - block_start).cast("int"),
                "first_word": (piece_start - start).cast("int"),
                "n_words": (piece_end - piece_start).cast("int"),
            }
        )
        .withColumn(
            "text", concat_ws(" ", F.slice("words", col("first_word") + 1, "n_words"))
        )
    )

    def collect_by_offset(*columns: str) -> Column:
        return sort_array(collect_list(struct("offset", *columns)))

    # Aggregate the text separately, so queries that only read the pieces do not shuffle it.
    return pieces.groupBy("source_no", "block").agg(
        first("source").alias("source"),
        collect_by_offset("key", "first_word", "n_words").alias("pieces"),
        concat_ws(" ", collect_by_offset("text")["text"]).alias("text"),
    )
