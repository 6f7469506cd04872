"""Text quality classifier: interpretable rules over whole-text features, scored in native Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from vaultmart.llm.columns import evaluate_once, null_to_empty, split_words
from vaultmart.llm.rule_ensemble import FitOptions, RuleEnsemble, fit_rule_ensemble
from vaultmart.llm.runtime import checkpoint_to_scratch

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3
# Long texts naturally repeat words, so lexical diversity is measured in fixed-size windows.
WINDOW_WORDS = 200

# Regex character classes. Each feature is the fraction of a text's characters in that class.
_CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": "0-9",
    "punctuation_share": ".,;:?",
    "symbol_share": r"!#$%&*+/<=>@\[\\\]^_{|}~",
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of text quality features, all 0 for null or empty text."""
    text = null_to_empty(text)

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return evaluate_once(
            items, lambda x: safe_ratio(size(x) - size(array_distinct(x)), size(x))
        )

    def compute_features(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        n_chars = parsed["n_chars"]
        n_words = size(words)
        trigrams = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )
        n_distinct_in_windows = aggregate(
            sequence(lit(0), n_words, lit(WINDOW_WORDS)),
            lit(0),
            lambda acc, start: acc
            + size(array_distinct(F.slice(words, start + 1, WINDOW_WORDS))),
        )
        features = {
            "n_words": n_words,
            "chars_per_word": safe_ratio(n_chars, n_words),
            "words_per_line": safe_ratio(n_words, size(lines)),
            "repeated_words": safe_ratio(n_words - n_distinct_in_windows, n_words),
            "repeated_triples": duplicate_ratio(trigrams),
            "repeated_lines": duplicate_ratio(lines),
        }
        for name, char_class in _CHARACTER_CLASSES.items():
            features[name] = safe_ratio(
                length(regexp_replace(text, f"[^{char_class}]+", "")), n_chars
            )
        return struct(
            *[value.cast("double").alias(name) for name, value in features.items()]
        )

    parsed = struct(
        transform(split_words(text), lambda word: xxhash64(word)).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        length(text).alias("n_chars"),
    )
    return evaluate_once(parsed, compute_features)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    options: FitOptions = FitOptions(),
) -> RuleEnsemble:
    """Train a classifier on ``labels.quality`` (1 = good, 0 = bad), joined to texts on ``doc_id``.

    Samples at most ``max_rows`` labelled documents by id hash and collects only their features to
    the driver. Null ids and labels other than 0 and 1 are ignored, duplicate rows count once, and
    a document with both labels counts for both classes. With no labels every text scores 0.5, and
    with a single class every text gets the same score.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_rows
    )
    examples = checkpoint_to_scratch(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
    )
    sample = (
        examples.distinct()
        .orderBy(xxhash64("doc_id"), "quality", "statistics")
        .limit(max_rows)
        .select(col("quality").cast("double"), "statistics.*")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    targets = features.pop("quality")
    return fit_rule_ensemble(features, targets, options)


def quality_score(model: RuleEnsemble, text: Column | str = "text") -> Column:
    """Return the probability that a text is good quality, based only on its full content.

    Null is treated as empty text, which is scored by the same rules as any other.
    """
    return evaluate_once(text_statistics(text), model.probability)


def keep_good(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows scoring at least ``min_score``, preserving duplicates and all columns."""
    return docs.filter(quality_score(model) >= min_score)
