"""Information-theoretic sanitisation using only DataFrame operations.

Masking an identifier is not enough if a co-occurring term, such as a name, reveals it. Every
identifier in the corpus is a protected entity c with information content IC(c) = -log p(c).
A term t discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))) of that, where the probabilities are
fractions of all documents and p(c, t) is the fraction containing both. A term that reaches the
disclosure threshold is generalised to its prefix, or redacted if the prefix also reaches it. See
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from vaultmart.llm.columns import evaluate_once, match_spans, null_to_empty, prefix_scan
from vaultmart.llm.documents import unpack_rows
from vaultmart.llm.personal_data import PATTERNS, find_identifier_spans, replace_spans
from vaultmart.llm.runtime import checkpoint_to_scratch
from vaultmart.storage.scratch import releasing_scratch

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EDITS_DDL = "array<struct<start: int, end: int, kind: string, replacement: string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Sanitisation settings. A term reveals an entity if PMI >= IC / ``alpha``; higher is stricter.

    A term and an entity co-occur in each document that contains both, at any distance. Every pair
    is scored, however rare. To reduce the effect of chance co-occurrence, ``discount`` is
    subtracted from both the joint count and the term's document frequency, so 1 co-occurrence in 2
    scores lower than 50 in 100. A term that occurs only with the entity still fully discloses it,
    and a discount of 0 gives the plain PMI.

    A generalised term keeps its first ``general_chars`` characters. Terms are sanitised in the
    documents that mention the entity, or in all documents if ``everywhere`` is set.
    """

    alpha: float = 1.1
    discount: float = 0.5
    general_chars: int = 3
    everywhere: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.discount < 1:
            raise ValueError("discount must be at least 0 and less than 1")


@releasing_scratch
def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask each document's identifiers and any terms that reveal them.

    Returns all rows and columns, plus ``spans`` (``start``, ``end``, ``kind`` and ``replacement``,
    in text order) and ``sanitised_text``; these overwrite columns of the same names. By default,
    documents without an identifier are neither changed nor shuffled. Only ``text`` is scanned; it
    is never truncated, and null is treated as empty. Duplicate rows count as separate documents
    and get identical results. The threshold is inclusive. Empty input returns no rows.
    """
    text = null_to_empty("row.text")
    rows = docs.select(struct("*").alias("row"))
    # Use a generator (explode) so the spans are computed once, not again for each filter on them.
    scanned = rows.select(
        "row", explode(array(find_identifier_spans(text))).alias("found")
    )
    is_candidate = (size("found") > 0) | lit(policy.everywhere)
    candidates = checkpoint_to_scratch(
        scanned.filter(is_candidate).withColumn("row_no", monotonically_increasing_id())
    )
    mentions = checkpoint_to_scratch(_find_entity_mentions(candidates))
    revealing_terms = checkpoint_to_scratch(
        _find_revealing_terms(rows, candidates, mentions, policy)
    )
    term_edits = checkpoint_to_scratch(
        _build_term_edits(candidates, mentions, revealing_terms, policy.everywhere)
    )

    def to_mask_edit(span: Column) -> Column:
        label = concat(lit("["), upper(span["kind"]), lit("]"))
        return span.withField("replacement", label).dropFields("value")

    edits = concat(transform("found", to_mask_edit), coalesce("term_edits", array()))
    filtered_edits = evaluate_once(sort_array(edits), _drop_masked_terms)
    spans = transform(filtered_edits, lambda edit: edit.dropFields("rank"))
    sanitised = unpack_rows(
        candidates.join(term_edits, "row_no", "left").withColumn("spans", spans),
        spans=col("spans"),
        sanitised_text=replace_spans(text, col("spans")),
    )
    unchanged = unpack_rows(
        scanned.filter(~is_candidate),
        spans=array().cast(_EDITS_DDL),
        sanitised_text=text,
    )
    return sanitised.union(unchanged)


def _drop_masked_terms(edits: Column) -> Column:
    """Drop term edits that lie entirely within an identifier span. ``edits`` must be sorted."""

    def filter_edits(max_ends: Column) -> Column:
        return F.filter(
            edits,
            lambda edit, i: (edit["kind"] != TERM_KIND)
            | (edit["end"] > get(max_ends, i)),
        )

    return evaluate_once(
        array_prepend(prefix_scan(edits["end"], greatest), 0), filter_edits
    )


def _generalise_term(term: Column, policy: DisclosurePolicy) -> Column:
    """Return the term's prefix followed by ``*``, or null if the prefix is the whole term."""
    prefix = substring(term, 1, policy.general_chars)
    return when(prefix != term, concat(prefix, lit("*")))


def _extract_term_forms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lowercase terms of a text together with their generalised forms."""

    def append_generalised(terms: Column) -> Column:
        generalised = transform(terms, lambda term: _generalise_term(term, policy))
        return concat(terms, array_compact(array_distinct(generalised)))

    terms = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return evaluate_once(array_distinct(terms), append_generalised)


def _find_entity_mentions(candidates: DataFrame) -> DataFrame:
    """Return (``row_no``, ``entity``) pairs and each entity's document frequency, ``with_entity``.

    Entities that occur in exactly the same rows are revealed by the same terms, so only one
    representative is kept. Otherwise an address book would produce the Cartesian product of its
    addresses and names.
    """

    def normalise_entity(span: Column) -> Column:
        # Values that differ only in case or number formatting are the same entity.
        is_number = span["kind"].isin("card", "phone")
        digits = regexp_replace(span["value"], "[^0-9]", "")
        normalised = when(is_number, digits).otherwise(lower(span["value"]))
        return concat_ws(":", span["kind"], normalised)

    entities = array_distinct(transform("found", normalise_entity))
    mentions = checkpoint_to_scratch(
        candidates.select("row_no", explode(entities).alias("entity"))
    )
    signature = struct(F.min("row_no"), F.max("row_no"), bit_xor(xxhash64("row_no")))
    representatives = checkpoint_to_scratch(
        mentions.groupBy("entity")
        .agg(count("*").alias("with_entity"), signature.alias("signature"))
        .groupBy("with_entity", "signature")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(representatives, "entity")


def _find_revealing_terms(
    rows: DataFrame,
    candidates: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each ``term`` that reveals an ``entity`` under the policy, and its ``replacement``."""
    information_content = log2(rows.count() / col("with_entity"))

    def is_revealing(joint_count: Column) -> Column:
        conditional_prob = (joint_count - policy.discount) / (
            col("with_form") - policy.discount
        )
        pmi = information_content + log2(conditional_prob)
        return (pmi > 0) & (pmi >= information_content / policy.alpha)

    form = explode(_extract_term_forms(null_to_empty("row.text"), policy)).alias("form")
    frequencies = checkpoint_to_scratch(
        rows.select(form).groupBy("form").agg(count("*").alias("with_form"))
    )
    forms = candidates.filter(size("found") > 0).select("row_no", form)
    forms_with_counts = checkpoint_to_scratch(forms.join(frequencies, "form"))
    revealing_forms = checkpoint_to_scratch(
        forms_with_counts.join(mentions, "row_no")
        # Prune pairs that stay below the threshold even at their maximum possible joint count.
        .filter(is_revealing(least("with_entity", "with_form")))
        .groupBy("entity", "with_entity", "form", "with_form")
        .agg(count("*").alias("with_both"))
        .filter(is_revealing(col("with_both")))
        .select("entity", "form")
    )
    is_prefix = col("form").endswith("*")
    terms = revealing_forms.filter(~is_prefix).select(
        "entity",
        col("form").alias("term"),
        _generalise_term(col("form"), policy).alias("form"),
    )
    prefixes = revealing_forms.filter(is_prefix).withColumn(
        "removal", lit(REDACTION_PLACEHOLDER)
    )
    return terms.join(prefixes, ["entity", "form"], "left").select(
        "entity",
        "term",
        coalesce("removal", "form", lit(REDACTION_PLACEHOLDER)).alias("replacement"),
    )


def _build_term_edits(
    candidates: DataFrame,
    mentions: DataFrame,
    revealing_terms: DataFrame,
    everywhere: bool,
) -> DataFrame:
    """Build an edit for every term occurrence that must be sanitised, grouped by ``row_no``."""

    def find_term_spans(df: DataFrame) -> DataFrame:
        terms = df.select("row_no", inline(match_spans(col("row.text"), _TERM_PATTERN)))
        return terms.withColumn("term", lower("value")).join(revealing_terms, "term")

    if everywhere:
        spans = find_term_spans(candidates)
    else:
        revealed = checkpoint_to_scratch(revealing_terms.select("entity").distinct())
        at_risk = checkpoint_to_scratch(
            mentions.select("row_no", "entity").join(revealed, "entity").distinct()
        )
        candidate_spans = find_term_spans(
            candidates.join(at_risk, "row_no", "left_semi")
        )
        spans = candidate_spans.join(at_risk, ["row_no", "entity"], "left_semi")
    # If a term reveals several entities, redaction takes precedence over generalisation.
    strictest_replacement = max_by(
        "replacement", col("replacement") == REDACTION_PLACEHOLDER
    )
    edit = struct(
        "start",
        lit(len(PATTERNS)).alias("rank"),
        "end",
        lit(TERM_KIND).alias("kind"),
        "replacement",
    )
    return (
        spans.groupBy("row_no", "start", "end")
        .agg(strictest_replacement.alias("replacement"))
        .groupBy("row_no")
        .agg(collect_list(edit).alias("term_edits"))
    )
