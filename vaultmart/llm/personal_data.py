"""Column expressions to detect and redact PII: email addresses, IP addresses, card and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from vaultmart.llm.columns import (
    evaluate_once,
    match_spans,
    prefix_scan,
    with_text_slicer,
)

# The lookbehinds and possessive quantifiers do not change what matches. They keep Java's regex
# engine linear and prevent stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Much cheaper patterns that every match of a kind must contain, checked before the full pattern.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9][\x20-]?[0-9]",
    "phone": r"\+[0-9]",
}

SPANS_DDL = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


def find_identifier_spans(text: Column) -> Column:
    """Return the spans of valid identifiers, sorted by ``start`` and then the ``rank`` of their ``kind``.

    Matches are leftmost and non-overlapping within a kind; a match that fails validation is dropped
    without a retry. Offsets are zero-based code points, with ``end`` exclusive. Null has no spans.
    """
    spans_by_kind = [
        _find_spans_of_kind(text, kind, rank) for rank, kind in enumerate(PATTERNS)
    ]
    spans = when(text.rlike("[0-9@]"), sort_array(concat(*spans_by_kind)))
    return coalesce(spans, array()).cast(SPANS_DDL)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted and may overlap."""

    def apply_edits(edits: Column) -> Column:
        gap_starts = array_prepend(prefix_scan(edits["end"], greatest), 0)
        gap_ends = array_append(edits["start"], length(text))
        gaps = with_text_slicer(
            text, lambda slice_text: zip_with(gap_starts, gap_ends, slice_text)
        )
        parts = zip_with(
            gaps,
            edits["replacement"],
            lambda gap, replacement: concat_ws("", gap, replacement),
        )
        return concat_ws("", parts)

    return evaluate_once(spans, apply_edits)


def _find_spans_of_kind(text: Column, kind: str, rank: int) -> Column:
    def label_span(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
            lit(kind).alias("kind"),
            span["value"].alias("value"),
        )

    valid_spans = F.filter(
        match_spans(text, PATTERNS[kind]), lambda span: _is_valid(kind, span["value"])
    )
    return when(
        text.rlike(_PREFILTER_PATTERNS[kind]), transform(valid_spans, label_span)
    ).otherwise(array())


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return when(length(digits).between(12, 19), _passes_luhn(digits))
    if kind == "phone":
        return length(digits).between(9, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = digit * 2 - when(digit > 4, 9).otherwise(0)
        return when(position % 2 == 1, doubled).otherwise(digit)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )
