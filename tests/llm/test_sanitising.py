"""Tests for PII detection and quasi-identifier redaction. All names and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from vaultmart.llm.queries import personal_data_spans
from vaultmart.llm.sanitising import DisclosurePolicy, sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The threshold is twice an entity's information content, which no term can reach.
IDENTIFIERS_ONLY = DisclosurePolicy(alpha=0.5)
BACKGROUND_DOCS = [
    (100 + n, f"please write to the quartet about item {n}") for n in range(200)
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    checks = {
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row):
    return [(span.kind, span.start, span.end) for span in row.spans]


def test_personal_data_spans_match_reference_on_sample_data(spark, medium_data):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text"):
        spans, row = reference_spans(text), rows_by_id.pop(doc_id)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert (
            set(span_strings) <= set(row.spans.split(",")) if spans else row.spans == ""
        )
    assert not rows_by_id


def test_spans_match_reference_patterns_on_random_text(spark):
    fragments = "a|b_|@|.|x.y|c@d.e|+|+1|-|(|)|0|1.|25|256.|1.2.3|4111|1111|0000|00|😀|é| ".split(
        "|"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_x@d.e",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111 1111 1117",
    ]
    rows = sanitise(documents(spark, enumerate(texts)), IDENTIFIERS_ONLY).collect()
    assert {span.kind for row in rows for span in row.spans} == set(REFERENCE_PATTERNS)
    assert [get_span_tuples(row) for row in rows] == [
        reference_spans(row.text) for row in rows
    ]


def test_quasi_identifiers_are_generalised_or_redacted(spark, as_if_large):
    pii_docs = [
        (n, f"😀 write to Quarnby Zyxel at z@example.org, item {n}.") for n in range(4)
    ]
    distant_term_doc = (4, f"z@example.org {'the ' * 60}QUARNBY")
    other_docs = [(5, "Zyxel alone"), (6, "write to other@example.org")]
    docs_df = documents(
        spark, [*pii_docs, distant_term_doc, *other_docs, *BACKGROUND_DOCS]
    )
    result_df = sanitise(docs_df)
    texts = dict(collect_sorted_rows(result_df, "doc_id", "sanitised_text"))
    assert texts[0] == "😀 write to qua* [REMOVED] [REMOVED] [EMAIL], item 0."
    assert texts[4] == f"[EMAIL] {'the ' * 60}qua*"
    assert (texts[5], texts[6]) == ("Zyxel alone", "write to [EMAIL]")
    assert all(texts[doc_id] == text for doc_id, text in BACKGROUND_DOCS)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    corpus_wide_df = sanitise(docs_df, DisclosurePolicy(everywhere=True))
    assert dict(
        collect_sorted_rows(corpus_wide_df, "doc_id", "sanitised_text")
    ) == texts | {5: "[REMOVED] alone"}


def test_alpha_sets_threshold_and_duplicates_count_as_cooccurrences(spark):
    email_docs = [(n, f"Zyxel Wobbly z@example.org {n}") for n in range(3)]
    term_only_docs = [(10 + n, "Wobbly") for n in range(9)]
    duplicate_docs = [(20, "Unique +1 555 010 9999")] * 5
    docs_df = documents(
        spark, [*email_docs, *term_only_docs, *duplicate_docs, *BACKGROUND_DOCS]
    )

    def get_sanitised_texts(alpha):
        return dict(
            collect_sorted_rows(
                sanitise(docs_df, DisclosurePolicy(alpha)), "doc_id", "sanitised_text"
            )
        )

    lenient = get_sanitised_texts(alpha=1)
    strict = get_sanitised_texts(alpha=2)
    assert lenient[0] == "[REMOVED] Wobbly [EMAIL] 0"
    # The term "0" appears in one other document, so it discloses 4.6 of the email address's 6.2 bits.
    assert strict[0] == "[REMOVED] [REMOVED] [EMAIL] [REMOVED]"
    assert lenient[20] == strict[20] == "[REMOVED] [PHONE]"


def test_low_frequency_names_are_sanitised(spark):
    # The names, email address and phone number are synthetic.
    rare_name_docs = [
        (1, "write to Quarnby q@example.org"),
        *[(2, "Zyxel +1 555 010 9999")] * 2,
    ]
    texts = dict(
        collect_sorted_rows(
            sanitise(documents(spark, rare_name_docs + BACKGROUND_DOCS)),
            "doc_id",
            "sanitised_text",
        )
    )
    assert (texts[1], texts[2]) == ("write to qua* [EMAIL]", "[REMOVED] [PHONE]")


def test_discount_affects_single_cooccurrence_more_than_repeated(spark):
    # Each synthetic name co-occurs with its synthetic email address in half of its documents.
    rare_pair_docs = [(1, "Wobbly w@example.org"), (2, "Wobbly")]
    frequent_pair_docs = [(3, "Zyxel z@example.org"), (4, "Zyxel")] * 3
    docs_df = documents(spark, rare_pair_docs + frequent_pair_docs + BACKGROUND_DOCS)

    def get_sanitised_texts(policy):
        texts = dict(
            collect_sorted_rows(sanitise(docs_df, policy), "doc_id", "sanitised_text")
        )
        return texts[1], texts[3]

    assert get_sanitised_texts(DisclosurePolicy(1.25)) == (
        "Wobbly [EMAIL]",
        "[REMOVED] [EMAIL]",
    )
    assert (
        get_sanitised_texts(DisclosurePolicy(1.25, discount=0))
        == ("[REMOVED] [EMAIL]",) * 2
    )
    with pytest.raises(ValueError, match="discount"):
        DisclosurePolicy(discount=1)


def test_cooccurrence_ignores_distance_from_identifier(spark):
    # The documents are synthetic. Quarnby is never near its identifier, and Zyxel only once.
    filler = "the " * 60
    distant_term_docs = [
        (1, f"Quarnby {filler}quarnby@example.org"),
        *[(2, f"Zyxel {filler}+1 555 010 9999")] * 4,
    ]
    docs_df = documents(
        spark, [*distant_term_docs, (3, "Zyxel +1 555 010 9999"), *BACKGROUND_DOCS]
    )
    texts = dict(collect_sorted_rows(sanitise(docs_df), "doc_id", "sanitised_text"))
    assert texts[1] == f"qua* {filler}[EMAIL]"
    assert (texts[2], texts[3]) == (f"[REMOVED] {filler}[PHONE]", "[REMOVED] [PHONE]")


def test_handles_long_character_runs_and_many_identifiers(spark):
    long_text = (
        f"{'a' * 500_000} @ {'1 ' * 100_000}x {'7' * 200_000}.1 b@c{'.d' * 50_000}"
    )
    repeated_ips = "é 10.0.0.1 " * 30_000
    docs_df = documents(spark, [(1, long_text), (2, repeated_ips)])
    long_text_row, ip_row = (
        sanitise(docs_df, IDENTIFIERS_ONLY).orderBy("doc_id").collect()
    )
    assert get_span_tuples(long_text_row) == [
        ("email", long_text.index("b@c"), len(long_text))
    ]
    assert ip_row.sanitised_text == "é [IP] " * 30_000


def test_handles_overlapping_spans_nulls_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "\ufeffa 1.2.3.4@b.c d"), (1, None)])
    )
    result_df = sanitise(docs_df)
    expected_text = "\ufeff[REMOVED] [EMAIL][IP] [REMOVED]"
    assert collect_sorted_rows(result_df, "doc_id", "sanitised_text") == [
        (None, expected_text),
        (1, ""),
    ]
    assert {row[3:-2] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMNS)}
    assert sanitise(docs_df.limit(0)).count() == 0
