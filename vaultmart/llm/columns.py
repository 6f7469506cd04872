"""String and array column expressions that scale to very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running aggregate (e.g. sum or max) in O(n log n) by stride doubling."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(items: Column) -> Column:
        strides = transform(
            sequence(lit(0), lit(30)), lambda n: F.pow(2, n).cast("int")
        )
        return aggregate(
            F.filter(strides, lambda stride: stride < size(items)), items, scan_step
        )

    return evaluate_once(values, scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as ``start``, ``end`` (code points, end exclusive) and ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(matches)
        deltas = zip_with(
            F.slice(gaps, 1, size(matches)),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return zip_with(
            matches, prefix_scan(deltas, lambda left, right: left + right), build_span
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``func(slicer)``, where ``slicer(start, end)`` slices the text by code point offsets.

    ``substring`` scans a string from the beginning on every call. UTF-32 is fixed-width, so the
    cost of a slice depends only on its length.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, start * 4 + 1, (end - start) * 4)
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32: func(lambda start, end: slice_text(utf32, start, end)),
    )
