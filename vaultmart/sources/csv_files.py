"""Ingest delivered CSV files into the raw layer.

Each file has its own header, with columns in any order, and must be validated against it.
Spark's CSV reader applies one schema to all files and tolerates malformed quoting, so the files
are read as lines of text instead. They stay splittable, and parsing stays in the JVM.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from vaultmart.functions.amounts import LINE_TOTAL, count_sum
from vaultmart.functions.dates import timestamp_literal
from vaultmart.operators.frames import union_all
from vaultmart.runs import run_id
from vaultmart.sources.inbox import skipped_files
from vaultmart.storage.scratch import cached, materialize
from vaultmart.storage.warehouse import Warehouse

# Accepted header aliases for each raw column, canonical name first.
HEADER_NAMES = {
    "invoice_no": ("Invoice", "InvoiceNo"),
    "stock_code": ("StockCode",),
    "description": ("Description",),
    "quantity": ("Quantity",),
    "invoice_date": ("InvoiceDate",),
    "unit_price": ("Price", "UnitPrice"),
    "customer_id": ("Customer ID", "CustomerID"),
    "country": ("Country",),
}

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
REFUSED_FILE = "refused_file"

# An RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with file and split metadata."""
    line = col("value")
    return text.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


@contextmanager
def parsed_files(text: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse a fresh scan from ``with_file_metadata`` and cache it for all jobs in the context.

    Yields the parsed lines without and with line numbers; the latter are equivalent to the output
    of ``parse_and_validate_lines``. A task reads its split in order, so numbering only needs to
    combine the per-split line counts.
    """
    position = monotonically_increasing_id()
    headers_df = (
        text.filter(col("split_start") == 0)
        .withColumn("position", position)
        .groupBy("file_name")
        .agg(min_by("line_text", "position").alias("line_text"))
    )
    with cached(_parse(text.withColumn("position", position), headers_df)) as parsed_df:
        cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
        splits_df = materialize(
            parsed_df.groupBy("file_name", "split_start")
            .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
            .withColumn(
                "shift", F.sum("lines").over(cumulative_window) - col("last_position")
            )
        )
        numbered_df = parsed_df.join(splits_df, ["file_name", "split_start"])
        yield parsed_df, numbered_df.withColumn(
            "line_no", col("position") + col("shift")
        )


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines and validate them against their file's header.

    Adds the eight source columns, the file-level ``accepted`` and ``missing_columns``, and a
    rejection ``reason`` that is null for valid lines. Headers and empty lines are never loaded.
    """
    return _parse(lines_df, lines_df.filter(col("line_no") == 1))


def to_raw_records(parsed_df: DataFrame, delivered_at: Column) -> DataFrame:
    """Return the well-formed records of accepted files in the raw table's schema."""
    return parsed_df.filter(col("reason").isNull()).select(
        *HEADER_NAMES,
        F.expr(LINE_TOTAL).alias("total_amount"),
        delivered_at.alias("delivered_at"),
        "file_name",
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed records and all lines of rejected files, with their text and reason."""
    is_rejected = col("reason").isNotNull() & (_is_record() | ~col("accepted"))
    return parsed_df.filter(is_rejected).select(
        "file_name", "line_no", "line_text", "reason"
    )


def file_report(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's acceptance status, missing columns and record counts."""
    is_record = _is_record()
    is_valid = col("reason").isNull()
    return parsed_df.groupBy("file_name", "accepted", "missing_columns").agg(
        count_if(is_record).alias("record_count"),
        count_if(is_record & is_valid).alias("landed_count"),
        count_if(is_record & ~is_valid & col("accepted")).alias("malformed_count"),
    )


def file_control_totals(raw_df: DataFrame) -> DataFrame:
    """Compute control totals for each source file in the raw table."""
    return raw_df.groupBy("file_name").agg(
        F.count("*").alias("landed_count"),
        count_sum("quantity").alias("units"),
        count_if(col("customer_id").isNull()).alias("no_customer_count"),
    )


def find_skipped_files(spark: SparkSession, input_dir: str) -> DataFrame | None:
    """Return quarantine rows (``line_no`` 0) for files Spark skips, or None if there are none.

    Spark skips empty files and files whose name marks an incomplete upload. The latter are
    ingested once renamed.
    """
    skipped = skipped_files(spark, input_dir)
    if not skipped:
        return None
    arrow_table = pa.table(
        {"file_name": list(skipped), "reason": list(skipped.values())}
    )
    return spark.createDataFrame(arrow_table).selectExpr(
        "file_name", "0L AS line_no", "'' AS line_text", "reason"
    )


def land_files(warehouse: Warehouse, input_dir: str, run_time: datetime) -> None:
    """Overwrite the raw table with the records under ``input_dir`` and quarantine rejects."""
    skipped_df = find_skipped_files(warehouse.spark, input_dir)
    text = warehouse.spark.read.options(**TEXT_OPTIONS).text(input_dir)
    with parsed_files(with_file_metadata(text)) as (parsed_df, numbered_df):
        quarantine_df = union_all(
            filter(None, [get_rejected_lines(numbered_df), skipped_df])
        )
        warehouse.side_by_side(
            lambda: warehouse["raw_retail"].replace(
                to_raw_records(parsed_df, timestamp_literal(run_time))
            ),
            lambda: warehouse["landing_quarantine"].replace_partition(
                run_id(run_time), quarantine_df
            ),
            lambda: warehouse["landed_files"].replace(file_report(numbered_df)),
        )


def _parse(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    parsed_df = lines_df.join(
        materialize(_parse_headers(headers_df)), "file_name", "left"
    ).withColumn("fields", _evaluate_once(_split_fields(col("line_text"))))
    unquoted_df = parsed_df.withColumns(
        {
            name: _unquote_field(get("fields", col(f"{name}_index")))
            for name in HEADER_NAMES
        }
    )
    numeric_exprs = {
        "quantity": _parse_integer(col("quantity"), "int"),
        "unit_price": _parse_finite_number(col("unit_price")),
        "customer_id": _parse_integer(col("customer_id"), "bigint"),
    }
    is_accepted = coalesce("accepted", lit(False))
    reason = (
        when(~is_accepted, REFUSED_FILE)
        .when(col("fields").isNull(), "broken_quoting")
        .when(array_size("fields") != col("field_count"), "wrong_field_count")
    )
    for name in numeric_exprs:
        reason = reason.when(isnotnull(name) & isnull(f"{name}_number"), f"bad_{name}")
    missing_columns = [
        when(col(f"{name}_index").isNull(), aliases[0])
        for name, aliases in HEADER_NAMES.items()
    ]
    typed_df = unquoted_df.withColumns(
        {f"{name}_number": expr for name, expr in numeric_exprs.items()}
    )
    source_columns = {
        name: f"{name}_number" if name in numeric_exprs else name
        for name in HEADER_NAMES
    }
    return typed_df.select(
        *lines_df.columns,
        *[col(source).alias(name) for name, source in source_columns.items()],
        is_accepted.alias("accepted"),
        concat_ws(",", *missing_columns).alias("missing_columns"),
        _evaluate_once(reason).alias("reason"),
    )


def _is_record() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _parse_headers(headers_df: DataFrame) -> DataFrame:
    """Return ``field_count``, the column indexes and ``accepted`` for each file with a header."""
    fields_df = headers_df.select(
        "file_name", posexplode(_split_fields(col("line_text"))).alias("index", "field")
    )
    fields_df = fields_df.withColumn("name", _unquote_field(col("field")))
    matches = {
        column: col("name").isin(*aliases) for column, aliases in HEADER_NAMES.items()
    }
    match_counts = array([count_if(match) for match in matches.values()])
    return fields_df.groupBy("file_name").agg(
        F.count("*").alias("field_count"),
        forall(match_counts, lambda count: count == 1).alias("accepted"),
        *[
            F.min(when(match, col("index"))).alias(f"{column}_index")
            for column, match in matches.items()
        ],
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-element explode so the optimizer cannot inline it at every use."""
    return explode(array(expr))


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_integer(text: Column, sql_type: str) -> Column:
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(sql_type)
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
