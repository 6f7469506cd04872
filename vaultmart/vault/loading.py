"""Load staged invoice lines into the vault.

The vault is insert-only: a hash key is inserted by the first load that contains it and is never
updated. Loads are therefore idempotent, and an interrupted load can simply be rerun. Staged rows
may carry several load times. The result is then the same as loading each batch separately in
chronological order, which backfills and streams rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    month,
    to_date,
    year,
)

from vaultmart.functions.dates import day_of_week, year_month, descending_time_key
from vaultmart.functions.keys import hash_key
from vaultmart.operators.frames import broadcast_if_small, union_all
from vaultmart.operators.selection import min_row_per_key
from vaultmart.operators.skew import DEFAULT_HOT_KEY_DETECTOR
from vaultmart.schemas import LINE_KEY, LINE_MONTH, LINE_VALUES, TABLES, VAULT_TABLES
from vaultmart.staging.cleaning import LINE_BUSINESS_KEY
from vaultmart.staging.psa import with_hash_keys
from vaultmart.storage.buckets import estimate_bucket_count, enable_bucketed_joins
from vaultmart.storage.scratch import cached, materialize
from vaultmart.storage.table import Table
from vaultmart.storage.warehouse import Warehouse

ALL_TABLES = tuple(spec.name for spec in VAULT_TABLES)
LINE_TABLES = tuple(spec.name for spec in VAULT_TABLES if spec.bucket_by)
"""The six tables at invoice line grain. They hold nearly all of the vault's data."""

LOAD_COLUMNS = ("load_datetime", "record_source")

# The staged columns that define each table's grain. A line key has only one invoice time.
_LINE = (LINE_KEY, "invoice_date")
_GRAINS = {
    "hub_invoice": _LINE,
    "hub_product": ("stock_code",),
    "hub_customer": ("customer_id",),
    "hub_time": ("invoice_date",),
    "hub_country": ("country",),
    "link_invoice_product": (*_LINE, "stock_code"),
    "link_invoice_customer": (*_LINE, "customer_id"),
    "link_invoice_time": _LINE,
    "link_invoice_country": (*_LINE, "country"),
    "link_customer_country": ("customer_id", "country"),
    "sat_invoice": _LINE,
    "sat_product": ("stock_code",),
    "sat_time": ("invoice_date",),
}


def load_vault(
    warehouse: Warehouse, staged: DataFrame, tables: Sequence[str] = ALL_TABLES
) -> None:
    """Append new keys to each table. ``staged`` holds PSA rows from a single source."""
    line_tables = [table for table in tables if table in LINE_TABLES]
    num_buckets = (
        _align_bucket_counts(warehouse, staged, line_tables) if line_tables else 0
    )
    if len(line_tables) > 1:
        with cached(_repartition_to_buckets(staged, num_buckets)) as lines:
            _append_to_tables(warehouse, tables, staged, lines)
    else:
        if line_tables:
            _append_to_tables(
                warehouse,
                line_tables,
                staged,
                _repartition_to_buckets(staged, num_buckets),
            )
        _append_to_tables(
            warehouse,
            [table for table in tables if table not in LINE_TABLES],
            staged,
            staged,
        )


def load_line_tables(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Load the ``LINE_TABLES`` and return a reconciliation of distinct key counts per table.

    ``keys_before`` and ``keys_after`` are read from the table. ``keys_added`` counts the staged
    keys that were new, and ``keys_skipped`` those that already existed.
    """
    num_buckets = _align_bucket_counts(warehouse, staged, LINE_TABLES)
    before_load = {table: warehouse.read(table) for table in LINE_TABLES}
    with (
        cached(_repartition_to_buckets(staged, num_buckets)) as lines,
        enable_bucketed_joins(staged.sparkSession),
    ):
        _append_to_tables(warehouse, LINE_TABLES, staged, lines)
        key_counts = [
            _reconcile_key_counts(
                warehouse[table], before_load[table], build_candidate_rows(lines, table)
            )
            for table in LINE_TABLES
        ]
        return materialize(union_all(key_counts))


def build_candidate_rows(staged: DataFrame, table: str) -> DataFrame:
    """Build the rows that loading ``staged`` would insert into an empty vault table.

    The line key is the only staged hash key carried through the aggregation. The other nine
    would make every shuffled row five times as wide, so they are recomputed afterwards.
    """
    match table:
        case "hub_invoice":
            rows = _invoice_hub(staged)
        case "sat_invoice":
            rows = _invoice_satellite(staged)
        case "sat_product":
            rows = _product_satellite(staged)
        case "sat_time":
            rows = _time_satellite(staged)
        case _:
            rows = _first_seen(staged, *_GRAINS[table])
    if table in LINE_TABLES:
        rows = rows.withColumn(LINE_MONTH, year_month("invoice_date"))
    keyed = with_hash_keys(rows, TABLES[table].columns)
    return keyed.withColumn("effective_from", col("load_datetime")).select(
        TABLES[table].columns
    )


def invoice_months(lines: DataFrame) -> list[str]:
    """Collect the distinct invoice months. The staging contract allows at most 4800."""
    return [
        row[0] for row in lines.select(year_month("invoice_date")).distinct().collect()
    ]


def invoice_month_filter(months: Sequence[str]) -> Column:
    """Return a predicate for line table rows whose invoice month is in ``months`` or null.

    The files are sorted by month, so Parquet's statistics let a scan skip nearly all other rows.
    """
    return col(LINE_MONTH).isin(*months) | col(LINE_MONTH).isNull()


def latest_descriptions(lines: DataFrame, *keys: str) -> DataFrame:
    """Return each key's latest non-null description by invoice time; the smallest breaks ties."""
    descriptions = lines.groupBy(*keys, "description").agg(
        F.max("invoice_date").alias("last_used")
    )
    return min_row_per_key(descriptions, keys, _description_order("last_used")).drop(
        "last_used"
    )


def keys_per_load(warehouse: Warehouse) -> DataFrame:
    """Count the keys inserted into each vault table at each load time."""

    def read_key_load_times(table: str) -> DataFrame:
        rows = warehouse.read(table)
        if table == "hub_invoice":
            # The only table where a single load can insert several rows for one key.
            rows = rows.select(LINE_KEY, "load_datetime").distinct()
        return rows.select(lit(table).alias("table_name"), "load_datetime")

    load_times = union_all(map(read_key_load_times, ALL_TABLES))
    return load_times.groupBy("table_name", "load_datetime").agg(
        count("*").alias("keys_added")
    )


def _reconcile_key_counts(
    table: Table, before_load: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build one result row of ``load_line_tables``.

    Each new key belongs to a single line, so it can be counted within that line's bucket.
    """
    spec = table.spec
    is_keyed = table.version().is_keyed
    join_keys = spec.key_in_bucket if is_keyed else list(spec.key)
    existing = (
        before_load.select(join_keys).distinct().withColumn("known", col(spec.key[0]))
    )
    lookup = existing if LINE_KEY in join_keys else broadcast_if_small(existing)

    def count_old_and_new(df: DataFrame) -> DataFrame:
        keys = df.select(spec.key_in_bucket).distinct().join(lookup, join_keys, "left")
        old_count = count("known") if LINE_KEY in join_keys else count_distinct("known")
        return keys.agg(old_count.alias("old"), count_if(isnull("known")).alias("new"))

    return (
        existing.agg(
            lit(spec.name).alias("table_name"), count("*").alias("keys_before")
        )
        .crossJoin(count_old_and_new(candidates).toDF("keys_skipped", "keys_added"))
        .crossJoin(
            count_old_and_new(table.read()).select(
                (col("old") + col("new")).alias("keys_after")
            )
        )
    )


def _align_bucket_counts(
    warehouse: Warehouse, staged: DataFrame, tables: Sequence[str]
) -> int:
    """Align the line tables on a shared bucket count and return it.

    Tables are rebucketed when the delivery or the vault needs over twice as many buckets. As the
    count at least doubles each time, that happens only a few times in the life of a vault.
    """
    bucket_counts = {table: warehouse[table].version().buckets for table in LINE_TABLES}
    current = max(bucket_counts.values())
    required = estimate_bucket_count(
        staged, warehouse["link_invoice_product"].stored_bytes()
    )
    num_buckets = warehouse.buckets or (required if required > 2 * current else current)
    bucketed_tables = [
        table for table in LINE_TABLES if table in tables or bucket_counts[table]
    ]
    warehouse.for_each(
        bucketed_tables,
        lambda table: warehouse[table].use_buckets(num_buckets, even_if_imported=True),
    )
    return num_buckets


def _repartition_to_buckets(staged: DataFrame, num_buckets: int) -> DataFrame:
    """Select the columns the line tables need and repartition to match their bucketing.

    Only the earliest record of a line per customer and country can reach the vault. If a line has
    enough duplicates to skew its bucket, the rows are deduplicated before repartitioning.

    The line key does not compress and would nearly double the shuffle size. It is used only as the
    partitioning expression and recomputed afterwards. Reusing the same expression lets Spark
    recognize that the rows are already partitioned by line key.
    """
    dedup_keys = [*LINE_BUSINESS_KEY, "customer_id", "country", "record_source"]
    order_by = ["load_datetime", *LINE_VALUES]
    lines = staged.select(*dedup_keys, *order_by)
    if not DEFAULT_HOT_KEY_DETECTOR.hot_keys(
        DEFAULT_HOT_KEY_DETECTOR.sample(lines), LINE_BUSINESS_KEY
    ).isEmpty():
        lines = min_row_per_key(lines, dedup_keys, order_by)
    line_key = hash_key(*LINE_BUSINESS_KEY)
    return lines.repartition(num_buckets, line_key).withColumn(LINE_KEY, line_key)


def _append_to_tables(
    warehouse: Warehouse, tables: Sequence[str], staged: DataFrame, lines: DataFrame
) -> None:
    """Load the line tables from ``lines``, and all others from ``staged``.

    Bucketing spreads an invoice's lines across partitions, so map-side aggregation of times and
    customers would be ineffective on ``lines``.
    """
    populated = [
        name
        for name in tables
        if name in LINE_TABLES and warehouse[name].version().folders
    ]
    month_filter = invoice_month_filter(invoice_months(lines)) if populated else None

    def load_table(table: str) -> None:
        rows = build_candidate_rows(lines if table in LINE_TABLES else staged, table)
        warehouse[table].append_missing(
            rows, among=month_filter if table in populated else None
        )

    with enable_bucketed_joins(lines.sparkSession):
        warehouse.for_each(tables, load_table)


def _first_seen(staged: DataFrame, *columns: str) -> DataFrame:
    return staged.groupBy(*columns, "record_source").agg(
        F.min("load_datetime").alias("load_datetime")
    )


def _invoice_hub(staged: DataFrame) -> DataFrame:
    # A line key can map to several invoice numbers, one per way of splitting the hash input.
    first_load = F.min("load_datetime").over(Window.partitionBy(LINE_KEY))
    invoices = _first_seen(staged, *_LINE, "invoice_no")
    return invoices.withColumn("is_first", col("load_datetime") == first_load).filter(
        "is_first"
    )


def _invoice_satellite(staged: DataFrame) -> DataFrame:
    candidates = staged.select(*_LINE, *LINE_VALUES, *LOAD_COLUMNS)
    return min_row_per_key(candidates, [LINE_KEY], ["load_datetime", *LINE_VALUES])


def _product_satellite(staged: DataFrame) -> DataFrame:
    # Aggregate in one step so each task shuffles one row per product, not per product and load.
    candidates = staged.select(
        "stock_code", "description", "invoice_date", *LOAD_COLUMNS
    )
    return min_row_per_key(
        candidates, ["stock_code"], [*LOAD_COLUMNS, *_description_order("invoice_date")]
    )


def _description_order(timestamp_col: str) -> list[Column | str]:
    return [
        col("description").isNull(),
        descending_time_key(timestamp_col),
        "description",
    ]


def _time_satellite(staged: DataFrame) -> DataFrame:
    return _first_seen(staged, "invoice_date").withColumns(
        {
            "date": to_date("invoice_date"),
            "year": year("invoice_date"),
            "month": month("invoice_date"),
            "day_of_week": day_of_week("invoice_date"),
        }
    )
