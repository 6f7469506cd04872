"""Warehouse table definitions: schemas, keys, physical layout and shared constants."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

LINE_KEY = "hub_invoice_hash_key"
"""Invoice line key: the hash of the invoice number, stock code and invoice timestamp."""

LINE_MONTH = "invoice_month"
"""Invoice month, stored with the line key to enable data skipping by month.

Null for vault rows imported from an external system.
"""

LINE_VALUES = ("quantity", "unit_price", "total_amount", "return_status")
"""Line attributes stored in the vault. On conflict, the row that sorts first by them is kept."""

_PER_LINE_KEYS = (LINE_KEY, "link_invoice_", "sale_id")

KEY_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20)}
"""Fits 400,000 hash keys. By default, Parquet falls back to plain encoding at 26,000 keys."""

UNKNOWN_CUSTOMER = 0
NORMAL = "Normal"
RETURN = "Return"

SALES_TABLE = "fact_sales"
RETURNS_TABLE = "fact_sale_returns"
UNKNOWN_CUSTOMER_TABLE = "anomaly_customer_invoices"
FACT_TABLES = (SALES_TABLE, RETURNS_TABLE, UNKNOWN_CUSTOMER_TABLE)
"""Fact tables with a shared schema. Every vault line is loaded into at least one of them."""

FACT_CALENDAR = ("sales_date", "sales_month")
"""Date columns denormalized into the facts so daily and monthly aggregations need no join."""


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and physical layout of a table.

    ``key`` is the merge key for upserts and insert-only loads. ``partition_by`` names a string
    column whose partitions can be overwritten individually. Tables with the same ``bucket_by``
    column are joined on it without a shuffle. ``sort_by`` sorts each bucket, which enables data
    skipping on the first sort column and improves compression of the others.
    """

    layer: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key_in_bucket(self) -> list[str]:
        """The key columns plus the bucket column they determine, for use in bucketed joins."""
        return list(
            dict.fromkeys([self.bucket_by, *self.key] if self.bucket_by else self.key)
        )

    @property
    def parquet_options(self) -> dict[str, str]:
        """Parquet compression and encoding options for the table.

        Hash keys are hex strings, which Snappy cannot compress but zstd level 1 halves in size.
        Dictionary encoding is disabled for high-cardinality keys that are unique per line.
        """
        per_line_keys = [
            name for name in self.columns if name.startswith(_PER_LINE_KEYS)
        ]
        plain_encoding = {
            f"parquet.enable.dictionary#{name}": "false" for name in per_line_keys
        }
        codec = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
        return codec | KEY_DICTIONARY_OPTIONS | plain_encoding


SOURCE_DDL = """
    invoice_no string, stock_code string, description string, quantity int, invoice_date string,
    unit_price double, customer_id bigint, country string"""

_CLEAN_LINE_DDL = """
    invoice_no string NOT NULL, stock_code string NOT NULL, description string,
    quantity int NOT NULL, invoice_date timestamp NOT NULL, unit_price decimal(10,4) NOT NULL,
    total_amount decimal(10,4) NOT NULL, customer_id bigint NOT NULL, country string NOT NULL,
    return_status string NOT NULL"""

_MEASURES_DDL = """
    quantity int NOT NULL, unit_price decimal(10,4) NOT NULL,
    total_amount decimal(10,4) NOT NULL"""

_FACT_DDL = f"""
    sale_id string NOT NULL, invoice_no string NOT NULL, product_key string NOT NULL,
    customer_key string NOT NULL, time_key string NOT NULL, country_key string NOT NULL,
    {_MEASURES_DDL}"""

_CALENDAR_DDL = "date date NOT NULL, year int NOT NULL, month int NOT NULL, day_of_week int NOT NULL"

_LOAD_METADATA_DDL = "load_datetime timestamp NOT NULL, record_source string NOT NULL"

_QUALITY_METRICS_DDL = """
    missing_customer_id_ratio double, anomaly_unit_price_count bigint NOT NULL,
    anomaly_quantity_count bigint NOT NULL"""

HUB_BUSINESS_KEYS = {
    "invoice": ("invoice_no", "stock_code", "invoice_date"),
    "product": ("stock_code",),
    "customer": ("customer_id",),
    "time": ("invoice_date",),
    "country": ("country",),
}
"""Cleaned business key columns of each hub, in hash input order."""

LINKED_HUBS = (
    ("invoice", "product"),
    ("invoice", "customer"),
    ("invoice", "time"),
    ("invoice", "country"),
    ("customer", "country"),
)
"""The pair of hubs that each link connects, in hash input order."""


def hub_key(hub: str) -> str:
    """Return the name of a hub's hash key column."""
    return f"hub_{hub}_hash_key"


def link_key(left_hub: str, right_hub: str) -> str:
    """Return the hash key column name for the link between two hubs."""
    return f"link_{left_hub}_{right_hub}_hash_key"


def _keys_ddl(keys: list[str]) -> str:
    return ", ".join(f"{key} string NOT NULL" for key in keys)


def _vault_table(name: str, keys: list[str], *attributes: str) -> TableSpec:
    ddl = ", ".join([_keys_ddl(keys), *attributes, _LOAD_METADATA_DDL])
    if LINE_KEY not in keys:
        return TableSpec("vault", name, ddl, (keys[0],))
    line_ddl = f"{ddl}, {LINE_MONTH} string"
    sort_columns = (LINE_MONTH, LINE_KEY)
    return TableSpec(
        "vault", name, line_ddl, (keys[0],), bucket_by=LINE_KEY, sort_by=sort_columns
    )


def _hub(hub: str, business_key_ddl: str) -> TableSpec:
    return _vault_table(f"hub_{hub}", [hub_key(hub)], business_key_ddl)


def _link(left_hub: str, right_hub: str) -> TableSpec:
    keys = [link_key(left_hub, right_hub), hub_key(left_hub), hub_key(right_hub)]
    return _vault_table(f"link_{left_hub}_{right_hub}", keys)


def _satellite(hub: str, attributes_ddl: str) -> TableSpec:
    return _vault_table(
        f"sat_{hub}",
        [hub_key(hub)],
        attributes_ddl,
        "effective_from timestamp NOT NULL",
    )


def _fact(layer: str, name: str) -> TableSpec:
    ddl = f"{_FACT_DDL}, sales_date date NOT NULL, sales_month string"
    return TableSpec(layer, name, ddl, partition_by="sales_month")


HUBS = (
    _hub("invoice", "invoice_no string NOT NULL, invoice_date timestamp NOT NULL"),
    _hub("product", "stock_code string NOT NULL"),
    _hub("customer", "customer_id bigint NOT NULL"),
    _hub("time", "invoice_date timestamp NOT NULL"),
    _hub("country", "country string NOT NULL"),
)
LINKS = tuple(_link(left_hub, right_hub) for left_hub, right_hub in LINKED_HUBS)
SATELLITES = (
    _satellite("invoice", f"{_MEASURES_DDL}, return_status string NOT NULL"),
    _satellite("product", "description string"),
    _satellite("time", _CALENDAR_DDL),
)
VAULT_TABLES = HUBS + LINKS + SATELLITES

_RAW_DDL = (
    f"{SOURCE_DDL}, total_amount double, delivered_at timestamp, file_name string"
)
_PSA_DDL = f"{_keys_ddl([table.key[0] for table in HUBS + LINKS])}, {_CLEAN_LINE_DDL}, {_LOAD_METADATA_DDL}"

CORE_TABLES = (
    TableSpec("raw", "raw_retail", _RAW_DDL),
    TableSpec("raw", "psa", _PSA_DDL),
    *VAULT_TABLES,
    TableSpec(
        "marts",
        "dim_product",
        "product_key string NOT NULL, stock_code string NOT NULL, description string",
    ),
    TableSpec(
        "marts",
        "dim_customer",
        "customer_key string NOT NULL, customer_id bigint NOT NULL, country_key string NOT NULL",
    ),
    TableSpec("marts", "dim_time", f"time_key string NOT NULL, {_CALENDAR_DDL}"),
    TableSpec(
        "marts",
        "dim_country",
        "country_key string NOT NULL, country_name string NOT NULL",
    ),
    _fact("marts", SALES_TABLE),
    _fact("marts", RETURNS_TABLE),
    _fact("quality", UNKNOWN_CUSTOMER_TABLE),
    TableSpec("quality", "anomaly_invoice", _FACT_DDL),
    TableSpec(
        "quality",
        "data_quality",
        f"check_date date NOT NULL, {_QUALITY_METRICS_DDL}, written_at timestamp NOT NULL",
        key=("check_date",),
    ),
    TableSpec(
        "quality",
        "sales_summary",
        """sales_date date NOT NULL, min_total_amount double, max_total_amount double,
        median_total_amount double, avg_total_amount double, volume double,
        written_at timestamp NOT NULL""",
        key=("sales_date",),
    ),
)
"""The 25 tables of the data model, in load order."""

SUPPORT_TABLES = (
    TableSpec(
        "raw",
        "landing_quarantine",
        """file_name string NOT NULL, line_no bigint NOT NULL, line_text string NOT NULL,
        reason string NOT NULL, run_id string""",
        partition_by="run_id",
    ),
    TableSpec(
        "raw",
        "psa_quarantine",
        f"""{SOURCE_DDL}, delivered_at timestamp, outcome string NOT NULL,
        reasons string NOT NULL, run_id string""",
        partition_by="run_id",
    ),
    TableSpec(
        "quality",
        "metrics",
        "metric_name string NOT NULL, metric_value double, as_of date",
    ),
    TableSpec(
        "quality",
        "alert_episodes",
        """metric_name string NOT NULL, first_date date NOT NULL, last_date date NOT NULL,
        check_count bigint NOT NULL, peak_value double NOT NULL, resolved_on date""",
    ),
)
"""Quarantine, metrics and alert tables that every load writes alongside the data model."""

DERIVED_TABLES = (
    TableSpec(
        "raw", "accounts_to_erase", "customer_id bigint NOT NULL", key=("customer_id",)
    ),
    TableSpec(
        "marts", "published_writes", "table_name string NOT NULL, last_write string"
    ),
    TableSpec(
        "raw",
        "landed_files",
        """file_name string NOT NULL, accepted boolean NOT NULL, missing_columns string NOT NULL,
        record_count bigint NOT NULL, landed_count bigint NOT NULL,
        malformed_count bigint NOT NULL""",
    ),
    TableSpec(
        "raw",
        "quarantine_repairs",
        f"""{SOURCE_DDL}, delivered_at timestamp, reasons string NOT NULL,
        sent_invoice_date string, sent_country string, run_id string""",
        partition_by="run_id",
    ),
    TableSpec(
        "vault",
        "current_lines",
        f"""{LINE_KEY} string NOT NULL, {_MEASURES_DDL}, return_status string NOT NULL,
        delivered_at timestamp NOT NULL, invoice_month string""",
        key=(LINE_KEY,),
        partition_by="invoice_month",
    ),
    TableSpec(
        "vault",
        "sat_product_history",
        """hub_product_hash_key string NOT NULL, stock_code string NOT NULL,
        version_no int NOT NULL, description string NOT NULL, hash_diff string NOT NULL,
        effective_from timestamp NOT NULL, effective_to timestamp""",
    ),
    TableSpec(
        "vault",
        "product_point_in_time",
        """snapshot_date date NOT NULL, stock_code string NOT NULL, version_no int,
        description string, last_unit_price decimal(10,4)""",
    ),
    TableSpec(
        "marts",
        "monthly_sketches",
        """sales_month string NOT NULL, country_name string NOT NULL, customers binary NOT NULL,
        invoices binary NOT NULL, products binary NOT NULL""",
        key=("sales_month",),
    ),
)
"""Control tables and the outputs of jobs that run separately from the main load."""

STREAMING_TABLES = (
    TableSpec("raw", "streamed_raw_retail", _RAW_DDL),
    TableSpec("raw", "streamed_psa", _PSA_DDL),
    TableSpec(
        "raw",
        "live_lines",
        f"{_CLEAN_LINE_DDL}, delivered_at timestamp NOT NULL, invoice_month string",
        key=("invoice_no", "stock_code", "invoice_date"),
        partition_by="invoice_month",
    ),
    TableSpec(
        "raw", "late_lines", f"{_CLEAN_LINE_DDL}, delivered_at timestamp NOT NULL"
    ),
    TableSpec(
        "marts",
        "live_daily_sales",
        """sales_date date NOT NULL, line_count bigint NOT NULL,
        min_total_amount decimal(10,4) NOT NULL, max_total_amount decimal(10,4) NOT NULL,
        volume decimal(20,4) NOT NULL""",
        key=("sales_date",),
    ),
    TableSpec(
        "marts",
        "live_country_sales",
        """period_end date NOT NULL, country_name string NOT NULL, line_count bigint NOT NULL,
        sales_amount decimal(20,4) NOT NULL""",
        key=("period_end", "country_name"),
    ),
    TableSpec(
        "quality",
        "feed_gauges",
        f"""delivered_at timestamp NOT NULL, staged_rows bigint NOT NULL,
        unknown_rows bigint NOT NULL, {_QUALITY_METRICS_DDL}""",
    ),
    TableSpec(
        "quality",
        "anomaly_alerts",
        """stock_code string NOT NULL, rule_name string NOT NULL, alerted_at timestamp NOT NULL,
        row_count bigint NOT NULL, silenced_rows bigint NOT NULL""",
    ),
    TableSpec(
        "quality",
        "unmatched_returns",
        """invoice_no string NOT NULL, stock_code string NOT NULL,
        invoice_date timestamp NOT NULL, customer_id bigint NOT NULL, quantity int NOT NULL,
        total_amount decimal(10,4) NOT NULL, delivered_at timestamp NOT NULL""",
    ),
)
"""Tables written only by streaming jobs, so batch loads never overwrite their history."""

TABLES = {
    spec.name: spec
    for spec in CORE_TABLES + SUPPORT_TABLES + DERIVED_TABLES + STREAMING_TABLES
}


def linked_keys(link: str) -> list[str]:
    """Return the two hub key column names of a link table, in hash input order."""
    return TABLES[link].columns[1:3]
