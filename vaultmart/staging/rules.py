"""The staging contract: validation rules that a raw line must pass to be loaded.

Each rule is a named SQL predicate that is true for rows that violate it. Cleaning, the quarantine
and the quality gate share these predicates, so their row counts always reconcile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, when

from vaultmart.functions.amounts import LINE_TOTAL, MONEY_LIMIT
from vaultmart.operators.frames import explode_entries
from vaultmart.operators.validation import ContractError, require_columns

RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "delivered_at",
)

# yyyy-MM-dd HH:mm:ss in the years 1900 to 2299.
TIME_PATTERN = r"\A(19|2[0-2])\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
INVOICE_TIME = "try_cast(invoice_date AS timestamp)"

KEY_RULES = {
    "null_invoice_date": "invoice_date IS NULL",
    "null_stock_code": "stock_code IS NULL",
}
"""A line that violates any of these rules is *dropped*, because its business key is incomplete."""

VALUE_RULES = {
    "bad_invoice_date": f"invoice_date NOT RLIKE r'{TIME_PATTERN}' OR {INVOICE_TIME} IS NULL",
    # Spark treats NaN as greater than any number, so these two rules catch it as well.
    "bad_total_amount": f"abs({LINE_TOTAL}) >= {MONEY_LIMIT}D",
    "bad_unit_price": f"abs(unit_price) >= {MONEY_LIMIT}D",
    "negative_customer_id": "customer_id < 0",
    "null_country": "country IS NULL",
    "null_invoice_no": "invoice_no IS NULL",
    "null_quantity": "quantity IS NULL",
    "null_unit_price": "unit_price IS NULL",
}
"""A line that violates any of these rules is *rejected*, unless it was already dropped."""


def is_dropped() -> Column:
    """Check whether a raw line violates a key rule."""
    return _violates_any(KEY_RULES)


def is_staged() -> Column:
    """Check whether a raw line passes all rules."""
    return ~_violates_any(KEY_RULES | VALUE_RULES)


def quarantined_lines(raw_df: DataFrame) -> DataFrame:
    """Return the invalid raw lines unchanged, with ``outcome`` and ``reasons`` added."""
    dropped = is_dropped()
    return raw_df.filter(~is_staged()).select(
        *RAW_COLUMNS,
        when(dropped, "dropped").otherwise("rejected").alias("outcome"),
        when(dropped, _violated_rule_names(KEY_RULES))
        .otherwise(_violated_rule_names(VALUE_RULES))
        .alias("reasons"),
    )


def contract_report(raw_df: DataFrame) -> DataFrame:
    """Count the violations of each value rule in a single pass, excluding dropped lines."""
    require_columns(raw_df, RAW_COLUMNS)
    counts_df = raw_df.filter(~is_dropped()).agg(
        count("*").alias("checked_rows"),
        *[count_if(expr(rule)).alias(name) for name, rule in VALUE_RULES.items()],
    )
    rule_counts = explode_entries(
        {name: col(name) for name in VALUE_RULES}, "rule_name", "violations"
    )
    return counts_df.select("checked_rows", rule_counts).select(
        "rule_name",
        "checked_rows",
        "violations",
        (col("violations") == 0).alias("passed"),
    )


def enforce_contract(report_df: DataFrame) -> None:
    """Raise ``ContractError`` if a ``contract_report`` shows any violation."""
    failed_rules = report_df.filter(~col("passed")).collect()
    if failed_rules:
        details = ", ".join(
            f"{row.rule_name}: {row.violations}" for row in failed_rules
        )
        raise ContractError(f"lines break the staging contract ({details})")


def _violates_any(rules: dict[str, str]) -> Column:
    return expr(" OR ".join(f"({rule}) IS TRUE" for rule in rules.values()))


def _violated_rule_names(rules: dict[str, str]) -> Column:
    return concat_ws(",", *[when(expr(rules[name]), name) for name in sorted(rules)])
