"""The persistent staging area (PSA): cleaned lines with all hash keys that the vault needs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vaultmart.functions.dates import timestamp_literal
from vaultmart.functions.keys import with_keys
from vaultmart.runs import RECORD_SOURCE, run_id
from vaultmart.schemas import (
    HUB_BUSINESS_KEYS,
    LINE_KEY,
    LINKED_HUBS,
    TABLES,
    hub_key,
    link_key,
)
from vaultmart.staging.cleaning import clean, dedupe
from vaultmart.staging.rules import contract_report, quarantined_lines
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse


def with_hash_keys(
    lines_df: DataFrame, required_columns: Sequence[str] = (LINE_KEY,)
) -> DataFrame:
    """Add any hub and link keys in ``required_columns`` that the cleaned lines are missing."""
    hub_inputs = {hub_key(hub): columns for hub, columns in HUB_BUSINESS_KEYS.items()}
    link_inputs = {link_key(*pair): tuple(map(hub_key, pair)) for pair in LINKED_HUBS}
    missing = set(required_columns) - set(lines_df.columns)
    for inputs in (hub_inputs, link_inputs):
        lines_df = with_keys(
            lines_df, {key: inputs[key] for key in inputs if key in missing}
        )
    return lines_df


def stage(
    lines_df: DataFrame, run_time: datetime | None, record_source: str = RECORD_SOURCE
) -> DataFrame:
    """Convert cleaned lines to the PSA schema without a shuffle.

    The load time is ``run_time``, or each line's ``delivered_at`` if ``run_time`` is None.
    """
    load_time = timestamp_literal(run_time) if run_time else col("delivered_at")
    columns = TABLES["psa"].columns
    return (
        with_hash_keys(lines_df, columns)
        .withColumns({"load_datetime": load_time, "record_source": lit(record_source)})
        .select(columns)
    )


def quarantine_invalid_lines(
    warehouse: Warehouse, raw_df: DataFrame, run_time: datetime
) -> None:
    """Overwrite this run's quarantine partition with invalid lines, preserving other runs."""
    warehouse["psa_quarantine"].replace_partition(
        run_id(run_time), quarantined_lines(raw_df)
    )


def load_psa(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_time: datetime,
    *,
    drop_duplicates: bool = False,
    record_source: str = RECORD_SOURCE,
) -> None:
    """Overwrite the PSA with the cleaned, valid lines of ``raw_df`` and quarantine the rest.

    ``drop_duplicates`` deduplicates by invoice number, stock code and timestamp.
    """
    lines_df = dedupe(clean(raw_df)) if drop_duplicates else clean(raw_df)
    warehouse.side_by_side(
        lambda: quarantine_invalid_lines(warehouse, raw_df, run_time),
        lambda: warehouse["psa"].replace(stage(lines_df, run_time, record_source)),
    )


def load_psa_if_valid(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_time: datetime,
    *,
    drop_duplicates: bool = False,
    record_source: str = RECORD_SOURCE,
) -> DataFrame:
    """Run ``load_psa`` only if no line would be rejected; otherwise leave the PSA unchanged.

    In both cases, invalid lines are quarantined and the ``contract_report`` is returned.
    """
    report_df = materialize(contract_report(raw_df))
    if report_df.filter(~col("passed")).isEmpty():
        load_psa(
            warehouse,
            raw_df,
            run_time,
            drop_duplicates=drop_duplicates,
            record_source=record_source,
        )
    else:
        quarantine_invalid_lines(warehouse, raw_df, run_time)
    return report_df
