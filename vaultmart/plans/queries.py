"""End-to-end load and maintenance jobs that run on a scratch warehouse and report control totals."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.data_folder import copy_stored_vault
from vaultmart.functions.dates import year_month
from vaultmart.marts.facts import monthly_totals
from vaultmart.operators.frames import union_all
from vaultmart.quality.anomalies import AnomalyLimits
from vaultmart.runs import (
    DEFAULT_PREVIOUS_RUN_TIME,
    DEFAULT_RUN_TIME,
    split_by_delivery,
)
from vaultmart.schemas import LINE_KEY, LINE_MONTH, SALES_TABLE
from vaultmart.sources.tables import read_raw_lines
from vaultmart.staging.cleaning import clean
from vaultmart.storage.scratch import materialize
from vaultmart.storage.warehouse import Warehouse

DEFAULT_DAILY_RUNS = tuple(datetime(2021, 12, day, tzinfo=UTC) for day in (2, 3, 4))
DEFAULT_RELOAD_TIME = datetime(2024, 1, 2, tzinfo=UTC)
DEFAULT_RETENTION_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)
