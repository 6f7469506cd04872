"""A retail data warehouse on Spark: staging, data vault, star schema, data quality and reports."""

from vaultmart.session import build_session
from vaultmart.storage.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
