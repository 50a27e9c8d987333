"""Tillhouse: a retail star-schema warehouse for sales, churn and experiments, built on Spark."""

from tillhouse.session import build_session
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import Source, Tables, open_tables

__all__ = ["Source", "TableStore", "Tables", "build_session", "open_tables"]
