"""Spark jobs that turn hourly archives of activity events into tables, summaries and reports."""

from hourmill.session import build_session, configure
from hourmill.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure"]
