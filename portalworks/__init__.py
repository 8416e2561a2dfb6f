"""Spark jobs that load, publish, score and audit the datasets of an open-data portal."""

from portalworks.fields import Field
from portalworks.session import build_session
from portalworks.sinks.table import Store, Table

__all__ = ["Field", "Store", "Table", "build_session"]
