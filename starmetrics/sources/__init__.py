"""Declared schemas, readers and sinks."""

from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir

__all__ = ["read_table", "shared_dir"]
