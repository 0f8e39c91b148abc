"""Readers for the raw source tables and the table store the jobs write to."""

from hearth.sources.readers import SOURCE_NAMES, load_sources, read_source
from hearth.sources.store import TableStore

__all__ = ["SOURCE_NAMES", "TableStore", "load_sources", "read_source"]
