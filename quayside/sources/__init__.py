"""Sources and sinks: the landed-line tables, the landing folder of staged CSV and
text files, and the parsers that turn them into records."""

from quayside.sources.tables import read_table

__all__ = ["read_table"]
