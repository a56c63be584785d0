"""Column expressions: CSV field splitting, the cast rules and text labels.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from quayside.functions.casts import (
    legacy_int,
    lenient_double,
    roster_int,
    strict_double,
    strict_int,
)
from quayside.functions.csvtext import csv_record, field_at, with_csv_fields
from quayside.functions.labels import bucketize, cabin_deck, surname, title

__all__ = [
    "bucketize", "cabin_deck", "csv_record", "field_at", "with_csv_fields", "legacy_int",
    "lenient_double", "roster_int", "strict_double", "strict_int", "surname", "title",
]
