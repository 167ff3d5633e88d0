"""Column expressions on text that keep to ASCII where the rules say so."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Text that is already in lower case skips the slower per-letter step."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, UPPER, LOWER))
