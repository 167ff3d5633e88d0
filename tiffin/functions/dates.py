"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
