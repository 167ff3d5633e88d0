"""Text parsing expressions for the messy listing and order columns.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_after_last_comma(c: ColumnOrName) -> Column:
    """City part of a ``"Locality,City"`` text: the text after the last comma, space-trimmed.

    A value without a comma is trimmed whole, ``"a,"`` gives ``""`` and NULL stays NULL.
    """
    return F.trim(F.substring_index(_col(c), ",", -1))


def listing_city(c: ColumnOrName) -> Column:
    """City as the listing cleaner reads it: the trimmed run of non-comma characters at the end.

    Unlike :func:`city_after_last_comma`, a value ending in a comma keeps the whole
    trimmed text (``"a,"`` stays ``"a,"``).
    """
    col = _col(c)
    return F.when(col.endswith(","), F.trim(col)).otherwise(F.trim(F.regexp_substr(col, F.lit("[^,]+$"))))


def first_digit_run(c: ColumnOrName) -> Column:
    """First run of ASCII digits as a bigint, NULL when there is none (``"1K+ ratings"`` gives 1)."""
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("bigint")


def numeric_id(c: ColumnOrName) -> Column:
    """Whole-number id parsed from text such as ``" 123"`` or ``"123.0"``; NULL when not a number."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike("^[0-9]+(\\.[0-9]+)?$"),
        F.round(t.try_cast("decimal(38,18)"), 0).cast("bigint"),
    )


def id_text(c: ColumnOrName) -> Column:
    """Decimal text of an integer id, the form labels and listings store ids in."""
    return _col(c).cast("string")


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind, newlines included."""
    return F.regexp_replace(_col(c), "^\\s+|\\s+$", "")
