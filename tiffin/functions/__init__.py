"""Column expressions shared by the operators: text parsing, rounding, dates."""

from tiffin.functions.dates import month_start
from tiffin.functions.numeric import exact_ratio
from tiffin.functions.text import (
    city_after_last_comma,
    first_digit_run,
    id_text,
    listing_city,
    numeric_id,
    strip_whitespace,
)

__all__ = [
    "city_after_last_comma",
    "exact_ratio",
    "first_digit_run",
    "id_text",
    "listing_city",
    "month_start",
    "numeric_id",
    "strip_whitespace",
]
