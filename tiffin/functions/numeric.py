"""Exact rounding helpers.

Marts publish ratios rounded half away from zero. Rounding a double such as
``23 / 40`` can land on the wrong side of the half, so ratios are computed in
decimal arithmetic and rounded there before turning into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator: Column | str, denominator: Column | str, places: int,
                numerator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as a double.

    Both inputs are taken as decimals (``numerator_scale`` digits after the point for
    the numerator), so the division is exact to 18 places before the final rounding.
    A zero or NULL denominator gives NULL.
    """
    num = _col(numerator).cast(f"decimal({20 + numerator_scale},{numerator_scale})")
    den = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast("double")
