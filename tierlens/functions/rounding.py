"""Rounding and ratio rules of the reports.

* Shares and ratios are rounded to 4 places with halves away from zero, on the
  exact rational value: computed with integer arithmetic so that no binary
  floating-point error can move a tie.
* Averages divide integer by integer and truncate.
* Fences and forecasts round to whole numbers with halves to even.

All of these are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num: Column | str, den: Column | str) -> Column:
    """Exact floor division of longs; null when ``den`` is 0 or null.

    ``num - pmod(num, den)`` is a multiple of ``den``, so the quotient is an
    integer that a double holds exactly for results below 2^53.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return F.when(den != 0, ((num - F.pmod(num, den)) / den).cast("long"))


def ratio_half_up(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """``round(num / den, places)`` for non-negative integers, halves away from zero.

    Evaluated as ``floor((2 * 10^p * num + den) / (2 * den)) / 10^p``, exact for
    numerators below about 4.6e14. Null when ``den`` is 0 or null.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scale = 10**places
    whole = floor_div(F.lit(2 * scale) * num + den, F.lit(2) * den)
    return F.when(den > 0, whole.cast("double") / F.lit(float(scale)))


def int_div(num: Column | str, den: Column | str) -> Column:
    """Integer division of non-negative counts, truncated, as a double."""
    return floor_div(num, den).cast("double")


def round_half_even(x: Column | str, places: int = 0) -> Column:
    """Banker's rounding of a double (2.5 gives 2.0, 3.5 gives 4.0)."""
    return F.bround(_col(x).cast("double"), places).cast("double")
