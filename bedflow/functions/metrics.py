"""Exact, rounded ratios and the rates built on them.

Every mean and rate of the analyses is an exact quotient rounded half away
from zero to two places, and NULL when the denominator is zero.  Dividing
doubles gets ties wrong (23 / 160 * 100 gives 14.37 instead of 14.38), and a
plain decimal division keeps too few digits, so :func:`rounded_units` works on
whole numbers only:

    round_half_up(|n| / |d|, p) * 10**p == floor((2 * 10**p * |n| + |d|) / (2 * |d|))

The floor is an exact decimal remainder, then an exact division of a multiple
of ``|d|``.  Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(value) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast(_WHOLE)


def rounded_units(numerator, denominator, places: int = 2) -> Column:
    """``round_half_up(numerator / denominator, places)`` in units of ``10**-places``.

    Returns a whole ``decimal(38,0)``; NULL when either side is NULL or the
    denominator is zero.  Both sides must be whole numbers.
    """
    n = _whole(numerator)
    d = _whole(denominator)
    scale = F.lit(2 * 10**places).cast(_WHOLE)
    abs_d = F.abs(d)
    top = scale * F.abs(n) + abs_d
    bottom = F.lit(2).cast(_WHOLE) * abs_d
    floor_q = ((top - top % bottom) / bottom).cast(_WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -floor_q).otherwise(floor_q)
    return F.when(d != 0, signed)


def ratio(numerator, denominator, places: int = 2) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero, as a decimal."""
    units = rounded_units(numerator, denominator, places)
    return (units / F.lit(10**places).cast(_WHOLE)).cast(f"decimal(38,{places})")


def percent(numerator, denominator, places: int = 2) -> Column:
    """Exact ``100 * numerator / denominator``, rounded; NULL on a zero denominator."""
    return ratio(_whole(numerator) * F.lit(100).cast(_WHOLE), denominator, places)


def mean_of(total, count, places: int = 2) -> Column:
    """Rounded mean from a sum and a count of whole numbers."""
    return ratio(total, count, places)


def round_double(value: Column, places: int = 2) -> Column:
    """Round a double half away from zero after clearing binary noise.

    Used where no small integer ratio exists (standard deviations, ratios of
    rates): the double is first fixed to nine decimals, then rounded.
    """
    return F.round(value.try_cast("decimal(38,9)"), places)


def to_double(value: Column) -> Column:
    return value.cast("double")


def mortality_rate(deaths, discharges) -> Column:
    """Deaths as a percentage of all exits (deaths + discharges)."""
    return percent(deaths, _whole(deaths) + _whole(discharges))


def discharge_rate(discharges, beds) -> Column:
    """Discharges as a percentage of occupied beds; may exceed 100."""
    return percent(discharges, beds)


def icu_mortality(deaths, icu_beds) -> Column:
    """Deaths as a percentage of occupied ICU beds; may exceed 100."""
    return percent(deaths, icu_beds)


def percent_deviation(value, rounded_mean_units) -> Column:
    """Percent distance of ``value`` from a mean already rounded to hundredths.

    ``rounded_mean_units`` is that mean in hundredths, so the quotient
    ``100 * (value - mean) / mean`` is ``100 * (100 * value - M) / M``.
    """
    m = _whole(rounded_mean_units)
    diff = _whole(value) * F.lit(100).cast(_WHOLE) - m
    return ratio(diff * F.lit(100).cast(_WHOLE), m)


def rate_change(num, den, prev_num, prev_den) -> Column:
    """Change in percentage points from rate ``prev_num/prev_den`` to ``num/den``.

    Uses the unrounded rates: ``100 * (a*q - p*b) / (b*q)``; NULL when either
    rate is undefined or there is no previous row.
    """
    a, b, p, q = (_whole(x) for x in (num, den, prev_num, prev_den))
    return F.when((b != 0) & (q != 0), ratio((a * q - p * b) * F.lit(100).cast(_WHOLE), b * q))
