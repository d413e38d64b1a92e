"""Numeric helpers: NaN handling, unit conversion and half-to-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; NULL stays NULL. Spark compares NaN as greater than
    every number, so thresholds must never see one."""
    return F.when(~F.isnan(c), c)


def round_to(c: Column, digits: int) -> Column:
    """Round half to even on the double ``c * 10**digits``.

    ``rint`` rounds the scaled double the way NumPy and ``round_even`` in other
    SQL engines do; Spark's ``round``/``bround`` work on decimals and disagree
    on ties."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def r2(c: Column) -> Column:
    """Two-decimal rounding used for temperatures and their difference."""
    return round_to(c, 2)


def to_celsius(kelvin: Column) -> Column:
    """Kelvin to Celsius, unrounded; NaN becomes NULL."""
    return nan_to_null(kelvin) - F.lit(KELVIN_OFFSET)



def as_double(c: Column) -> Column:
    """Double from text or number; NULL when it does not parse, and NaN becomes NULL.
    A plain cast under ANSI mode would fail the whole job on one bad value."""
    return nan_to_null(c.try_cast("double"))


def as_long(c: Column) -> Column:
    """Integer from text or number, truncated toward zero (2.7 gives 2, -2.7
    gives -2); NULL when it does not parse or is out of range."""
    d = as_double(c)
    inside = F.abs(d) < F.lit(2.0**63)  # beyond, floor and ceil stop at the largest long
    whole = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.coalesce(c.try_cast("bigint"), F.when(inside, whole).try_cast("bigint"))
