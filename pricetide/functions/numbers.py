"""Exact arithmetic for averages, percentages and display numbers.

Prices are decimals with 2 places and rollup averages decimals with 4 places,
so every derived figure can be computed from whole numbers of the smallest
unit and rounded half away from zero with integer division. That keeps the
results identical on every executor and independent of floating point
rounding, and it never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def div_round(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number (BIGINT).

    Both arguments are whole numbers; NULL when den is NULL or not positive.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    magnitude = F.call_function("div", (F.abs(n) * 2 + d).cast(WIDE), (d * 2).cast(WIDE))
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def mean_units(total: Column, count: Column) -> Column:
    """total / count in 10^-4 units, rounded half away from zero (BIGINT), for a
    DECIMAL(18,2) total. Whole cents and what is left of them are divided apart, so
    that BIGINT arithmetic, which is much faster than wide decimals, can't overflow."""
    cents = F.abs((total * 100).cast("bigint"))
    whole, left = F.call_function("div", cents, count), cents % count
    size = whole * 100 + F.call_function("div", left * 200 + count, count * 2)
    return F.when(total < 0, -size).otherwise(size)


def units(col: Column | str, scale: int) -> Column:
    """A decimal value as a whole number of 10^-scale units (DECIMAL(38,0))."""
    return (_c(col) * F.lit(10**scale)).cast(WIDE)


def from_units(q: Column, scale: int) -> Column:
    """Whole units of 10^-scale back to a DOUBLE (correctly rounded)."""
    return q.cast("double") / F.lit(float(10**scale))


def units_to_decimal(q: Column, scale: int, precision: int = 38) -> Column:
    """Whole units of 10^-scale back to an exact DECIMAL(precision, scale)."""
    return (q.cast(WIDE) / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def weighted_units(avg_col: Column | str, n_col: Column | str) -> Column:
    """Aggregate: sum(avg * n) in 10^-4 units of a DECIMAL(10,4) average."""
    return F.sum(units(avg_col, 4) * _c(n_col).cast(WIDE))


def weighted_average(avg_col: Column | str, n_col: Column | str) -> Column:
    """Aggregate: sample-weighted mean sum(avg*n)/sum(n) of 4-place averages,
    rounded half up to 4 places and returned as DOUBLE; NULL when sum(n) is 0."""
    return from_units(div_round(weighted_units(avg_col, n_col), F.sum(_c(n_col))), 4)


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` places, as DOUBLE."""
    return from_units(div_round(num.cast(WIDE) * F.lit(10**scale), den), scale)


def thousands(value: Column, places: int) -> Column:
    """Text of an exact decimal with comma thousands separators.

    The value must already carry exactly `places` decimals (format_number
    itself rounds half to even, so it is only given exact values).
    """
    return F.format_number(value, places)
