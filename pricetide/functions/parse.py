"""Strict parsing of the text fields of published price and lookup files.

Spark's own casts are more lenient than the publishing rules (they accept
leading zeros in codes, 'NaN' and '1d' as numbers, '2026-8-3' as a date), so
each parser first checks the shape of the trimmed text with a regular
expression and only then casts with a try_ cast. Nothing leaves the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.text import clean

# An optional sign and digits without leading zeros; 0 and negatives parse.
INTEGER_PATTERN = r"^[+-]?(0|[1-9][0-9]*)$"

# A finite decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Prices as they are usually written: they fit DECIMAL(8,2) without rounding.
PLAIN_PRICE_PATTERN = r"^[0-9]{1,6}(\.[0-9]{1,2})?$"

# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A month written yyyy-MM.
PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}$"

# Largest price a published line may carry, tested before rounding.
MAX_PRICE = Decimal("999999.99")


def strict_integer(col: Column | str) -> Column:
    """BIGINT of a trimmed integer text, NULL when the text is not one."""
    t = clean(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal(col: Column | str) -> Column:
    """Exact DECIMAL(38,18) of a trimmed finite number, NULL otherwise."""
    t = clean(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))


def strict_price(col: Column | str) -> Column:
    """Price as DECIMAL(8,2): a finite number > 0 and <= 999999.99 before
    rounding, rounded half away from zero to cents; NULL when invalid. Plain
    prices are cast at once, which takes less time than exact arithmetic."""
    t = clean(col)
    plain = F.nullif(t.try_cast("decimal(8,2)"), F.lit(Decimal("0.00")).cast("decimal(8,2)"))
    d = strict_decimal(col)
    ok = (d > F.lit(0)) & (d <= F.lit(MAX_PRICE))
    return F.when(t.rlike(PLAIN_PRICE_PATTERN), plain).when(ok, F.round(d, 2).cast("decimal(8,2)"))


def strict_date(col: Column | str) -> Column:
    """DATE of a trimmed yyyy-MM-dd text naming a real calendar day."""
    t = clean(col)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def period_of(date_col: Column | str) -> Column:
    """The yyyy-MM month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")
