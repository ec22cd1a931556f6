"""Money arithmetic. The warehouse uses exact decimals and rounds half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, try_mod, when

from tillhouse.functions.columns import ColumnOrName, as_column, or_default

MONEY_TYPE = "decimal(22,2)"
PRICE_TYPE = "decimal(12,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``, rounding to two decimal places."""
    return as_column(amount).cast(MONEY_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, returning 0 if there are none."""
    return to_money(or_default(F.sum(amount), 0))


def round_like_pos(amount: Column) -> Column:
    """Round a double to cents as the POS does: multiply by 100 in binary floating point, then round half to even."""
    return to_money(rint(amount * 100) / 100)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts or counts, correctly rounded to two decimal places; null if the denominator is 0.

    Spark reduces the scale to as low as six when dividing high-precision decimals, so double rounding can be off by a
    cent. Subtracting the remainder first gives an exact three-decimal quotient, which rounds to the correct cent.
    """
    dividend, divisor = (
        as_column(operand).cast("decimal(30,2)") for operand in (numerator, denominator)
    )
    remainder = try_mod(dividend, divisor * Decimal("0.001"))
    return to_money(try_divide(dividend - remainder, divisor))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole`` to two decimal places, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100, whole)


def margin_percent(profit: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return profit as a percentage of revenue; 0 unless revenue is positive."""
    return when(as_column(revenue) > 0, percent(profit, revenue)).otherwise(0)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null unless ``previous`` is positive."""
    base = as_column(previous)
    return when(base > 0, percent(as_column(current) - base, base))
