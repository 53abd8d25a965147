"""Exact money arithmetic.

Amounts are decimals; products of a quantity and a unit price are computed without losing a
digit (whole and fractional part of the price are multiplied apart), sums stay decimal, and
rounding is half away from zero, applied once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.text import _col


def to_decimal9(c: Column | str) -> Column:
    """A number as decimal(38,9), rounded to 9 places; NULL if it has more than 29 whole digits."""
    return _col(c).try_cast("decimal(38,9)")


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit price, exact to 9 places, as decimal(38,9).

    NULL when either factor is NULL or the amount has more than 28 whole digits.
    """
    units, price = _col(quantity).try_cast("decimal(19,0)"), to_decimal9(unit_price)
    fraction = price % F.lit(1)
    whole = (price - fraction).try_cast("decimal(29,0)")
    return F.try_multiply(units, whole).try_cast("decimal(37,9)") + units * fraction.try_cast("decimal(9,9)")


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round a decimal half away from zero, typed decimal(38, places)."""
    return F.round(_col(c), places).cast(f"decimal(38,{places})")


def safe_ratio(numerator: Column | str, denominator: Column | str, places: int = 2,
               percent: bool = False) -> Column:
    """numerator / denominator (times 100 for a percentage), rounded half away from zero.

    NULL for a zero or NULL divisor.  Operands divide as given (doubles as doubles); for an
    exact decimal quotient use ``decimal_ratio``.
    """
    num, den = _col(numerator), _col(denominator)
    ratio = F.try_divide(num, den)
    if percent:
        ratio = ratio * F.lit(100)
    return F.round(ratio, places)


def decimal_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """Exact decimal numerator / integer denominator, rounded half away from zero."""
    num, den = _col(numerator), _col(denominator).cast("decimal(19,0)")
    kind = f"decimal(38,{places})"
    return F.coalesce(F.round(F.try_divide(num.try_cast("decimal(38,18)"), den), places).try_cast(kind),
                      F.round(F.try_divide(num, den), places).try_cast(kind))
