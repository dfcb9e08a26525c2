"""Exact money arithmetic and display formats as native column expressions.

Ratios of money (percent used, percent complete, savings rate) are rounded half
away from zero on the exact rational value, computed in integer cents, so no
intermediate decimal or binary rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(30,0)"


def cents(c: Column) -> Column:
    """Money (scale 2) as an integral decimal number of cents."""
    return (c * 100).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    # Exact floor division of a non-negative integer by a positive one:
    # a - (a mod b) is a multiple of b, so the decimal quotient is integral.
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer; NULL when ``den`` is 0.

    Both arguments must be integral. Uses ``round(|n| / |d|) =
    floor((2|n| + |d|) / (2|d|))`` and restores the sign.
    """
    n, d = num.cast(_INT), den.cast(_INT)
    mag = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (mag * sign.cast("int")).cast(_INT))


def ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``num / den * factor`` for money columns, rounded half away from zero.

    Returns ``decimal(10, scale)``; NULL when ``den`` is 0, either side is NULL, or
    the ratio has more digits than the type holds.
    ``factor=100`` gives a percentage.
    """
    q = round_div(cents(num) * (factor * 10**scale), cents(den))
    return (q / F.lit(10**scale)).try_cast(f"decimal(10,{scale})") if scale else q.try_cast("decimal(10,0)")


def pct(num: Column, den: Column, scale: int) -> Column:
    """Percentage ``num / den * 100`` rounded half away from zero to ``scale`` places."""
    return ratio(num, den, scale, factor=100)


def money_text(c: Column) -> Column:
    """``$1,234.50`` with comma thousands separators; a negative reads ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


def plain_money(c: Column) -> Column:
    """Money with 2 decimals and no thousands separators (``1234.50``)."""
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def percent_text(c: Column, scale: int = 1) -> Column:
    """``12.5%``: the value rounded half away from zero to ``scale`` places, then ``%``."""
    return F.concat(F.round(c, scale).cast(f"decimal(38,{scale})").cast("string"), F.lit("%"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's decimal rounding mode)."""
    return F.round(c, scale)
