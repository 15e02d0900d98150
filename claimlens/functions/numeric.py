"""Exact ratio rounding and currency text, as native column expressions.

Reports round ratios of sums to two places with halves away from zero.
Dividing first and rounding afterwards is not exact: a double quotient such as
201/200 = 1.005 is stored as 1.00499..., and a decimal quotient is itself
rounded to six places before the final rounding.  ``rounded_ratio`` instead
works on exact integers: with ``N = |n| * 10**places`` and ``D = |d|`` the
rounded value is ``floor((2N + D) / 2D)``, computed with decimal remainders so
that no intermediate result is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _integer_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative decimal integers, without rounding."""
    return ((a - a % b) / b).cast(_WHOLE)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int = 2,
    scale: int = 0,
) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs must be integers or decimals with at most ``scale`` fractional
    digits (``scale=2`` for money).  The result is NULL when either input is
    NULL or the denominator is zero.
    """
    n = _as_column(numerator)
    d = _as_column(denominator)
    factor = 10**scale
    n_int = (n.cast(T.DecimalType(38, scale)) * F.lit(factor)).cast(_WHOLE)
    d_int = (F.when(d != 0, d).cast(T.DecimalType(38, scale)) * F.lit(factor)).cast(_WHOLE)
    big_n = F.abs(n_int) * F.lit(10**places).cast(_WHOLE)
    big_d = F.abs(d_int)
    units = _integer_div(big_n * 2 + big_d, big_d * 2)
    sign = F.signum(n_int) * F.signum(d_int)
    return (units.cast(T.DoubleType()) * sign / F.lit(float(10**places))).cast(T.DoubleType())


def rounded_percent(part: Column | str, whole: Column | str, places: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero, as a double."""
    return rounded_ratio(_as_column(part) * F.lit(100), whole, places=places, scale=scale)


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round a double or decimal half away from zero, returned as a double.

    For doubles this rounds the shortest decimal text of the value, which is
    what a reader sees; use :func:`rounded_ratio` where the value is a ratio
    of exact numbers.
    """
    return F.round(_as_column(value), places).cast(T.DoubleType())


def money_text(amount: Column | str) -> Column:
    """Currency text such as ``$1,234,567.80`` or ``-$5.00``; NULL stays NULL.

    The amount is rounded half away from zero on its exact decimal value
    before formatting, so the formatter never has to round.
    """
    value = F.round(_as_column(amount).cast(T.DecimalType(38, 2)), 2)
    text = F.format_number(F.abs(value), 2)
    return F.when(value < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))


def exact_mean_above(
    group_sum: Column, group_count: Column, total_sum: Column, total_count: Column
) -> Column:
    """Whether ``group_sum / group_count > total_sum / total_count``, exactly.

    Compares the cross products as 38-digit integers instead of two rounded
    quotients, so a group whose mean equals the overall mean is never kept.
    """
    lhs = group_sum.cast(_WHOLE) * total_count.cast(_WHOLE)
    rhs = total_sum.cast(_WHOLE) * group_count.cast(_WHOLE)
    return (group_count > 0) & (total_count > 0) & (lhs > rhs)


#: Parts of one in which ``rate_units`` counts.
RATE_SCALE = 10**10


def rate_units(rate: Column) -> Column:
    """A rate as a whole number of 1 / RATE_SCALE parts, off by half a part at most.

    Sums of such numbers don't depend on the order of the rows.
    """
    return F.round(rate * F.lit(float(RATE_SCALE))).cast("decimal(20,0)")
