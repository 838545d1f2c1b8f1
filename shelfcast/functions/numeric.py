"""Exact arithmetic helpers shared by every operator.

Sums of doubles depend on row order, so a rounding tie, a ceiling or a class
boundary could flip between runs or partition counts. Money is therefore summed
as whole cents and unit sales as longs, and means of integers are rounded from
the exact integer ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(x) -> Column:
    """Accept a Column, a column name or a plain number."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def to_cents(amount: Column) -> Column:
    """A 2-decimal money amount held in a double, as an exact long number of cents (halves away from zero).

    ROUND would turn every double into text and a decimal, which costs more than all else that a daily row needs.
    """
    scaled = amount * F.lit(100.0)
    return F.when(scaled < 0, -F.floor(F.lit(0.5) - scaled)).otherwise(F.floor(scaled + F.lit(0.5))).cast("long")


def price_ticks(price: Column) -> Column:
    """A price as a whole number of ten-thousandths; to be taken once per price, as the decimal in it is slow."""
    return (price.cast("decimal(12,4)") * F.lit(10_000)).cast("long")


def ticks_cents(units: Column, ticks: Column) -> Column:
    """units x price rounded to whole cents, halves away from zero, in 64-bit integers; the price as ``price_ticks``."""
    amount = units.cast("long") * ticks
    size = F.abs(amount) + F.lit(50)
    return (F.signum(amount) * ((size - size % 100) / F.lit(100))).cast("long")


def money_cents(units: Column, price: Column) -> Column:
    """units x price rounded to whole cents, halves away from zero; exact for prices to 4 decimals."""
    return ticks_cents(units, price_ticks(price))


def cents_to_dollars(cents: Column) -> Column:
    return cents.cast("double") / F.lit(100.0)


def div_round(num: Column, den: Column, digits: int = 0) -> Column:
    """Exact num / den for integer columns, rounded half away from zero to ``digits`` decimals.

    Computed in 38-digit decimals, so large sums do not overflow. NULL when den
    is 0 or either side is NULL.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)") * F.lit(scale).cast("decimal(20,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.when(d != 0, F.abs(d) * F.lit(2))
    q = (a - a % b) / b
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(scale))).cast("double")


def round_half_up(x: Column, digits: int) -> Column:
    """Round a double half away from zero (Spark's ROUND semantics)."""
    return F.round(x, digits)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sample_std_from_sums(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact count, sum and sum of squares.

    Integer sums make the result independent of row order; NULL under two values.
    """
    n_d = n.cast("double")
    num = n.cast("decimal(38,0)") * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    var = num.cast("double") / (n_d * (n_d - F.lit(1.0)))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def sample_var_from_sums(n: Column, s1: Column, s2: Column) -> Column:
    n_d = n.cast("double")
    num = n.cast("decimal(38,0)") * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    return F.when(n >= 2, F.greatest(num.cast("double") / (n_d * (n_d - F.lit(1.0))), F.lit(0.0)))


def int_moments(x: Column, prefix: str) -> list[Column]:
    """Aggregates n, sum and sum of squares of an integer column, for exact moments."""
    xl = x.cast("long")
    return [
        F.count(xl).alias(f"{prefix}_n"),
        F.sum(xl).alias(f"{prefix}_s1"),
        F.sum(xl * xl).alias(f"{prefix}_s2"),
    ]


def div_round_small(num: Column, den: Column, digits: int = 0) -> Column:
    """``div_round`` in 64-bit integers, for per-row values with a known small bound.

    Used on row-level window frames (a few dozen SMALLINT sales, or a price in
    cents times a row count), where 38-digit decimals would cost most of the
    query; the result is identical while |num| * 10^digits stays below 2^62.
    """
    scale = 10 ** digits
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    a = F.abs(n) * 2 + F.abs(d)
    b = F.when(d != 0, F.abs(d) * 2)
    q = (a - a % b).cast("double") / b.cast("double")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return signed / F.lit(float(scale))


def sample_std_small(n: Column, s1: Column, s2: Column) -> Column:
    """``sample_std_from_sums`` in 64-bit integers, for window frames of small integers."""
    nl = n.cast("long")
    num = nl * s2.cast("long") - s1.cast("long") * s1.cast("long")
    n_d = n.cast("double")
    var = num.cast("double") / (n_d * (n_d - F.lit(1.0)))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
