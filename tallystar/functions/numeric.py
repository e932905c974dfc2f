"""Numeric column expressions that return null for undefined results, regardless of the session's ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def optimizer_barrier(value: ColumnOrName) -> Column:
    """Wrap `value` in a generator so the optimizer cannot inline it. Use at most once per projection.

    Spark recursively inlines a derived column's expression into the filters and join keys that reference it, which
    can multiply the expression size at each step. Inlining stops at a generator's output.
    """
    return F.explode(F.array(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    value = column(value)
    # Spark orders NaN above infinity. Unlike isnan, plain comparisons can be pushed down to the Parquet reader.
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(column(numerator).cast("double"), denominator)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of a monetary column."""
    return F.sum(amount).cast(MONEY_TOTAL)


def percent(part: ColumnOrName, whole: ColumnOrName, precision: int = 5) -> Column:
    """Return ``100 * part / whole`` for counts or money as ``decimal(precision, 2)``, rounding half away from zero.

    Returns null if `whole` is zero or the result overflows. Dividing wide decimals would round twice, at the
    sixth decimal place and again at the second, so the quotient is truncated at the third place instead.
    """
    part = column(part).cast("decimal(30,2)")
    whole = column(whole).cast("decimal(30,2)")
    thousandths = F.call_function("div", part * 100_000, whole).cast("decimal(20,0)")
    in_range = F.abs(safe_divide(part, whole)) < 10.0 ** (precision - 3)
    return F.when(
        in_range, F.round(thousandths / 1000, 2).try_cast(f"decimal({precision},2)")
    )


def compare_fractions(
    top_a: ColumnOrName,
    bottom_a: ColumnOrName,
    top_b: ColumnOrName,
    bottom_b: ColumnOrName,
) -> Column:
    """Return the exact sign of ``top_a / bottom_a - top_b / bottom_b`` for integers with positive denominators."""
    left = column(top_a).cast("decimal(19,0)") * column(bottom_b)
    right = column(top_b).cast("decimal(19,0)") * column(bottom_a)
    return F.signum(left - right).cast("int")


def is_at_most_fraction(
    part: ColumnOrName, fraction: Fraction, whole: ColumnOrName
) -> Column:
    """Check whether ``part <= fraction * whole``, comparing finite doubles by their decimal representation.

    For example, 80.08 is exactly 4/5 of 100.1. Values that cannot be cast to decimal losslessly are compared as
    doubles.
    """
    doubles = column(part), column(whole)
    decimals = [value.try_cast("decimal(30,12)") for value in doubles]
    is_lossless = (decimals[0].cast("double") == doubles[0]) & (
        decimals[1].cast("double") == doubles[1]
    )
    exact = decimals[0] * fraction.denominator <= decimals[1] * fraction.numerator
    return F.when(is_lossless, exact).otherwise(
        doubles[0] / fraction.numerator <= doubles[1] / fraction.denominator
    )


def clamp(
    value: ColumnOrName,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clamp `value` to optional lower and upper bounds. Unlike `greatest` and `least`, this preserves nulls."""
    clamped = value = column(value)
    if low is not None:
        clamped = F.greatest(clamped, F.lit(low))
    if high is not None:
        clamped = F.least(clamped, F.lit(high))
    return F.when(value.isNotNull(), clamped)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: return whether a group has at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def population_variance(value: ColumnOrName) -> Column:
    """Aggregate function: return the population variance (divisor n), which is exactly 0 for a constant group."""
    return F.when(~has_multiple_values(value), 0.0).otherwise(F.var_pop(value))


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at `x` using Horner's method, with `coefficients` in ascending order of degree."""
    result = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result
