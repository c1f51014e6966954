"""Numeric helpers for null, NaN and infinity checks and exact integer arithmetic."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# exp(x) neither overflows nor underflows a double for abs(x) <= MAX_LOG.
MAX_LOG = 700.0


def is_number(column: str) -> Column:
    """Check whether a value is neither null nor NaN; never null."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def is_positive_finite(column: str) -> Column:
    """Check whether a value is positive and finite. NaN fails because Spark orders it above infinity."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), F.col(column))


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute ``ln(numerator / denominator)`` for positive values, even if the ratio over- or underflows."""
    direct_log = F.log(numerator / denominator)
    return F.when(F.abs(direct_log) < MAX_LOG, direct_log).otherwise(
        F.log(numerator) - F.log(denominator)
    )


def clamp(value: Column, bound: float) -> Column:
    """Clamp a value to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def stable_sum(column: str) -> Column:
    """Sum USD amounts so that floating-point rounding does not depend on row order.

    Each amount is split into two multiples of powers of two, which sum exactly, and a negligible
    residual. The same amounts therefore produce equal sums, which rankings need to detect ties.
    """
    high_part = F.rint(F.col(column) * 2.0**6) / 2.0**6
    low_part = F.rint((F.col(column) - high_part) * 2.0**36) / 2.0**36
    return F.sum(high_part) + (
        F.sum(low_part) + F.sum(F.col(column) - high_part - low_part)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Compute ``ceil(dividend / divisor)`` for a non-negative count using integer arithmetic."""
    return integer_divide(dividend + (divisor - 1), divisor)


def quantile_rank(count: str, fraction: Fraction) -> Column:
    """Return the ascending rank ``max(1, ceil(count * fraction))`` for a SQL expression ``count``.

    The quotient and remainder are multiplied separately to avoid overflow.
    """
    numerator, denominator = fraction.as_integer_ratio()
    remainder_sql = f"(({count}) % {denominator} * {numerator} + {denominator - 1}) DIV {denominator}"
    return F.expr(
        f"greatest(({count}) DIV {denominator} * {numerator} + {remainder_sql}, 1)"
    )
