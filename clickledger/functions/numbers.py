"""Column expressions for sums, ratios and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def is_finite(value: Column | str) -> Column:
    """Return true where ``value`` is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def sum_excluding(value: Column, excluded: Column) -> Column:
    """Compute ``sum_or_zero(value)`` without the one term selected by the aggregate ``excluded``.

    Selecting and summing in one aggregation avoids a join. Infinities cannot be subtracted from
    a sum, so they are counted instead. Spark orders NaN above infinity, so NaN counts as both
    positive and negative infinity.
    """
    finite_sum = sum_or_zero(F.when(is_finite(value), value)) - or_zero(
        F.when(is_finite(excluded), excluded)
    )

    def sum_infinities(sign: int) -> Column:
        excluded_count = or_zero((sign * excluded >= math.inf).cast("int"))
        return or_zero(
            F.when(
                F.count_if(sign * value >= math.inf) > excluded_count, sign * math.inf
            )
        )

    return finite_sum + sum_infinities(1) + sum_infinities(-1)


def round_cents(amount: Column | str) -> Column:
    """Round ``amount`` to cents to remove floating-point noise caused by summation order."""
    return F.round(amount, 2)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator, denominator) * 100


def conversion_rate(conversions: Column | str, total: Column | str) -> Column:
    """Return the conversion percentage, rounded half-even to one decimal as on the dashboard."""
    # ``bround`` would see 17 of 2000 as 0.8500000000000001 and miss the tie.
    return F.rint(percent(conversions, total) * 10) / 10


def log_scale(value: Column | str) -> Column:
    """Apply ``ln(1 + value)`` to a heavy-tailed metric; negative, null and non-finite map to 0."""
    clipped = F.greatest(value, F.lit(0.0))
    return F.when(is_finite(clipped), F.log1p(clipped)).otherwise(0.0)
