"""Exact sums and means of decimal measures, rounded half up to two places.

Money and measurements arrive as doubles holding short decimals.  Summing
doubles makes half-cent ties depend on floating-point error, and Spark's
decimal division keeps only six fractional digits before a second rounding.
Both are avoided here: values are summed as decimals of a fixed scale, and the
mean is rounded with integer arithmetic on the exact sum and the count.  The
aggregation buffers stay a decimal and a long, so partial (map-side)
aggregation still applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fractional digits kept for money (two-place amounts).
MONEY_SCALE = 2
# Fractional digits kept for measurements such as speed and tons.
MEASURE_SCALE = 6
# Places of the rounded results.
RESULT_PLACES = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_value(c: Column | str) -> Column:
    """Whether there is a number to sum: neither NULL nor NaN."""
    return _col(c).isNotNull() & ~F.isnan(_col(c).cast("double"))


def value_count(c: Column | str) -> Column:
    """Aggregate: how many values :func:`exact_sum` adds up."""
    return F.count_if(is_value(c))


def as_decimal(c: Column | str, scale: int) -> Column:
    """A numeric value as ``decimal(28, scale)``; NULL when it does not fit."""
    return _col(c).try_cast(DecimalType(28, scale))


def exact_sum(c: Column | str, scale: int) -> Column:
    """Aggregate: exact sum of the values, NULL when there are none.

    A value too large for the decimal type makes the sum of its own group NULL;
    it neither ends the job nor drops out of the sum unnoticed.
    """
    value = as_decimal(c, scale)
    return F.when(F.count_if(is_value(c) & value.isNull()) == 0, F.try_sum(value))


def sum_of_sums(c: Column | str) -> Column:
    """Aggregate: exact total of partial sums from :func:`exact_sum`, NULL if one of them is."""
    return F.when(F.count_if(_col(c).isNull()) == 0, F.try_sum(_col(c)))


def _units(total: Column, scale: int) -> Column:
    """An exact decimal total as an integral count of 10^-scale units."""
    return (total * F.lit(10**scale)).cast(DecimalType(38, 0))


def _half_up_quotient(numerator: Column, divisor: Column) -> Column:
    """round_half_up(numerator / divisor) for integral values, divisor > 0."""
    two = F.lit(2)
    top = (F.abs(numerator) * two + divisor).cast(DecimalType(38, 0))
    bottom = (divisor * two).cast(DecimalType(38, 0))
    # Subtracting the remainder first makes the decimal division exact, so no
    # intermediate rounding can push the quotient over an integer.
    whole = ((top - top % bottom) / bottom).cast(DecimalType(38, 0))
    return F.when(numerator < 0, -whole).otherwise(whole)


def rounded(total: Column, count: Column | None, scale: int) -> Column:
    """``round_half_up(total / count, 2)`` as a double, computed exactly.

    ``total`` is an exact decimal sum at ``scale`` (from :func:`exact_sum`);
    ``count`` the number of summed values, or None for the total itself.
    NULL when the total is NULL or the count is zero.
    """
    units = _units(total, scale)
    lift = 10 ** max(0, RESULT_PLACES - scale)
    drop = 10 ** max(0, scale - RESULT_PLACES)
    numerator = units * F.lit(lift) if lift != 1 else units
    divisor = F.lit(drop).cast("long") if count is None else count.cast("long") * F.lit(drop)
    hundredths = _half_up_quotient(numerator, divisor)
    result = hundredths.cast("double") / F.lit(float(10**RESULT_PLACES))
    if count is None:
        return F.when(total.isNotNull(), result)
    return F.when(total.isNotNull() & (count > 0), result)


def rounded_sum(c: Column | str, scale: int) -> Column:
    """Aggregate: exact sum rounded half up to two places, as a double."""
    return rounded(exact_sum(c, scale), None, scale)


def rounded_mean(c: Column | str, scale: int) -> Column:
    """Aggregate: exact mean of the values rounded half up, as a double."""
    return rounded(exact_sum(c, scale), value_count(c), scale)


def sql_rounded(total: str, count: str | None, scale: int) -> str:
    """The SQL text of :func:`rounded`, for SQL statements of results in DuckDB.

    ``total`` is a SQL expression for an exact decimal sum at ``scale``;
    ``count`` the SQL expression of the count, or None.
    """
    units = f"CAST(({total}) * {10**scale} AS HUGEINT)"
    lift = 10 ** max(0, RESULT_PLACES - scale)
    drop = 10 ** max(0, scale - RESULT_PLACES)
    divisor = f"{drop}" if count is None else f"(CAST(({count}) AS HUGEINT) * {drop})"
    guard = f"({total}) IS NULL" if count is None else f"({total}) IS NULL OR ({count}) = 0"
    return (
        f"(CASE WHEN {guard} THEN NULL ELSE "
        f"CAST(sign({units}) * ((2 * abs({units}) * {lift} + {divisor}) // (2 * {divisor})) AS DOUBLE)"
        f" / {10**RESULT_PLACES} END)"
    )
