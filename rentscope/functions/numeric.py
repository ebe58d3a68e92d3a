"""Missing values, rounding and exact means.

Monetary values are rounded half-up in decimal arithmetic, matching SQL ``NUMERIC`` columns. Rates
and percentages are rounded half-even to avoid upward bias from repeated rounding.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_DECIMAL = DecimalType(38, 18)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. Uses a range check for Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``low..high``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_decimal(value: Column | str, decimal_type: DecimalType) -> Column:
    """Cast to ``decimal_type``, rounding half-up. Non-finite or overflowing values become null."""
    return as_column(value).try_cast(decimal_type)


def overflows(value: Column | str, decimal_type: DecimalType) -> Column:
    """Check whether a double overflows ``decimal_type`` after rounding; null for null and NaN."""
    half_step = Decimal(5).scaleb(-decimal_type.scale - 1)
    limit = Decimal(10) ** (decimal_type.precision - decimal_type.scale) - half_step
    return F.abs(nan_to_null(value)) >= float(limit)


def round_half_even(value: Column | str, places: int) -> Column:
    """Scale, round half-even and scale back, all in double arithmetic to match NumPy."""
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale


def mean_half_up(value: Column | str, decimal_type: DecimalType) -> Column:
    """Aggregate a decimal column to its exact mean, rounded half-up to ``decimal_type``.

    ``avg`` would round twice, first to six places, wrongly rounding up some means just below a tie.
    """
    return F.try_divide(F.sum(value), F.count(value)).cast(decimal_type)


def mean_half_even(value: Column | str, places: int) -> Column:
    """Aggregate numbers or numeric strings to their decimal mean, rounded half-even, as a double.

    Summing decimals makes ties exact and the result independent of row order. A group that
    overflows the decimal type has no fraction to round and falls back to double arithmetic.
    """
    value = as_column(value)
    decimal_value = value.try_cast(_WIDE_DECIMAL)
    exact_mean = F.when(
        F.count(decimal_value) == F.count(value),
        F.try_divide(F.try_sum(decimal_value), F.count(value)),
    )
    return F.coalesce(
        F.bround(exact_mean, places).cast("double"), F.avg(value.cast("double"))
    )
