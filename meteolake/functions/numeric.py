"""Rounding and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal type for sums and means of measures.  Summing decimals is
# associative, so totals do not depend on how rows are split into tasks.
MEASURE_DECIMAL = "decimal(18,6)"
#: The type of a sum of such values.
SUM_DECIMAL = T.DecimalType(28, 6)


def as_decimal(col: Column) -> Column:
    return col.cast(MEASURE_DECIMAL)


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, as a double.

    Feed it a decimal (see :func:`as_decimal`) for an exact result.
    """
    return F.round(col, places).cast("double")


def round_half_even_binary(col: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, exact binary ties to even.

    This is how Python's ``round`` treats a float: the decision is made on the
    exact binary value, so 2.675 (stored a little below) becomes 2.67.  Java's
    ``DecimalFormat`` behind ``format_number`` works the same way.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", col, F.lit(pattern)).cast("double")


def midrange(high: Column | str = "max_temp_c", low: Column | str = "min_temp_c") -> Column:
    """Daily mean temperature as half the sum of maximum and minimum."""
    return (_c(high) + _c(low)) / F.lit(2.0)


def zero_fill(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))


def seconds_to_hours(seconds: Column) -> Column:
    """Sunshine seconds to hours with two decimals, binary ties to even."""
    return round_half_even_binary(seconds / F.lit(3600.0), 2)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
