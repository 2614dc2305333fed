"""Numeric expressions with exact rounding and explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer columns and round half away from zero. Division by zero returns null.

    Decimal division avoids floating-point rounding errors: as a double, 201 / 200 is slightly less than 1.005.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, scale).cast("double")
