"""Arithmetic helpers that handle negative values, nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity; Spark's ``div`` rounds towards zero."""
    value = as_column(value).cast("long")
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
