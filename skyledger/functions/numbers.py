"""Numeric conversions for display and comparison."""

from pyspark.sql import Column


def round_to_two_decimals(value: Column) -> Column:
    """Round a double's shortest decimal representation to two places, with ties away from zero.

    For example, 1.005 rounds to 1.01 even though its binary value is slightly below 1.005.
    Values that do not fit DECIMAL(18,2) become null.
    """
    return value.try_cast("decimal(18,2)")
