"""Exact decimal arithmetic with half-up rounding (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tallywatt.schemas import PENCE_DECIMAL, POUNDS_DECIMAL


def calculate_cost(rate: Column, consumption: Column) -> Column:
    """Return the cost in pence of ``consumption`` kWh at ``rate``, to 4 decimal places."""
    return (rate * consumption).cast(PENCE_DECIMAL)


def pence_to_pounds(pence: Column) -> Column:
    """Convert pence to pounds without rounding."""
    return (pence * lit(Decimal("0.01"))).cast(POUNDS_DECIMAL)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded once to ``scale`` decimal places, or null if the denominator is 0.

    Dividing high-precision decimals rounds to as few as 6 places, so rounding that result risks a double-rounding error.
    Truncating the quotient at one extra decimal place keeps enough precision to round correctly.
    """
    scaled_quotient = call_function(
        "div", numerator * 10 ** (scale + 1), when(denominator != 0, denominator)
    )
    return F.round(scaled_quotient * lit(Decimal(1).scaleb(-scale - 1)), scale)


def sum_or_zero(column: Column | str, result_type: str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0)).cast(result_type)
