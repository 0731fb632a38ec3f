"""Arithmetic helpers for monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENT = Decimal("0.01")


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers and round down, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers and round up."""
    return floor_divide(dividend + (divisor - 1), divisor)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative numbers and round half up to two decimal places. Null if the divisor is 0.

    Spark's decimal division already rounds, and double rounding can be off by a cent.
    """
    return F.when(
        divisor != 0, floor_divide(dividend * 200 + divisor, divisor * 2) * F.lit(CENT)
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding. Null if ``divisor`` is 0."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the last step before returning a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
