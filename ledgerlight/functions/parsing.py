"""Parsers for raw feed strings. Surrounding whitespace is ignored, and invalid input yields null instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.text import WHITE_SPACE, strip
from ledgerlight.schema import MONEY

# Spark's casts alone are too lenient: they accept 'NaN', '1d', non-ASCII digits and partial dates.
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_DECIMAL = r"\A[0-9]++\.?[0-9]*+\z"
_PLAIN_INTEGER = r"\A[0-9]++\z"
_PLAIN_DATE = r"\A[0-9][0-9]/[0-9][0-9]/[1-9][0-9][0-9][0-9]\z"
_PADDING = f"[{WHITE_SPACE}]*+"
_MONTH_DAY_YEAR = (
    r"\A" + _PADDING + "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})" + _PADDING + r"\z"
)


def parse_amount(raw: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents. Null if the magnitude is 1e16 or more."""
    slow_path = _parse_number(raw, lambda number: number.try_cast(MONEY))
    return F.when(raw.rlike(_PLAIN_DECIMAL), raw.try_cast(MONEY)).otherwise(slow_path)


def parse_integer(raw: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero. Null on 64-bit overflow."""
    return F.when(raw.rlike(_PLAIN_INTEGER), raw.try_cast("bigint")).otherwise(
        _parse_number(raw, _truncate)
    )


def parse_date(raw: Column) -> Column:
    """Parse a month/day/year date with a four-digit year."""
    fast_path = F.concat_ws("-", raw.substr(7, 4), raw.substr(1, 2), raw.substr(4, 2))
    slow_path = F.regexp_replace(raw, _MONTH_DAY_YEAR, "$3-$1-$2")
    return (
        F.when(raw.rlike(_PLAIN_DATE), fast_path)
        .when(raw.rlike(_MONTH_DAY_YEAR), slow_path)
        .try_cast("date")
    )


def _parse_number(raw: Column, convert: Callable[[Column], Column]) -> Column:
    """Parse a number that may have padding, a sign or an exponent (the slow path)."""

    def parse(text: Column) -> Column:
        # Handle extreme exponents in floating point: exact arithmetic on '1e-999999999' would hang.
        magnitude = F.abs(text.try_cast("double"))
        return F.when(
            text.rlike(_NUMBER),
            F.when(magnitude < 1e-3, 0).when(magnitude < 1e19, convert(text)),
        )

    return F.transform(F.array(strip(raw)), parse)[0]


def _truncate(number: Column) -> Column:
    """Truncate to a bigint using string operations, because a decimal cast would round a long '2.99...9' up."""
    mantissa = F.regexp_replace(number, "[eE].*", "")
    exponent = F.coalesce(
        F.substr(number, F.length(mantissa) + 2).try_cast("int"), F.lit(0)
    )
    integer_length = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    integer_part = F.concat(
        F.rpad(F.replace(mantissa, F.lit(".")), integer_length, "0"), F.lit(".0")
    )
    return integer_part.try_cast("decimal(20,0)").try_cast("bigint")
