"""Exact rounding of monetary amounts and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(19,4)"
AMOUNT_TYPE = "decimal(28,4)"
TOTAL_TYPE = "decimal(38,4)"

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ZERO_PATTERN = r"\A[^1-9]*([eE].*)?\z"
_SIGNIFICANT_DIGITS_PATTERN = r"\A[^1-9]*([0-9]*[1-9])"
_BIGINT_DIGITS = 19


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals and round the exact quotient to two places. Return null if the divisor is zero.

    Decimal division already rounds to its result scale, which can cause a double-rounding error.
    Subtracting the remainder first truncates the quotient to three decimal places instead.
    """
    scaled = dividend * 1000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return round_to_cents(thousandths / 1000)


def round_float_to_cents(value: Column) -> Column:
    """Round to two decimal places as NumPy does: multiply by 100, round half to even, then divide by 100."""
    return F.rint(value * 100) / 100


def format_money(amount: Column | str) -> Column:
    """Format a decimal amount with two decimal places and no thousands separators."""
    return F.round(amount, 2).cast("string")


def parse_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for any other input."""
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(text.try_cast("double")) < float("inf"), value)


def parse_price(text: Column) -> Column:
    """Parse a price to four decimal places, returning null on invalid input or overflow."""
    # Casting to decimal expands the exponent, which would hang on input such as 1e-999999999.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-6
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(is_near_zero, "0").otherwise(text).try_cast(PRICE_TYPE),
    )


def parse_whole(text: Column) -> Column:
    """Parse an integer in any notation (12, 12.0, 1.2e1), returning null for any other input."""
    digits = F.regexp_extract(
        F.translate(text, ".", ""), _SIGNIFICANT_DIGITS_PATTERN, 1
    )
    as_decimal = text.try_cast(f"decimal(38,{_BIGINT_DIGITS})")
    is_integer = (
        (F.length(digits) <= _BIGINT_DIGITS)
        & (F.abs(text.try_cast("double")) >= 1)
        & (as_decimal % 1 == 0)
    )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN),
        F.when(text.rlike(_ZERO_PATTERN), 0).when(
            is_integer, as_decimal.try_cast("bigint")
        ),
    )
