"""Lenient numeric parsing and arithmetic: invalid numbers become null instead of failing the job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide, when

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.functions.text import trim_whitespace

# Stricter than a cast, which also accepts '3d', 'NaN' and hexadecimal forms.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ZERO = r"\A[+-]?[0.]++(?:[eE]|\z)"


def finite(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return when(F.abs(value) <= sys.float_info.max, value)


def _parse_finite_number(digits: Column) -> Column:
    return when(digits.rlike(_DECIMAL), finite(digits.try_cast("double")))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. Accepts a sign, fraction, exponent and whitespace padding."""
    return evaluate_once(trim_whitespace(text), _parse_finite_number)


def _parse_integer(digits: Column) -> Column:
    decimal = digits.try_cast("decimal(38,18)")
    integer = decimal.try_cast("bigint")
    magnitude = F.abs(digits.try_cast("double"))
    # Check the magnitude first: casting '1e-999999999' to decimal would expand every zero.
    fallback = when(
        (magnitude >= 1) & (magnitude <= 1e19) & (decimal == integer), integer
    ).when(digits.rlike(_ZERO), 0)
    return when(digits.rlike(_DECIMAL), coalesce(digits.try_cast("bigint"), fallback))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with the same syntax as ``parse_double``: '12.0' and '2e2' are valid, '1.5' is not."""
    return evaluate_once(trim_whitespace(text), _parse_integer)


NUMBER_PARSERS = {"bigint": parse_long, "double": parse_double}


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if either input is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    divisor_col = lit(divisor)
    return call_function("div", number - pmod(number, divisor_col), divisor_col)
