"""Parse, look up and format sensor values as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    get,
    lit,
    replace,
    try_divide,
    when,
)

from sunsieve.functions.text import trim

SENSOR_TYPE = "decimal(26,13)"
SENSOR_LIMIT = Decimal(10**13 - 1)

_NUMBER = r"^\s*[+-]?(?:\d+(?:{point}\d*)?|{point}\d+)(?:[eE][+-]?\d+)?\s*\z"
_SIMPLE_NUMBER = r"^-?\d{1,12}(?:[.,]\d+)?\z"


def is_number(cell: Column) -> Column:
    """Check for a number in plain or scientific notation, allowing a decimal point or comma."""
    return cell.rlike(_NUMBER.format(point="[.,]"))


def _normalize_decimal_separator(cell: Column) -> Column:
    return replace(cell, lit(","), lit("."))


def _round_to_decimal(number: Column, decimal_type: str) -> Column:
    """Cast a numeric string to ``decimal_type`` with exact rounding, returning null on overflow.

    The magnitude is checked as a double first, because an exact cast of ``1e-999999999``
    would have to expand the exponent.
    """
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude < 1e-20, lit(0).cast(decimal_type)).when(
        magnitude < 1e20, number.try_cast(decimal_type)
    )


def is_clipped(cell: Column) -> Column:
    """Check whether a cell contains a number whose magnitude exceeds ``SENSOR_LIMIT``."""
    in_range = (
        F.abs(_round_to_decimal(_normalize_decimal_separator(trim(cell)), SENSOR_TYPE))
        <= SENSOR_LIMIT
    )
    return when(is_number(cell), ~coalesce(in_range, lit(False))).otherwise(False)


def sensor_value(cell: Column) -> Column:
    """Parse a cell as a rounded decimal clipped to ``SENSOR_LIMIT``, or null if non-numeric."""
    number = _normalize_decimal_separator(trim(cell))
    limit = lit(SENSOR_LIMIT).cast(SENSOR_TYPE)
    return (
        when(
            cell.rlike(_SIMPLE_NUMBER),
            _normalize_decimal_separator(cell).try_cast(SENSOR_TYPE),
        )
        .when(is_clipped(cell), when(number.startswith("-"), -limit).otherwise(limit))
        .when(is_number(cell), _round_to_decimal(number, SENSOR_TYPE))
    )


def parse_form_decimal(text: Column, decimal_type: str) -> Column:
    """Parse and round a form value with ``.`` as separator; return null if invalid or too large."""
    return when(
        text.rlike(_NUMBER.format(point=r"\.")),
        _round_to_decimal(trim(text), decimal_type),
    )


def value_at(values: Column, sensor_pos: Column) -> Column:
    """Return the value at a 1-based sensor position, or null if the array is too short."""
    return get(values, (sensor_pos - 1).try_cast("int"))


def to_plain_string(value: Column) -> Column:
    """Format a decimal at full scale. Outside ANSI mode, a regular cast would give ``0E-13``."""
    return value.try_cast("string")


def comma_text(value: Column) -> Column:
    """Format a value with a decimal comma, as Spanish-locale spreadsheets expect."""
    return replace(to_plain_string(value), lit("."), lit(","))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the conversion to double that ``/`` makes."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding half up."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def ratio(numerator: Column, denominator: Column | int, decimal_type: str) -> Column:
    """Divide using decimal arithmetic and round half up. Return 0 if ``denominator`` is 0."""
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), lit(denominator).cast("decimal(20,0)")
    )
    return coalesce(quotient, lit(0)).cast(decimal_type)
