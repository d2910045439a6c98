"""Numeric parsing. Spark's casts also accept `NaN`, `1d` and hex floats, so input is validated with a regex first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, translate, trim, when

INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_quantity(text: Column) -> Column:
    """Parse a number and truncate it toward zero to a 32-bit integer; null if invalid or out of range."""
    return parse_number(text).try_cast("int")


def repair_price(text: Column) -> Column:
    """Parse a price, allowing a leading `$` and a decimal comma; null if invalid or not positive."""
    price = parse_number(translate(regexp_replace(trim(text), r"\A\$", ""), ",", "."))
    return when(price > 0, price)
