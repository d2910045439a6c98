"""Monetary arithmetic. Amounts are stored as doubles but summed as decimals, so totals are exact and order-independent.

Sums are carried in an accumulator struct (see `tally`) and converted to a double only on output. Spark decimals are
limited to 38 digits, so alongside its decimal `exact` field the accumulator has a floating-point `beyond` field for
amounts that would overflow: totals from 1e30 and prices from 1e16 up. These neither fail the job nor reduce the
precision of the other amounts.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    signum,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

PRICE_SCALE = 16
_DECIMAL_PRECISION = 32
_CENT = Decimal("0.01")


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, rounded to a whole number."""
    return rint(try_multiply(amount, lit(100)))


def line_total(unit_price: Column, quantity: Column) -> Column:
    """Multiply the price's decimal value by the quantity, rounding half away from zero to two decimal places.

    Doubles multiply whole cents exactly up to 2**53, so most rows avoid decimal arithmetic. A double has 17
    significant digits, so one of the two decimal types can hold any price that has a fraction to round.
    """
    total_cents = to_cents(unit_price) * quantity
    decimal_totals = (
        F.round(unit_price.try_cast(f"decimal(27,{scale})") * quantity, 2)
        for scale in (18, 8)
    )
    return when(
        (to_cents(unit_price) / 100 == unit_price) & (F.abs(total_cents) < 2**53),
        total_cents / 100,
    ).otherwise(
        coalesce(
            *(decimal_total.cast("double") for decimal_total in decimal_totals),
            unit_price * quantity,
        )
    )


def tally(amount: Column | str, scale: int = 2) -> Column:
    """Convert an amount to an (exact, beyond) accumulator struct. Both fields are null if the amount is null."""
    amount = _to_column(amount)
    overflows = F.abs(amount) >= float(10 ** (_DECIMAL_PRECISION - scale))
    exact = (
        when(overflows, 0.0)
        .otherwise(amount)
        .cast(f"decimal({_DECIMAL_PRECISION},{scale})")
    )
    return struct(
        exact.alias("exact"), when(~overflows, 0.0).otherwise(amount).alias("beyond")
    )


def add(accumulators: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum accumulators into a single accumulator, as an aggregate or over `window`."""
    sums = {
        field: F.sum(_to_column(accumulators)[field]) for field in ("exact", "beyond")
    }
    return struct(
        *(
            (sum_expr.over(window) if window else sum_expr).alias(field)
            for field, sum_expr in sums.items()
        )
    )


def value(accumulator: Column | str) -> Column:
    """Convert an accumulator to a double."""
    return (
        _to_column(accumulator)["exact"].cast("double")
        + _to_column(accumulator)["beyond"]
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract accumulator `right` from `left`, returning a double. An empty accumulator is treated as 0."""
    left, right = _to_column(left), _to_column(right)
    exact, overflow = (
        zeroifnull(left[field]) - zeroifnull(right[field])
        for field in ("exact", "beyond")
    )
    return exact.cast("double") + overflow


def mean(accumulator: Column, count: Column) -> Column:
    """Divide an accumulator by `count`, rounding half away from zero to two decimal places. Null if `count` is 0.

    Rounding is based on the remainder, because rounding the result of a decimal division would round twice.
    """
    magnitude = F.abs(accumulator["exact"])
    divisor = when(count != 0, count).cast("decimal(18,0)")
    remainder = magnitude % (divisor * lit(_CENT))
    rounded = (magnitude - remainder) / divisor + when(
        remainder * 2 >= divisor * lit(_CENT), lit(_CENT)
    ).otherwise(0)
    return (
        signum(accumulator["exact"]) * rounded.cast("double")
        + accumulator["beyond"] / divisor
    )


def total(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts with two decimal places, as an aggregate or over `window`. Null if there are no amounts."""
    return value(add(tally(amount), window))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts with two decimal places as an aggregate, returning 0 if there are no amounts."""
    return coalesce(total(amount), lit(0.0))


def total_sql(amount: str) -> str:
    """Return the SQL expression equivalent to `total`."""
    overflows = f"abs({amount}) >= 1e{_DECIMAL_PRECISION - 2}"
    exact = f"CAST(if({overflows}, 0, {amount}) AS decimal({_DECIMAL_PRECISION}, 2))"
    return f"double(sum({exact})) + sum(if({overflows}, {amount}, 0))"


def _to_column(col_or_name: Column | str) -> Column:
    return col(col_or_name) if isinstance(col_or_name, str) else col_or_name
