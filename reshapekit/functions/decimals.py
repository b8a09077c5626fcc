"""Double-to-decimal conversion and exact decimal sums without intermediate overflow."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column

MAX_PRECISION = 38
DEFAULT_SCALE = 18

# Beyond this magnitude, doubles can no longer represent every integer.
_DOUBLE_EXACT_INTEGER_LIMIT = float(2**53)

# Digits in the low part of a split decimal. Leaves enough headroom to sum 10^14 values.
_LOW_DIGITS = 24


def cast_decimal(
    value: ColumnOrName, precision: int = MAX_PRECISION, scale: int = DEFAULT_SCALE
) -> Column:
    """Cast a double to its shortest round-trip decimal, rounded half away from zero to ``scale``.

    Returns NULL for NaN, infinities and out-of-range values.
    """
    value = as_column(value)
    target_type = f"decimal({precision},{scale})"
    is_large_integer = (F.abs(value) >= _DOUBLE_EXACT_INTEGER_LIMIT) & (
        F.abs(value) < 1e20
    )
    return F.when(
        is_large_integer, _shortest_round_trip_integer(value).try_cast(target_type)
    ).otherwise(value.try_cast(target_type))


def _shortest_round_trip_integer(value: Column) -> Column:
    """Return the integer with the fewest significant digits that round-trips to ``value``.

    ``value`` must be a double of 16 to 20 digits. Spark's cast formats the double as a string
    first, which produces extra digits in this range before Java 19.
    """
    radix = 2**32
    exact = (value / radix).cast("long").cast("decimal(12,0)") * radix + (
        value % radix
    ).cast("long")
    candidates = [F.bround(exact, -zeros) for zeros in range(5, 0, -1)]
    return F.coalesce(
        *[F.when(c.cast("double") == value, c) for c in candidates], exact
    )


def exact_sum(value: ColumnOrName, scale: int = DEFAULT_SCALE) -> Column:
    """Sum ``decimal(38, scale)`` values, returning 0 for no values and NULL if the total overflows.

    The built-in sum fails as soon as a running total overflows, so with large values of mixed
    sign its result depends on row order. This aggregate is order-independent.
    """
    high, low = split_decimal(value, scale)
    return combine_partial_sums(F.sum(high), F.sum(low), scale)


def split_decimal(
    value: ColumnOrName, scale: int = DEFAULT_SCALE
) -> tuple[Column, Column]:
    """Split a decimal into high and low parts that can each be summed without overflow."""
    value = as_column(value)
    unit = _low_limit(scale)
    # Avoid Spark's abs(), which keeps only 34 digits of a negative decimal.
    is_large = ~value.between(-unit, unit)
    high = (
        F.when(is_large, F.call_function("div", value, unit))
        .otherwise(0)
        .cast("decimal(28,0)")
    )
    low = F.when(is_large, value % unit).otherwise(value)
    return high, low


def combine_partial_sums(
    high: Column, low: Column, scale: int = DEFAULT_SCALE
) -> Column:
    """Combine the summed parts from :func:`split_decimal`; return NULL if the total overflows."""
    target_type = f"decimal({MAX_PRECISION},{scale})"
    unit = _low_limit(scale)
    shift = _low_limit(0)
    high_digits = high + F.call_function("div", low, unit)
    low_digits = ((low % unit) * F.lit(Decimal(10**scale))).cast(
        f"decimal({_LOW_DIGITS},0)"
    )
    # Adding two max-precision decimals loses one digit of scale, so add unscaled integers and
    # rescale afterwards. Borrowing one keeps the product in range whenever the total is.
    borrow = F.signum(high_digits).cast("int")
    unscaled = F.try_add(
        F.try_multiply(high_digits - borrow, shift), low_digits + borrow * shift
    )
    combined = F.concat(unscaled.cast("string"), F.lit(f"E-{scale}")).try_cast(
        target_type
    )
    return F.when(high != 0, combined).otherwise(
        F.coalesce(low, F.lit(0).cast(target_type))
    )


def _low_limit(scale: int) -> Column:
    if not 0 <= scale <= _LOW_DIGITS:
        raise ValueError(
            f"The scale must lie between 0 and {_LOW_DIGITS}, but is {scale}."
        )
    return F.lit(Decimal(10 ** (_LOW_DIGITS - scale)))
