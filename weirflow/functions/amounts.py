"""Exact arithmetic on wei. Amounts stay decimal until the final conversion to ether."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    length,
    lit,
    log2,
    rpad,
    try_divide,
    when,
)

from weirflow.schemas import WEI

WEI_PER_GWEI = 10**9
WEI_PER_ETHER = 10**18


def to_decimal(column: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal to avoid 64-bit overflow in sums and products."""
    return (col(column) if isinstance(column, str) else column).cast(WEI)


def zero_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, or 0 if there are none."""
    return zero_if_null(F.sum(to_decimal(amount)))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(column: Column | str) -> Column:
    """Aggregate function: return the mean from an exact sum, independent of order and batching."""
    return safe_divide(F.sum(to_decimal(column)), F.count(column))


def wei_to_ether(wei: Column) -> Column:
    return wei.cast("double") / float(WEI_PER_ETHER)


def mean_in_ether(total_wei: Column, count: Column) -> Column:
    """Return the mean amount in ether, truncated to whole gwei, or null if `count` is 0.

    Decimal division rounds to six decimal places, so the remainder is subtracted first.
    """
    divisor = when(count > 0, to_decimal(count) * WEI_PER_GWEI)
    gwei = (total_wei - total_wei % divisor) / divisor
    return gwei.cast("double") / (WEI_PER_ETHER // WEI_PER_GWEI)


def floor_to_power_of_ten(amount: Column) -> Column:
    """Round an amount down to a power of ten, returning 0 for 0."""
    power = rpad(lit("1"), length(amount.cast("string")), "0")
    return to_decimal(when(amount == 0, "0").otherwise(power))


def fits_double(amount: Column) -> Column:
    """Check whether a non-negative integer amount is exactly representable as a double.

    This holds when its odd part is below 2^53. Large amounts are first divided by a power of two,
    leaving about 58 bits so that bitwise operators work on the quotient. A nonzero remainder
    means the amount has too many significant bits.
    """

    def fits_mantissa(value: Column) -> Column:
        lowest_set_bit = greatest(value.bitwiseAND(-value), lit(1))
        return call_function("div", value, lowest_set_bit) < 2**53

    shift = floor(log2(amount.cast("double"))) - 57
    half_shift = floor(shift / 2)
    scale = to_decimal(F.pow(2, half_shift).cast("long")) * to_decimal(
        F.pow(2, shift - half_shift).cast("long")
    )
    large_amount_fits = (amount % scale == 0) & fits_mantissa(
        call_function("div", amount, scale)
    )
    return when(amount < 2**62, fits_mantissa(amount.cast("long"))).otherwise(
        large_amount_fits
    )
