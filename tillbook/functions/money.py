"""Column expressions for revenue, exact decimal rounding and ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

MONEY_PLACES = 2
TOTAL_TYPE = "decimal(38,10)"
_SUMMAND_TYPE = "decimal(37,10)"


def item_revenue() -> Column:
    """Return the revenue for one unit as price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def or_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for an empty or all-null group."""
    return or_zero(F.sum(value))


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply a decimal amount by an integer count without losing precision.

    Direct multiplication would reduce the scale to six decimal places.
    """
    fraction = amount % 1
    integer_product = (amount - fraction) * count
    product = integer_product.cast(_SUMMAND_TYPE) + (fraction * count).cast(
        _SUMMAND_TYPE
    )
    return when(count == 1, amount).otherwise(product)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide at full double precision, returning null if ``denominator`` is 0 or null."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(amount: Column, count: Column, scale: int) -> Column:
    """Return ``amount / count`` as a decimal rounded half away from zero; null if ``count`` is 0.

    Dividing first would round twice and can turn 0.0049999 into 0.01. Instead, the quotient is
    truncated to ``scale + 1`` decimal places, which is exact and preserves the rounding direction.
    """
    if not 0 <= scale <= 5:
        raise ValueError(f"An exact mean has 0 to 5 decimal places, not {scale}.")
    decimal_amount = amount.cast(TOTAL_TYPE)
    remainder = try_mod(decimal_amount, count * lit(Decimal(1).scaleb(-scale - 1)))
    return F.round(try_divide(decimal_amount - remainder, count), scale)
