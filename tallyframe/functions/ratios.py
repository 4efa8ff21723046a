"""Percentages. Arguments are column names or SQL expressions; division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded percentage as a double."""
    return F.expr(f"try_divide(100d * ({numerator}), {denominator})")


def published_percent(numerator: str, denominator: str) -> Column:
    """Compute the published percentage: divide, scale, then round half-up to two decimal places.

    The order of operations affects rounding ties, so it is part of the definition. Decimal
    overflow, which is only possible with negative votes, returns null.
    """
    return F.expr(
        f"try_cast(try_divide(double({numerator}), {denominator}) * 100 AS DECIMAL(5, 2))"
    )


def percent_band(numerator: str, denominator: str, width: int = 1) -> Column:
    """Round the percentage down to a multiple of `width`; null unless `denominator` is positive.

    Integer arithmetic avoids floating-point error that would put 29 of 100 in the band below.
    """
    scaled_numerator = f"100L * ({numerator})"
    divisor = f"{width}L * ({denominator})"
    band_index = (
        f"({scaled_numerator} - pmod({scaled_numerator}, {divisor})) DIV ({divisor})"
    )
    return F.expr(f"if(({denominator}) > 0, ({band_index}) * {width}, NULL)")
