"""Expressions that parse numbers from strings and convert between numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"

_INTEGER_PATTERN = "[+-]?[0-9]+"
_MAX_SAFE_BIGINT = 9e18


def parse_integer(text: Column, *, padded: bool = False) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer; return null for any other input.

    If ``padded`` is set, leading and trailing ASCII whitespace is ignored.
    """
    padding = r"\s*" if padded else ""
    return F.when(
        text.rlike(rf"\A{padding}{_INTEGER_PATTERN}{padding}\z"),
        text.try_cast("bigint"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse unpadded digits with an optional sign and fraction as a double; return null for any other input."""
    return F.when(
        text.rlike(rf"\A{_INTEGER_PATTERN}(?:\.[0-9]+)?\z"), text.try_cast("double")
    )


def nearest_whole(number: Column) -> Column:
    """Round a double half up to a 64-bit integer, clamping out-of-range values to avoid overflow errors."""
    in_range = F.abs(number) <= _MAX_SAFE_BIGINT
    return (
        F.when(in_range, F.round(number))
        .otherwise(F.signum(number) * _MAX_SAFE_BIGINT)
        .cast("bigint")
    )


def rounded_mean(int_col: Column, decimal_places: int) -> Column:
    """Aggregate integers to their exact mean, rounded half away from zero to ``decimal_places`` digits.

    Uses integer arithmetic on decimal types. Rounding ``avg`` instead would cause double rounding,
    which can give the wrong result near a midpoint.
    """
    scale = 10**decimal_places
    total = F.sum(int_col.cast("decimal(20,0)"))
    count = F.count(int_col)
    numerator = F.abs(total) * (2 * scale) + count
    scaled_mean = (numerator - numerator % (2 * count)) / (2 * count)
    return F.signum(total) * (scaled_mean / scale).cast("double")
