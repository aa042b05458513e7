"""Expressions that build and bucket dates from separate year, month and day columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month codes in calendar order, and the placeholder for an unknown month.
MONTH_CODES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
UNKNOWN_MONTH_CODE = "MM"


def month_number(month_code: Column) -> Column:
    """Convert a case-insensitive month code to 1-12, or null if it is not recognised."""
    position = F.array_position(F.lit(list(MONTH_CODES)), F.upper(month_code))
    return F.nullif(position, F.lit(0))


def date_error_code(year: Column, month_code: Column, day: Column) -> Column:
    """Validate date parts, returning ``bad_year``, ``bad_month``, ``bad_day``, or null if they are valid."""
    month, day = _with_defaults(month_code, day)
    return (
        F.when(year.isNull() | ~year.between(1, 9999), "bad_year")
        .when(month.isNull(), "bad_month")
        .when(
            ~day.between(
                1, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
            ),
            "bad_day",
        )
    )


def build_date(
    year: Column, month_code: Column, day: Column, *, strict: bool = False
) -> Column:
    """Build a date from year, month code and day. An unknown month defaults to January and a null day to 1.

    Invalid dates return null, or fail the query if ``strict`` is set.
    """
    error_code = date_error_code(year, month_code, day)
    date = F.when(
        error_code.isNull(), F.make_date(year, *_with_defaults(month_code, day))
    )
    if strict:
        message = F.format_string(
            "%s in year %s, month %s, day %s", error_code, year, month_code, day
        )
        return date.otherwise(F.raise_error(message))
    return date


def decade_label(year: Column) -> Column:
    """Return the decade as a string, such as ``1990``, or ``unknown`` for a null or non-positive year."""
    return F.when(year > 0, (year - year % 10).cast("string")).otherwise("unknown")


def _with_defaults(month_code: Column, day: Column) -> tuple[Column, Column]:
    is_unknown_month = month_code.isNull() | (F.upper(month_code) == UNKNOWN_MONTH_CODE)
    return F.when(is_unknown_month, 1).otherwise(month_number(month_code)), F.coalesce(
        day, F.lit(1)
    )
