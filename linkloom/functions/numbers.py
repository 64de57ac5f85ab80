"""Numeric and timestamp column expressions."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent; return null for invalid or padded text."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format as fixed-point, rounding half up after removing float error beyond six decimals."""
    rounded = F.round(F.round(value, 6), decimals)
    return when(value.isNotNull(), format_string(f"%.{decimals}f", rounded))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def utc_floor(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to a UTC hour, day or other period, ignoring the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(period // timedelta(microseconds=1)))
    )
