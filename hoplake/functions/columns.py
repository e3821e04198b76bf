"""Column helpers shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is null or zero."""
    return try_divide(numerator, denominator) * 100


def to_wide_integer(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(19, 0)`` so that multiplying two of them cannot overflow."""
    return as_column(value).cast("decimal(19, 0)")


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning zero instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def frequency_sort_key(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a ``(rank, value)`` sort key, where ``rank`` is the negated count."""
    return struct((-as_column(count)).alias("rank"), as_column(value).alias("value"))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the value with the highest ``count``, breaking ties by smallest value.

    Nulls are ignored. Unlike ``mode``, this keeps only one candidate per group in memory.
    """
    return F.min(when(isnotnull(value), frequency_sort_key(value, count)))["value"]


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
