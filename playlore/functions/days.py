"""UTC date arithmetic on epoch seconds, independent of the Spark session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = date(1970, 1, 1)
DATE_PARTITION_COLUMNS = ("year", "month", "day")
# Just below Spark's maximum timestamp. Epoch values in microseconds far exceed this limit.
MAX_EPOCH_SECONDS = 9 * 10**12


def midnight_epoch_seconds(day: date) -> int:
    """Return midnight UTC at the start of ``day`` in epoch seconds."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def shift_days(epoch_days: Iterable[int], offsets: range) -> list[int]:
    """Add each offset to each epoch day and return the sorted, distinct results."""
    return sorted({day + offset for day in epoch_days for offset in offsets})


def get_week_starts(epoch_days: Iterable[int]) -> list[int]:
    """Truncate each epoch day to its week's Monday and return the sorted, distinct results."""
    return sorted({day - (day + EPOCH.weekday()) % 7 for day in epoch_days})


def has_valid_date(epoch_column: str = "start_song") -> Column:
    """Check that epoch seconds are in range. Other values convert to null dates and timestamps."""
    return F.col(epoch_column).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def day_number(epoch_column: str = "start_song") -> Column:
    """Convert epoch seconds to days since 1970-01-01, rounding down (second -1 is day -1)."""
    return F.when(
        has_valid_date(epoch_column),
        F.floor(F.col(epoch_column) / SECONDS_PER_DAY).try_cast("int"),
    )


def utc_date(epoch_column: str = "start_song") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(day_number(epoch_column))


def week_start(epoch_column: str = "start_song") -> Column:
    """Convert epoch seconds to the start date (Monday) of their UTC week."""
    return F.trunc(utc_date(epoch_column), "week")


def started_between(since: date | None, until: date | None) -> Column:
    """Check whether ``start_song`` is in ``[since, until)``. None leaves that end unbounded."""
    condition = F.lit(True)
    if since is not None:
        condition &= F.col("start_song") >= midnight_epoch_seconds(since)
    if until is not None:
        condition &= F.col("start_song") < midnight_epoch_seconds(until)
    return condition


def epoch_seconds(timestamp_column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to whole epoch seconds, rounding down."""
    # timestamp_diff truncates towards zero, so use an origin earlier than any real timestamp.
    origin = date.min
    return F.timestamp_diff(
        "SECOND", _start_of_day(origin), F.col(timestamp_column)
    ) + midnight_epoch_seconds(origin)


def utc_timestamp(epoch_column: str) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "SECOND",
        F.when(has_valid_date(epoch_column), F.col(epoch_column)),
        _start_of_day(EPOCH),
    )


def with_date_partitions(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` partition columns derived from a date column."""
    return df.withColumns(
        {
            "year": F.year(date_column),
            "month": F.month(date_column),
            "day": F.day(date_column),
        }
    )


def partition_date() -> Column:
    """Build a date from the partition columns. Filtering on it enables partition pruning."""
    return F.make_date(*DATE_PARTITION_COLUMNS)


def _start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
