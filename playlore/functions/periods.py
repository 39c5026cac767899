"""Reporting periods relative to a run date, and date partition filters."""

import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.days import partition_date, started_between, utc_date

MIN_PLAY_DATE = date(1900, 1, 1)
COMPARISONS = {
    "=": operator.eq,
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}


@dataclass(frozen=True)
class Period:
    """A date range starting ``days_back`` days before the run date (no lower bound if None).

    An open-ended period also includes data on and after the run date.
    """

    name: str
    days_back: int | None
    open_ended: bool = True

    def first_day(self, run_date: date) -> date | None:
        return None if self.days_back is None else run_date - timedelta(self.days_back)

    def covers(self, run_date: date) -> Column:
        """Check whether ``start_song`` falls within the period."""
        return started_between(
            self.first_day(run_date), None if self.open_ended else run_date
        )


class LegacyTextPeriod(Period):
    """A period that compares dates as unpadded year-month-day strings, as legacy runs did.

    ``2024-1-3`` sorts after ``2024-1-24``, so open-ended periods wrongly include or exclude days.
    """

    def covers(self, run_date: date) -> Column:
        start_date = self.first_day(run_date) or MIN_PLAY_DATE
        date_string = F.concat_ws(
            "-", *(date_part(utc_date()) for date_part in (F.year, F.month, F.day))
        )
        compare = operator.ge if self.open_ended else operator.eq
        return compare(
            date_string, f"{start_date.year}-{start_date.month}-{start_date.day}"
        )


DAILY = Period("daily", 1, open_ended=False)
WEEKLY = Period("weekly", 7)
MONTHLY = Period("monthly", 30)
ALL_TIME = Period("all", None)

CHART_PERIODS = (DAILY, WEEKLY, MONTHLY, ALL_TIME)
GENRE_PERIODS = (DAILY, WEEKLY)
LEGACY_CHART_PERIODS = tuple(
    LegacyTextPeriod(*astuple(period)) for period in CHART_PERIODS
)


def count_by_period(
    plays: DataFrame,
    keys: Sequence[str],
    run_date: date,
    periods: Sequence[Period] = CHART_PERIODS,
) -> DataFrame:
    """Return the play ``count`` per key and ``period``, omitting zero counts.

    Uses a single scan and shuffle for all periods, without duplicating plays where periods overlap.
    """
    count_exprs = (
        F.count_if(period.covers(run_date)).alias(period.name) for period in periods
    )
    period_counts = (
        plays.groupBy(*keys)
        .agg(*count_exprs)
        .unpivot(list(keys), None, "period", "count")
    )
    return period_counts.where(F.col("count") > 0)


def day_condition(comparison: str, day: date = MIN_PLAY_DATE) -> Column:
    """Build a predicate that compares the partition date to ``day`` with the given operator."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"unknown operator {comparison!r}, expected one of {list(COMPARISONS)}"
        )
    return COMPARISONS[comparison](partition_date(), F.lit(day))


def filter_period(
    df: DataFrame, comparison: str, day: date = MIN_PLAY_DATE
) -> DataFrame:
    """Filter to the date partitions on, before or after ``day``. Other partitions are pruned."""
    return df.where(day_condition(comparison, day))
