"""Tests for date helpers, period filters and watermark parsing."""

from datetime import date, datetime, timedelta

import pytest

from playlore.functions.days import (
    EPOCH,
    epoch_seconds,
    utc_date,
    utc_timestamp,
    week_start,
    get_week_starts,
    with_date_partitions,
)
from playlore.functions.periods import (
    COMPARISONS,
    LegacyTextPeriod,
    count_by_period,
    filter_period,
)
from playlore.storage.mark import parse_latest_watermark
from tests.support import create_dataframe, collect_row_counts, second

# Spans a year boundary and the change from one-digit to two-digit days and months.
DAYS = [date(2023, 9, 25) + timedelta(offset) for offset in range(120)]


@pytest.fixture(scope="module")
def calendar(spark):
    return with_date_partitions(
        create_dataframe(spark, "date date", [(day,) for day in DAYS])
    )


@pytest.mark.parametrize("comparison", COMPARISONS)
def test_filter_period_compares_partitions_as_dates(calendar, comparison):
    cutoff = date(2023, 12, 9)
    filtered_dates = collect_row_counts(
        filter_period(calendar, comparison, cutoff), "date"
    )
    assert set(filtered_dates) == {
        (day,) for day in DAYS if COMPARISONS[comparison](day, cutoff)
    }


def test_filter_period_default_date_precedes_all_plays(calendar):
    assert filter_period(calendar, ">=").count() == len(DAYS)


def test_filter_period_rejects_unknown_operator(calendar):
    with pytest.raises(ValueError, match="unknown operator"):
        filter_period(calendar, "!=")


def test_epoch_conversions_use_utc_regardless_of_session_timezone(spark):
    # The last two fall in the hour repeated when DST ends in the session time zone.
    timestamps = [
        "1969-12-31 23:59:59",
        "2024-01-28 23:59:59",
        "2024-04-06 13:30",
        "2024-04-06 14:30",
    ]
    converted_df = (
        create_dataframe(
            spark, "start_song bigint", [(second(ts),) for ts in timestamps]
        )
        .withColumn("moment", utc_timestamp("start_song"))
        .select("moment", utc_date(), week_start(), epoch_seconds("moment"))
    )
    assert set(collect_row_counts(converted_df)) == {
        (ts, ts.date(), ts.date() - timedelta(ts.weekday()), second(str(ts)))
        for ts in map(datetime.fromisoformat, timestamps)
    }


def test_weeks_begin_on_monday():
    # Day 0, 1970-01-01, was a Thursday.
    assert get_week_starts([-3, 0, 3, 4, 10, 11]) == [-3, 4, 11]


def test_fractional_seconds_round_down(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000),),
        (datetime(1970, 1, 1, 0, 0, 7, 9),),
    ]
    seconds_df = create_dataframe(spark, "moment timestamp_ntz", timestamps).select(
        epoch_seconds("moment")
    )
    assert set(collect_row_counts(seconds_df)) == {(-1,), (7,)}


def test_only_daily_period_ends_at_run_date(spark):
    days = (
        "2023-12-31",
        "2024-01-01",
        "2024-01-23",
        "2024-01-24",
        "2024-01-30",
        "2024-01-31",
    )
    plays_df = create_dataframe(
        spark, "start_song bigint", [(second(day),) for day in days]
    )
    counts_df = count_by_period(plays_df, [], date(2024, 1, 31))
    assert dict(counts_df.collect()) == {
        "daily": 1,
        "weekly": 3,
        "monthly": 5,
        "all": 6,
    }


def test_legacy_text_period_includes_extra_dates_and_omits_valid_ones(spark):
    days = [date(2024, 8, 25) + timedelta(offset) for offset in range(52)]
    plays_df = create_dataframe(
        spark, "start_song bigint", [(second(str(day)),) for day in days]
    )
    filtered_df = plays_df.where(
        LegacyTextPeriod("weekly", 7).covers(date(2024, 10, 5))
    ).select(utc_date())
    assert set(collect_row_counts(filtered_df)) == {
        (date(2024, 9, day),) for day in (*range(3, 10), 28, 29, 30)
    }


@pytest.mark.parametrize(
    ("lines", "mark"),
    [
        (["31-1-2024"], date(2024, 1, 31)),
        (["9-1-2024", "10-1-2024", "31-12-2023"], date(2024, 1, 10)),
        (["07-02-2024\n", "30-2-2024", "2024-03-01", ""], date(2024, 2, 7)),
        (["soon"], EPOCH),
        ([], EPOCH),
    ],
)
def test_watermark_is_latest_valid_date(lines, mark):
    assert parse_latest_watermark(lines) == mark
