"""Active listeners and retention.

Plays are first deduplicated to one row per user and day or week, so the date range bounds the size
of every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.functions.days import day_number, week_start
from playlore.functions.songs import filter_valid_plays

WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


def count_active_listeners(listens: DataFrame) -> DataFrame:
    """Count new users and exact rolling 1-, 7- and 30-day active users for each day with plays.

    Each active day opens an interval that ends after the window length or on the user's next
    active day, whichever comes first. A user's intervals never overlap, so a running sum of start
    and end deltas counts each user once, without exploding each day into 30 windows.
    """
    user_window = Window.partitionBy("username").orderBy("day")
    day = F.col("day")
    intervals = (
        filter_valid_plays(listens)
        .select("username", day_number().alias("day"))
        .distinct()
        .withColumn("next_day", F.lead(day).over(user_window))
        .withColumn("is_first", F.lag(day).over(user_window).isNull())
    )

    def build_delta(measure: str, event_day: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            event_day.alias("day"),
            delta.alias("users"),
        )

    deltas = [build_delta("newcomers", day, F.col("is_first").cast("int"))]
    for name, length in WINDOW_DAYS.items():
        deltas.append(build_delta(name, day, F.lit(1)))
        deltas.append(build_delta(name, F.least(day + length, "next_day"), F.lit(-1)))

    def sum_deltas(measure: str) -> Column:
        delta = F.when(F.col("measure") == measure, F.col("users")).otherwise(0)
        return F.sum(delta).alias(measure)

    return (
        intervals.select(F.inline(F.array(*deltas)))
        .groupBy(day)
        .agg(*map(sum_deltas, [*WINDOW_DAYS, "newcomers"]))
        .select(
            F.date_from_unix_date(day).alias("date"),
            *(
                F.sum(name).over(Window.orderBy(day)).alias(name)
                for name in WINDOW_DAYS
            ),
            "newcomers",
        )
        .where(F.col("daily") > 0)
    )


def compute_cohort_retention(listens: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first play."""
    cohort_week = F.min("week").over(Window.partitionBy("username"))
    week_offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    return (
        filter_valid_plays(listens)
        .select("username", week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )
