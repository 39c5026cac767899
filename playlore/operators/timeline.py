"""Skew-tolerant window functions over each user's events in time order.

A plain window sorts a user's whole history in one task, which fails for a shared account or a
bot. Regular users are still processed whole, in a single shuffle. A heavy user's history is split
into time slices that are processed in parallel; one summary row per slice then carries state
across slice boundaries. Results are identical to those of a plain window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlore.functions.songs import SPELLING_COLUMNS, filter_valid_plays
from playlore.operators.joins import ROWS_PER_TASK
from playlore.operators.ranges import with_range_bucket
from playlore.session import shuffle_partitions
from playlore.storage.scratch import materialize

HEAVY_ROWS_SETTING = "spark.playlore.heavyUserRows"
MIN_HEAVY_ROWS = 100_000

# Minimum fraction of all rows for a user to be heavy, which bounds the size of a slice plan.
_MIN_HEAVY_SHARE = 1e-4
# Number of slices and sampled rows for a user right at the heavy threshold.
_SLICES_PER_HEAVY_USER = 16
_SAMPLES_PER_HEAVY_USER = 256

_USER_COLUMN = "username"
_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


class SlicePlan(NamedTuple):
    """The heavy users and the ascending slice boundaries, in seconds, for their histories."""

    users: Sequence[str] = ()
    cuts: Sequence[int] = ()


def plan_slices(events: DataFrame, time_col: str = "start_song") -> SlicePlan:
    """Detect heavy users and choose time slices with roughly equal row counts.

    A user is heavy if their row count exceeds ``HEAVY_ROWS_SETTING``. The default threshold is the
    average shuffle partition size, below which slicing gains nothing, clamped between
    ``MIN_HEAVY_ROWS`` and ``ROWS_PER_TASK``.

    Like the bounds of ``repartitionByRange``, the plan is estimated from a bounded random sample.
    It only affects partitioning, never results, so it can also be computed from any cheaper table
    with a similar distribution of users and timestamps.
    """
    spark, total = events.sparkSession, events.count()
    default_threshold = max(
        MIN_HEAVY_ROWS, min(total // shuffle_partitions(spark), ROWS_PER_TASK)
    )
    threshold = int(spark.conf.get(HEAVY_ROWS_SETTING, None) or default_threshold)
    threshold = max(threshold, total * _MIN_HEAVY_SHARE)
    if total <= threshold:
        return SlicePlan()

    num_samples = min(threshold, _SAMPLES_PER_HEAVY_USER)
    step = math.ceil(num_samples / _SLICES_PER_HEAVY_USER)
    boundaries = F.filter(
        F.sort_array(F.collect_list(time_col)), lambda _, i: i % step == 0
    )
    return SlicePlan(
        *events.select(_USER_COLUMN, time_col)
        .sample(num_samples / threshold, seed=0)
        .withColumn("probes", F.count("*").over(Window.partitionBy(_USER_COLUMN)))
        .where(F.col("probes") > num_samples)
        .select(F.collect_set(_USER_COLUMN), F.array_distinct(boundaries))
        .first()
    )


@dataclass(frozen=True)
class Timeline:
    """Deduplicated events per ``username``, sorted by ``order``.

    The first ``order`` column is a timestamp in seconds. Each event also has the columns of the
    user's previous event, as ``previous_<column>``.
    """

    whole: DataFrame
    sliced: DataFrame | None
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        events: DataFrame,
        order_by: Sequence[str],
        plan: SlicePlan,
        *,
        store_heavy: bool = True,
        tasks: int | None = None,
    ) -> Self:
        """Build a timeline from events without nulls, using a plan from :func:`plan_slices`.

        Each user's events are deduplicated on ``order_by``. Regular users' duplicates are dropped
        after the window sort, which is much cheaper than ``distinct``. Heavy users' duplicates are
        dropped before the shuffle, as their number is unbounded.

        Each slice summary rereads the heavy users' events, so they are materialized first. Disable
        ``store_heavy`` if the events are cheap to read and the job must leave no tables behind.

        If ``tasks`` is not given, Spark chooses the task count from the events' compressed size.
        """

        def repartition(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)
            )

        sources = {
            f"previous_{name}": name for name in events.columns if name != _USER_COLUMN
        }
        window = _within_slice_window().orderBy(*order_by)
        lag_cols = {
            name: F.lag(source).over(window) for name, source in sources.items()
        }
        is_duplicate = reduce(
            and_, (F.equal_null(name, f"previous_{name}") for name in order_by)
        )

        is_heavy = F.col(_USER_COLUMN).isin(*plan.users) if plan.users else F.lit(False)
        whole = repartition(events.where(~is_heavy), _USER_COLUMN).withColumn(
            _SLICE_COLUMN, F.lit(0)
        )
        whole = whole.withColumns(lag_cols).where(~is_duplicate)
        if not plan.users:
            return cls(whole, None, order_by)

        sliced = with_range_bucket(
            events.where(is_heavy).distinct(), _SLICE_COLUMN, order_by[0], plan.cuts
        )
        sliced = repartition(
            materialize(sliced) if store_heavy else sliced, _USER_COLUMN, _SLICE_COLUMN
        )
        last_events = _aggregate_per_slice(
            sliced, F.max_by(F.struct(*sources.values()), F.struct(*order_by))
        )
        return cls(whole, sliced.withColumns(lag_cols), order_by)._stitch(
            last_events.withColumn(
                _CARRY_COLUMN, F.lag(_CARRY_COLUMN).over(_across_slices_window())
            ),
            {
                name: F.coalesce(name, F.col(_CARRY_COLUMN)[source])
                for name, source in sources.items()
            },
        )

    @classmethod
    def of_plays(cls, listens: DataFrame) -> Self:
        """Build a timeline of distinct valid plays, keeping their original spelling."""
        return cls.of(
            filter_valid_plays(listens),
            ("start_song", *SPELLING_COLUMNS),
            plan_slices(listens),
        )

    def with_columns(self, **columns: Column) -> Self:
        return self._each_part(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Self:
        return self._each_part(lambda df: df.where(condition))

    def with_running_totals(self, **values: Column) -> Self:
        """Add a per-user running total of each value, including all events in the current second.

        As in SQL, nulls are ignored and the sum is null if every value is null.
        """
        return self._accumulate(values, _within_slice_window().orderBy(self.order[0]))

    def with_position(self, output_col: str) -> Self:
        """Add each event's 1-based row number within the user's events."""
        window = (
            _within_slice_window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._accumulate({output_col: F.lit(1)}, window)

    def with_second_aggregate(self, output_col: str, aggregate: Column) -> Self:
        """Add an aggregate over the user's events in the same second, which never span slices."""
        window = Window.partitionBy(_USER_COLUMN, _SLICE_COLUMN, self.order[0])
        return self.with_columns(**{output_col: aggregate.over(window)})

    def with_run_size(self, output_col: str, run_col: str) -> Self:
        """Add the user's event count for each value of ``run_col``, which must be non-decreasing."""
        size = F.count("*").over(
            Window.partitionBy(_USER_COLUMN, _SLICE_COLUMN, run_col)
        )
        timeline = self.with_columns(**{output_col: size})
        if self.sliced is None:
            return timeline
        # Only the first and last runs of a slice can cross a slice boundary.
        run_entry = F.struct(run_col, "count")
        carry = (
            self.sliced.groupBy(_USER_COLUMN, _SLICE_COLUMN, run_col)
            .count()
            .groupBy(_USER_COLUMN, _SLICE_COLUMN)
            .agg(
                F.array_distinct(F.array(F.min(run_entry), F.max(run_entry))).alias(
                    "ends"
                )
            )
            .select(_USER_COLUMN, _SLICE_COLUMN, F.inline("ends"))
            .withColumn(
                "count", F.sum("count").over(Window.partitionBy(_USER_COLUMN, run_col))
            )
            .groupBy(_USER_COLUMN, _SLICE_COLUMN)
            .agg(F.map_from_entries(F.collect_list(run_entry)).alias(_CARRY_COLUMN))
        )
        return timeline._stitch(
            carry,
            {
                output_col: F.coalesce(
                    F.try_element_at(_CARRY_COLUMN, run_col), output_col
                )
            },
        )

    def rows(self) -> DataFrame:
        return self.summarise(lambda events: events)

    def summarise(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transform grouping by at least ``username``; regular users are not reshuffled."""
        result = transform(self.whole.drop(_SLICE_COLUMN))
        if self.sliced is None:
            return result
        return result.unionByName(transform(self.sliced.drop(_SLICE_COLUMN)))

    def _accumulate(self, values: Mapping[str, Column], window: WindowSpec) -> Self:
        sums = {name: F.sum(value) for name, value in values.items()}
        timeline = self.with_columns(
            **{name: total.over(window) for name, total in sums.items()}
        )
        if self.sliced is None:
            return timeline
        preceding = _across_slices_window().rowsBetween(Window.unboundedPreceding, -1)
        carried = {name: F.col(_CARRY_COLUMN)[name] for name in values}
        totals = F.struct(*(total.alias(name) for name, total in sums.items()))
        carry = _aggregate_per_slice(self.sliced, totals).withColumn(
            _CARRY_COLUMN,
            F.struct(
                *(F.sum(carried[name]).over(preceding).alias(name) for name in values)
            ),
        )
        return timeline._stitch(
            carry,
            {
                name: F.coalesce(F.col(name) + carried[name], name, carried[name])
                for name in values
            },
        )

    def _stitch(self, carry: DataFrame, columns: Mapping[str, Column]) -> Self:
        joined = self.sliced.join(
            carry, [_USER_COLUMN, _SLICE_COLUMN], "left"
        ).withColumns(dict(columns))
        return replace(self, sliced=joined.drop(_CARRY_COLUMN))

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)


def _aggregate_per_slice(sliced: DataFrame, aggregate: Column) -> DataFrame:
    return sliced.groupBy(_USER_COLUMN, _SLICE_COLUMN).agg(
        aggregate.alias(_CARRY_COLUMN)
    )


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(_USER_COLUMN, _SLICE_COLUMN)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy(_USER_COLUMN).orderBy(_SLICE_COLUMN)
