"""An incrementally updated session table that handles new, late-arriving and duplicate plays.

Alongside the sessions, it stores the timed plays and their *runs*: session segments within a single
UTC day. A batch sessionises only the affected user-days. Each affected user's sessions are then
rebuilt from their runs, starting at the first affected week. Earlier history is summarised in a
*carry*: the state of the user's last session at that point. A batch therefore reads no files from
earlier weeks, except to update a session that crosses the week boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import SECONDS_PER_DAY, utc_date
from playlore.functions.songs import filter_dated_plays
from playlore.operators.joins import skew_join
from playlore.operators.timeline import Timeline, plan_slices
from playlore.sessions.cutting import (
    MIN_PLAYS,
    PLAY_ORDER,
    SESSION_KEY,
    GAP_TOLERANCE_SECONDS,
    end_song,
    is_session_start,
    timed_plays,
    with_gaps,
)
from playlore.storage.changelog import ChangeLog
from playlore.storage.scratch import temporary
from playlore.storage.versioned import VersionedTable, partition_by_week

PLAYS_SCHEMA = f"{schemas.LISTENS}, duration bigint, date date"
# last_end is the end time of the run's last play. inner_breaks counts session boundaries, excluding
# the one at the run's first play, which depends on the previous run.
RUNS_SCHEMA = (
    "username string, date date, session_start bigint, session_end bigint, last_end bigint, "
    "plays bigint, inner_breaks bigint"
)
_SPAN_FIELDS = "session bigint, session_start bigint, session_end bigint, plays bigint"
SESSIONS_SCHEMA = f"username string, {_SPAN_FIELDS}"
# A user's carry state after their latest play, and at the start of each week in which they have plays.
LATEST_CARRY_SCHEMA = f"username string, carry struct<{_SPAN_FIELDS}, last_end bigint>"
WEEKLY_CARRY_SCHEMA = f"{LATEST_CARRY_SCHEMA}, week int"

_USER_DAY_KEY = ("username", "date")


class SessionStore:
    """Session tables under ``path``. ``tolerance`` and ``min_plays`` must stay fixed for a given path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: int = GAP_TOLERANCE_SECONDS,
        min_plays: int = MIN_PLAYS,
    ):
        self._tolerance = tolerance
        self._min_plays = min_plays
        self._plays = VersionedTable(
            spark, f"{path}/plays", PLAYS_SCHEMA, partition_by_week(), rebalance=False
        )
        self._runs = VersionedTable(
            spark, f"{path}/runs", RUNS_SCHEMA, partition_by_week(), rebalance=False
        )
        self._sessions = VersionedTable(
            spark, f"{path}/sessions", SESSIONS_SCHEMA, _week_partition("session_start")
        )
        self._carries = VersionedTable(
            spark, f"{path}/carries", WEEKLY_CARRY_SCHEMA, F.col("week")
        )
        self._latest = ChangeLog(
            spark, f"{path}/latest", LATEST_CARRY_SCHEMA, ["username"]
        )

    def read(self) -> DataFrame:
        """Return one row per session, equivalent to a full recompute over all merged plays."""
        return self._sessions.read()

    def merge(self, listens: DataFrame, snapshot: DataFrame, batch_id: str) -> None:
        """Merge a batch of plays. Retrying an interrupted batch completes its remaining steps."""
        if self._latest.has_applied(batch_id):
            return
        listens = filter_dated_plays(listens)
        self._plays.append(
            batch_id, timed_plays(listens, snapshot).withColumn("date", utc_date())
        )
        play_dates = listens.select("username", utc_date().alias("date"))
        with temporary(play_dates.distinct()) as user_days:
            weeks = self._plays.partitions_of(user_days)
            if not weeks:
                return
            affected_plays = self._plays_of(user_days, weeks)
            runs = self._cut_runs(
                _build_timeline(affected_plays, self._plays.read(weeks), PLAY_ORDER)
            )
            self._runs.replace(batch_id, user_days, runs)
            self._renew_sessions(user_days, min(map(int, weeks)), batch_id)

    def _plays_of(self, user_days: DataFrame, weeks: Sequence[str]) -> DataFrame:
        """Read the stored plays for a batch's user-days.

        Weeks without runs contain only this batch's plays, so they need no filtering.
        """
        existing_weeks = set(weeks) & set(self._runs.partitions())
        new_week_plays = self._plays.read(set(weeks) - existing_weeks)
        if not existing_weeks:
            return new_week_plays
        days = [
            day for (day,) in user_days.select(F.unix_date("date")).distinct().collect()
        ]
        candidate_plays = self._plays.read(existing_weeks).where(
            F.unix_date("date").isin(days)
        )
        return new_week_plays.unionByName(
            skew_join(candidate_plays, user_days, _USER_DAY_KEY, "left_semi")
        )

    def _renew_sessions(
        self, user_days: DataFrame, first_week: int, batch_id: str
    ) -> None:
        def replace_recomputed_rows(
            table: VersionedTable,
            start_week: int,
            is_recomputed: Column,
            new_rows: DataFrame,
        ) -> None:
            weeks = _list_week_partitions_from(table, start_week)
            unchanged_rows = skew_join(
                table.read(weeks), cutoffs, "username", "left_anti", is_recomputed
            )
            table.overwrite(batch_id, weeks, unchanged_rows.unionByName(new_rows))

        with (
            temporary(self._restarts(user_days, first_week)) as restart_points,
            temporary(self._pieces(restart_points, first_week)) as segments,
        ):
            cutoffs = restart_points.drop("carry")
            is_recomputed = F.col("session_start") >= F.col("first_second")
            sessions = segments.groupBy(*SESSION_KEY).agg(*_span_aggregates())
            sessions = sessions.where(F.col("plays") >= self._min_plays)
            recomputed_sessions = skew_join(
                sessions, cutoffs, "username", "left_semi", is_recomputed
            )
            earliest_week = cutoffs.select(
                F.min(_week_partition("first_second"))
            ).first()[0]
            replace_recomputed_rows(
                self._sessions, earliest_week, is_recomputed, recomputed_sessions
            )

            closing_carries = _compute_weekly_carries(segments)
            previous_carry = F.lag("carry").over(
                Window.partitionBy("username").orderBy("week")
            )
            opening_carries = closing_carries.withColumn("carry", previous_carry).where(
                F.isnotnull("week")
            )
            replace_recomputed_rows(
                self._carries, first_week, _is_recomputed_week(), opening_carries
            )
            latest_carry = F.max_by("carry", F.struct("week")).alias("carry")
            self._latest.upsert(
                batch_id, closing_carries.groupBy("username").agg(latest_carry)
            )

    def _restarts(self, user_days: DataFrame, first_week: int) -> DataFrame:
        """Return each user's ``first_week`` to recompute, its opening ``carry``, and ``first_second``.

        Sessions that start before the ``first_second`` cutoff cannot change.
        """
        users = user_days.groupBy("username").agg(
            F.min(partition_by_week()).alias("first_week")
        )
        carries = self._carries.read(
            _list_week_partitions_from(self._carries, first_week)
        )
        candidate_carries = skew_join(
            carries, users, "username", "left_semi", _is_recomputed_week()
        )
        opening_carries = (
            candidate_carries.unionByName(
                self._latest.read(users), allowMissingColumns=True
            )
            .groupBy("username")
            .agg(F.min_by("carry", F.struct(F.isnull("week"), "week")).alias("carry"))
        )
        week_boundary = F.col("first_week").cast("long") * SECONDS_PER_DAY
        may_continue = F.col("carry.last_end") + self._tolerance >= week_boundary
        first_second = F.when(may_continue, F.col("carry.session_start")).otherwise(
            week_boundary
        )
        return users.join(opening_carries, "username", "left").withColumn(
            "first_second", first_second
        )

    def _pieces(self, restart_points: DataFrame, first_week: int) -> DataFrame:
        """Return numbered session segments by ``week``, which is null for the carried-over segment."""
        stored_runs = self._runs.read(
            _list_week_partitions_from(self._runs, first_week)
        )
        stored_runs = stored_runs.withColumn("week", partition_by_week()).drop("date")
        runs = skew_join(
            stored_runs, restart_points, "username", "left_semi", _is_recomputed_week()
        )
        # Treat the carry as an initial run that accounts for all earlier session boundaries.
        carry_runs = restart_points.where(F.isnotnull("carry")).select(
            "username", "carry.*"
        )
        carry_runs = carry_runs.withColumn("inner_breaks", F.col("session") - 1).drop(
            "session"
        )
        boundary_count = is_session_start(self._tolerance).cast("long") + F.col(
            "inner_breaks"
        )
        return (
            _build_timeline(
                runs.unionByName(carry_runs, True), stored_runs, ["session_start"]
            )
            .with_columns(
                start_after=F.col("session_start") - F.col("previous_last_end")
            )
            .with_running_totals(session=boundary_count)
            .summarise(
                lambda df: df.groupBy(*SESSION_KEY, "week").agg(
                    *_span_aggregates(),
                    F.max_by("last_end", "session_start").alias("last_end"),
                )
            )
        )

    def _cut_runs(self, plays: Timeline) -> DataFrame:
        start = F.col("start_song")
        is_boundary = is_session_start(self._tolerance)
        is_same_second_boundary = is_boundary & (start == F.col("previous_start_song"))
        return (
            with_gaps(plays)
            .with_running_totals(run=is_boundary.cast("long"))
            .summarise(
                lambda df: df.groupBy(*_USER_DAY_KEY, "run").agg(
                    F.min(start).alias("session_start"),
                    F.max(end_song()).alias("session_end"),
                    F.max_by(end_song(), F.struct(*PLAY_ORDER)).alias("last_end"),
                    F.count("*").alias("plays"),
                    F.count_if(is_same_second_boundary).alias("inner_breaks"),
                )
            )
            .drop("run")
        )


def _compute_weekly_carries(segments: DataFrame) -> DataFrame:
    """Compute each user's end-of-week ``carry``: the cumulative state of their last session."""
    last_segments = segments.groupBy("username", "week").agg(
        F.max_by(F.struct("*"), "session").alias("last")
    )
    cumulative_window = Window.partitionBy(*SESSION_KEY).orderBy("week")
    carry = F.struct(
        "session",
        F.min("session_start").over(cumulative_window).alias("session_start"),
        F.max("session_end").over(cumulative_window).alias("session_end"),
        F.sum("plays").over(cumulative_window).alias("plays"),
        "last_end",
    )
    return last_segments.select("last.*").select(
        "username", "week", carry.alias("carry")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("plays").alias("plays"),
    ]


def _is_recomputed_week() -> Column:
    return F.col("week") >= F.col("first_week")


def _week_partition(epoch_column: str) -> Column:
    return partition_by_week(utc_date(epoch_column))


def _list_week_partitions_from(table: VersionedTable, first_week: int) -> list[str]:
    return [week for week in table.partitions() if int(week) >= first_week]


def _build_timeline(
    df: DataFrame, source_df: DataFrame, order: Sequence[str]
) -> Timeline:
    """Build an ordered timeline of ``df``, planning its slices from the stored table it came from."""
    return Timeline.of(df, order, plan_slices(source_df, order[0]), store_heavy=False)
