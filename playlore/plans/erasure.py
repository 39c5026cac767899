"""Prepare the erasure of users from the history, published sessions and friend lists.

The library never deletes stored files, so erasure has two phases. This module stages a
replacement for each partition folder that references one of the users, and a plan listing those
folders. The storage owner then swaps them in. Until then, the tables still contain the users'
rows and must not be written to.
"""

import json
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import DATE_PARTITION_COLUMNS, midnight_epoch_seconds
from playlore.operators.joins import skew_join
from playlore.sessions.publish import SESSION_PLAYS_SCHEMA, sessions_table_path
from playlore.storage import files
from playlore.storage.bulk import copy_partitions
from playlore.storage.parquet import NULL_PARTITION, read_if_present
from playlore.storage.warehouse import Warehouse

INACTIVE_DAYS = 90
# Failure messages the music service returns for deleted or private accounts.
CLOSED_ACCOUNT_FAILURES = ("no such user", "history is private")


@dataclass(frozen=True)
class PersonalDataTable:
    """A stored Parquet table whose ``user_columns`` hold usernames."""

    name: str
    path: str
    schema: str
    user_columns: tuple[str, ...] = ("username",)
    partitions: tuple[str, ...] = ()
    dated_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, self.schema)

    def folder(self) -> Column:
        """Return each row's partition path relative to ``path``. Filters on it prune partitions."""
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
            )
            for name in self.partitions
        )
        return F.concat_ws("/", *segments)

    def day(self) -> Column:
        """Return each row's ``date``, or null if the table has no date column."""
        return (
            (F.col(self.dated_by) if self.dated_by else F.lit(None))
            .cast("date")
            .alias("date")
        )

    def mentions(self, users: DataFrame, group_column: Column) -> DataFrame:
        """Return the distinct (``group_column``, ``username``) pairs for the given users."""
        username = F.explode(F.array(*self.user_columns)).alias("username")
        pairs = self.read(users.sparkSession).select(group_column, username).distinct()
        return skew_join(pairs, users, "username", "left_semi")


def list_personal_data_tables(
    warehouse: Warehouse, friends_path: str | None = None
) -> list[PersonalDataTable]:
    """Return the history and sessions tables (all run dates), plus the friends table if given."""
    history = PersonalDataTable(
        "listens",
        warehouse.history,
        schemas.HISTORY,
        partitions=DATE_PARTITION_COLUMNS,
        dated_by="date",
    )
    sessions = PersonalDataTable(
        "sessions",
        sessions_table_path(warehouse.attributes),
        f"{SESSION_PLAYS_SCHEMA}, data date",
        partitions=("data",),
        dated_by="start_song",
    )
    if friends_path is None:
        return [history, sessions]
    return [
        history,
        sessions,
        PersonalDataTable("friends", friends_path, schemas.FRIENDS, ("src", "dst")),
    ]


def find_closed_or_inactive_users(
    pages: DataFrame,
    listens: DataFrame,
    run_date: date,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return the ``username`` of each account that is closed or has no plays in ``inactive_days``.

    An account with any successfully fetched page counts as open. A user with only failure markers
    has no last play, and so does not count as inactive.
    """
    has_closed_failure = F.bool_or(F.col("failure").isin(*CLOSED_ACCOUNT_FAILURES))
    is_closed = has_closed_failure & F.bool_and(F.isnotnull("failure"))
    is_inactive = F.max("start_song").between(
        0, midnight_epoch_seconds(run_date - timedelta(inactive_days)) - 1
    )
    closed_flags = pages.groupBy("username").agg(is_closed.alias("gone"))
    inactive_flags = listens.groupBy("username").agg(is_inactive.alias("gone"))
    return (
        closed_flags.union(inactive_flags).where("gone").select("username").distinct()
    )


def prepare_erasure(users: DataFrame, table: PersonalDataTable, target: str) -> None:
    """Stage replacement partitions under ``target``, then write the plan ``target/<name>.json``.

    ``users`` has a single column, ``username``. Each of the plan's ``folders`` under ``table`` must
    be replaced by the same folder under ``replacement``, which is absent if no rows remain.
    Unaffected partitions are not copied. The table is only read, so a failed run is safe to retry.
    """
    spark = users.sparkSession
    affected_partitions = (
        table.mentions(users, table.folder().alias("folder"))
        .select("folder")
        .distinct()
    )
    folders = sorted(folder for (folder,) in affected_partitions.collect())
    retained_rows = table.read(spark).where(table.folder().isin(folders))
    for column in table.user_columns:
        retained_rows = skew_join(
            retained_rows, users.toDF(column), column, "left_anti"
        )
    replacement_path = files.ManagedFolder(spark, target, table.name).path
    copy_partitions(
        retained_rows,
        replacement_path,
        table.partitions,
        [*table.user_columns, table.day()],
    )
    plan = {"table": table.path, "replacement": replacement_path, "folders": folders}
    files.write_text(spark, _plan_path(table, target), json.dumps(plan, indent=2))


def read_erased(
    spark: SparkSession, table: PersonalDataTable, target: str
) -> DataFrame:
    """Return the table as it will be after the planned partition swap."""
    plan = json.loads(files.read_text(spark, _plan_path(table, target)))
    unaffected_rows = table.read(spark).where(~table.folder().isin(plan["folders"]))
    return unaffected_rows.unionByName(
        spark.read.schema(table.schema).parquet(plan["replacement"])
    )


def audit_erasure(users: DataFrame, table: PersonalDataTable, target: str) -> DataFrame:
    """Count the rows before and after a prepared erasure, and the users erased, per day."""
    spark, day = users.sparkSession, table.day()
    before = table.read(spark).select(day, F.lit("rows_before").alias("measure"))
    after = read_erased(spark, table, target).select(day, F.lit("rows_after"))
    erased_users = table.mentions(users, day).select("date", F.lit("users_erased"))
    count_exprs = (
        F.count_if(F.col("measure") == name).alias(name)
        for name in ("rows_before", "rows_after", "users_erased")
    )
    daily_counts = (
        before.union(after).union(erased_users).groupBy("date").agg(*count_exprs)
    )
    return daily_counts.select(F.lit(table.name).alias("dataset"), "*")


def _plan_path(table: PersonalDataTable, target: str) -> str:
    return f"{target}/{table.name}.json"
