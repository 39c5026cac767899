"""Cleaned graph views of the raw friend lists, which contain duplicates, nulls and self-loops."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join
from playlore.operators.ranking import top_n_per_group
from playlore.storage.scratch import materialize, materialize_with_count


def get_all_users(friends: DataFrame) -> DataFrame:
    """Return every distinct non-null ``username`` that appears in ``src`` or ``dst``."""
    usernames = friends.select(F.explode(F.array("src", "dst")).alias("username"))
    return usernames.where(F.isnotnull("username")).distinct()


def build_directed_edges(friends: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` edges, excluding nulls and self-loops."""
    return friends.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def build_undirected_edges(friends: DataFrame) -> DataFrame:
    """Return distinct pairs with an edge in either direction, ordered ``user_a`` < ``user_b``."""
    endpoints = (
        F.least("src", "dst").alias("user_a"),
        F.greatest("src", "dst").alias("user_b"),
    )
    return friends.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def symmetrize_edges(undirected_edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    return undirected_edges.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (src, dst)"
    )


def first_pages(edges: DataFrame, page_size: int) -> DataFrame:
    """Return the first ``page_size`` edges for each ``src``, ordered by ``dst``."""
    return top_n_per_group(edges, ["src"], ["dst"], page_size).drop("position")


@dataclass(frozen=True)
class IndexedGraph:
    """A graph with integer ids, which are far cheaper than names to shuffle in iterative jobs."""

    users: DataFrame
    edges: DataFrame
    size: int

    @classmethod
    def of(cls, friends: DataFrame) -> Self:
        indexed_users = get_all_users(friends).withColumn(
            "id", F.monotonically_increasing_id()
        )
        users, user_count = materialize_with_count(indexed_users)
        edges = build_directed_edges(friends)
        for endpoint in ("src", "dst"):
            edges = skew_join(edges, users.toDF(endpoint, f"{endpoint}_id"), endpoint)
        return cls(
            users,
            materialize(edges.select("src_id", "dst_id").toDF("src", "dst")),
            user_count,
        )

    def name_groups(self, labels: DataFrame, output_col: str) -> DataFrame:
        """Convert ``(id, label)`` rows to each user's group name (smallest username) and size.

        A label is the id of a connected user. Users without a label form singleton groups.
        """
        members = materialize(
            self.users.join(labels, "id", "left").select(
                "username", F.coalesce("label", "id").alias("label")
            )
        )
        groups = members.groupBy("label").agg(
            F.min("username").alias(output_col), F.count("*").alias("size")
        )
        return skew_join(members, groups, "label").select(
            "username", output_col, "size"
        )
