"""Item set intersections for user pairs, at a cost proportional to the smaller set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join, spread

USER_PAIR_KEY = ("user_a", "user_b")

_HASHES_PER_ROW = 5_000
_BITMAP_WORDS = 2**18


def with_both_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join ``users`` to both sides, adding its columns as ``<name>_a`` and ``<name>_b``."""
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in users.columns} | {
            "username": f"user_{side}"
        }
        pairs = skew_join(pairs, users.withColumnsRenamed(renames), f"user_{side}")
    return pairs


def shared_items(
    pairs: DataFrame, holdings: DataFrame, item: Sequence[str]
) -> DataFrame:
    """Return the items common to ``user_a`` and ``user_b``, joined on the ``item`` columns.

    ``holdings`` has ``username``, the item columns and any value columns, which are returned as
    ``<value>_a`` and ``<value>_b``. Only the user with fewer items has their rows replicated per
    pair to probe the other's, so a very large account in many pairs is never replicated.
    """
    value_cols = [name for name in holdings.columns if name not in ("username", *item)]

    def pick_by_size(if_a_is_smaller: str, otherwise: str) -> Column:
        return F.when(F.col("a_is_smaller"), F.col(if_a_is_smaller)).otherwise(
            F.col(otherwise)
        )

    def alias_holdings(side: str) -> DataFrame:
        renames = {name: f"{name}_{side}" for name in value_cols} | {"username": side}
        return holdings.withColumnsRenamed(renames)

    ordered_pairs = (
        with_both_users(
            pairs.select(*USER_PAIR_KEY), holdings.groupBy("username").count()
        )
        .withColumn("a_is_smaller", F.col("count_a") <= F.col("count_b"))
        .select(
            "a_is_smaller",
            pick_by_size("user_a", "user_b").alias("smaller"),
            pick_by_size("user_b", "user_a").alias("larger"),
        )
    )
    probes = skew_join(
        spread(ordered_pairs, "smaller", "larger"), alias_holdings("smaller"), "smaller"
    )
    return skew_join(probes, alias_holdings("larger"), ["larger", *item]).select(
        pick_by_size("smaller", "larger").alias("user_a"),
        pick_by_size("larger", "smaller").alias("user_b"),
        *item,
        *(
            pick_by_size(f"{name}_smaller", f"{name}_larger").alias(f"{name}_a")
            for name in value_cols
        ),
        *(
            pick_by_size(f"{name}_larger", f"{name}_smaller").alias(f"{name}_b")
            for name in value_cols
        ),
    )


def find_shared_hashes(pairs: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the distinct ``(username, hash)`` rows of ``holdings`` shared with a paired user.

    This is a cheap pre-filter for :func:`shared_items`: each pair needs one row with the smaller
    user's hashes instead of one row per item. Very large accounts are probed one hash at a time.
    """
    sizes = holdings.groupBy("username").count()
    bucket = (
        F.when(F.col("count") > _HASHES_PER_ROW, F.col("hash"))
        .otherwise(0)
        .alias("part")
    )
    hash_sets = (
        skew_join(holdings, sizes.hint("shuffle_hash"), "username")
        .groupBy("username", bucket)
        .agg(F.collect_set("hash").alias("hashes"))
    )
    sides = [
        F.struct(
            F.col(f"count_{side}").alias("count"), F.col(f"user_{side}").alias("user")
        )
        for side in "ab"
    ]
    ordered_pairs = with_both_users(pairs.select(*USER_PAIR_KEY), sizes).select(
        F.least(*sides)["user"].alias("smaller"),
        F.greatest(*sides)["user"].alias("larger"),
        (F.greatest("count_a", "count_b") > _HASHES_PER_ROW).alias("singly"),
    )
    probe_hashes = hash_sets.select("username", "hashes").toDF("smaller", "offered")
    probes = (
        skew_join(ordered_pairs, probe_hashes, "smaller")
        .select(
            "smaller",
            "larger",
            F.when(~F.col("singly"), F.col("offered")).alias("whole"),
            F.when(F.col("singly"), F.col("offered"))
            .otherwise(F.array(F.lit(0)))
            .alias("parts"),
        )
        .select("smaller", "larger", "whole", F.explode("parts").alias("part"))
    )
    # A shuffle hash join streams the probe side; a sort-merge join would sort and spill it.
    build_side = hash_sets.withColumnRenamed("username", "larger").hint("shuffle_hash")
    common = F.array_intersect("hashes", F.coalesce("whole", F.array("part")))
    return (
        skew_join(probes, build_side, ["larger", "part"])
        .select("smaller", "larger", F.explode(common).alias("hash"))
        .select(F.explode(F.array("smaller", "larger")).alias("username"), "hash")
        .distinct()
    )


def bitmap_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` on all columns of ``keys``, which should be materialized.

    A bounded-size bitmap filters out most non-matching rows before the shuffle.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    is_set = (word_index == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    candidates = df.join(F.broadcast(bitmap), is_set, "left_semi")
    return skew_join(candidates, keys, keys.columns, "left_semi")
