"""Exact item co-occurrence counts that avoid self-joining the largest baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join, spread
from playlore.operators.ranking import top_n
from playlore.storage.scratch import materialize

# The largest ("wide") baskets, as many as fit in a bitmask, are counted with bitwise operations.
_WIDE_BASKETS = 63
_TILE_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, basket_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return the ordered item pairs that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must be materialized, with distinct rows of ``basket_cols`` and ``item``. The
    result has ``item``, ``other``, ``shared``, ``item_baskets`` and ``other_baskets``.

    Candidates come from prefix filtering (Chaudhuri et al., 2006): a frequent pair must co-occur
    in a basket that is not among the ``min_support - 1`` largest of either item. Those baskets
    generate no candidates for that item, so an account that plays every artist generates none.
    Counts stay exact because each item carries a bitmask of the wide baskets that contain it.
    """
    sizes = basket_items.groupBy(*basket_cols).count()
    wide_baskets = top_n(sizes, [F.desc("count"), *basket_cols], _WIDE_BASKETS).select(
        *basket_cols, F.expr("shiftleft(1L, position - 1)").alias("bit")
    )
    flagged = basket_items.join(
        F.broadcast(materialize(wide_baskets)), list(basket_cols), "left"
    )
    items = materialize(
        flagged.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.zeroifnull(F.bit_or("bit")).alias("mask"))
        .where(F.col("baskets") >= min_support)
        .withColumn("id", F.monotonically_increasing_id())
    )

    num_wider_baskets = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
    prefix_rows = (
        skew_join(flagged, items, "item")
        .where(F.isnull("bit") | (num_wider_baskets >= min_support - 1))
        .select(*basket_cols, F.isnull("bit").alias("is_narrow"), "id")
    )
    pairs = (
        candidate_pairs(prefix_rows, [*basket_cols, "is_narrow"], "id")
        .groupBy("first", "second")
        .agg(F.count_if("is_narrow").alias("narrow"))
    )

    for side in ("first", "second"):
        details = F.struct("item", "baskets", "mask").alias(f"{side}_item")
        pairs = skew_join(pairs, items.select(F.col("id").alias(side), details), side)
    first = F.col("first_item")
    second = F.col("second_item")
    support = F.col("narrow") + F.bit_count(first["mask"].bitwiseAND(second["mask"]))
    ordered_pairs = (
        F.struct(
            left["item"].alias("item"),
            right["item"].alias("other"),
            left["baskets"].alias("item_baskets"),
            right["baskets"].alias("other_baskets"),
        )
        for left, right in ((first, second), (second, first))
    )
    frequent = pairs.withColumn("shared", support).where(F.col("shared") >= min_support)
    return frequent.select(F.inline(F.array(*ordered_pairs)), "shared")


def candidate_pairs(
    df: DataFrame, block_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Generate all pairs (``first`` < ``second``) of each block's pre-filtered, distinct members.

    Large blocks are split into tiles of a few hundred members, and each pair of tiles is
    processed independently, so no single row or task has to hold an entire block.
    """
    sizes = df.groupBy(*block_cols).count().where(F.col("count") > 1)
    tile = F.pmod(F.xxhash64(member_col), F.ceil(F.col("count") / _TILE_SIZE)).alias(
        "tile"
    )
    tiles = materialize(
        skew_join(df, sizes, block_cols)
        .groupBy(*block_cols, tile)
        .agg(F.collect_list(member_col).alias("members"))
    )
    right_tiles = tiles.withColumnsRenamed(
        {"tile": "partner_tile", "members": "partners"}
    )
    tile_pairs = skew_join(
        tiles, right_tiles, block_cols, where=F.col("tile") <= F.col("partner_tile")
    )
    return (
        spread(tile_pairs, *block_cols, "tile", "partner_tile")
        .withColumn("member", F.explode("members"))
        .withColumn("partner", F.explode("partners"))
        .where(
            (F.col("tile") != F.col("partner_tile"))
            | (F.col("member") < F.col("partner"))
        )
        .select(
            *block_cols,
            F.least("member", "partner").alias("first"),
            F.greatest("member", "partner").alias("second"),
        )
    )
