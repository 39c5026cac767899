"""Exact maximum inner product search between two tables of vectors, with norm-based pruning."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join, spread
from playlore.operators.ranking import top_n_per_group, with_row_index
from playlore.storage.scratch import materialize

BLOCK_SIZE = 1024
# Blocks per block group (the ``shelf`` column). A query is shuffled once per group it probes.
SHELF_BLOCKS = 32

_SCORES_AT_ONCE = 2**20


def top_n_inner_products(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    n: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``n`` items by ``score``, with a 1-based ``position``.

    ``queries`` (materialized) and ``items`` each have a key and a ``vector``; ``excluded`` holds
    the key pairs to skip. Ties are broken by larger item norm, then by smaller key.

    Items are split into blocks by descending norm, as in LEMP (Teflioudi et al., 2015). The first
    block gives each query a score threshold. An inner product is bounded by the product of the
    norms, so the query then probes, group by group, only the blocks that can reach the threshold.
    """
    query_key = queries.columns[0]
    item_key = items.columns[0]
    ranked = with_row_index(
        items.withColumn("order", -_l2_norm()), ["order", item_key], "rank"
    )
    ranked = ranked.withColumn("block", F.floor((F.col("rank") - 1) / block_size))
    ranked = materialize(
        ranked.withColumn("shelf", F.ceil(F.col("block") / SHELF_BLOCKS))
    )
    excluded_ranks = materialize(
        skew_join(excluded, ranked.select(item_key, "shelf", "rank"), item_key)
        .repartition(query_key, "shelf")
        .groupBy(query_key, "shelf")
        .agg(F.collect_list("rank").alias("barred"))
    )

    def score_probes(probes: DataFrame) -> DataFrame:
        return _score_blocks(probes, excluded_ranks, ranked, n, block_size)

    zero = F.lit(0).cast("long")
    initial = materialize(
        score_probes(queries.withColumns({"shelf": zero, "last": zero}))
    )
    thresholds = initial.groupBy(query_key).agg(
        F.when(F.count("*") == n, F.min("score")).alias("to_beat")
    )
    # The maximum norms of blocks 1, 2, 4, 8 and so on: at most a few dozen rows to collect.
    norm_bounds = ranked.where(
        (F.bit_count("block") == 1) & ((F.col("rank") - 1) % block_size == 0)
    )
    block_limits = [
        F.when(
            F.isnull("to_beat") | (F.col("length") * -bound.order >= F.col("to_beat")),
            min(2 * bound.block - 1, (bound.total - 1) // block_size),
        )
        for bound in norm_bounds.select("block", "order", "total").collect()
    ]
    candidates = initial
    if block_limits:
        remaining_probes = (
            queries.join(thresholds, query_key, "left")
            .withColumn("length", _l2_norm())
            .withColumn("last", F.greatest(F.lit(None), *block_limits).cast("long"))
            .withColumn("shelves", F.ceil(F.col("last") / SHELF_BLOCKS))
            .withColumn("shelf", F.explode(F.sequence(F.lit(1), "shelves")))
            .withColumn("last", F.least("last", F.col("shelf") * SHELF_BLOCKS))
            .select(query_key, "vector", "shelf", "last")
        )
        candidates = initial.unionByName(score_probes(remaining_probes))
    top_items = top_n_per_group(candidates, [query_key], [F.desc("score"), "rank"], n)
    return top_items.select(query_key, "position", item_key, "score")


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))


def _score_blocks(
    visits: DataFrame, barred: DataFrame, ranked: DataFrame, n: int, block_size: int
) -> DataFrame:
    """Return the top ``n`` items per probe in ``visits``, from its ``shelf`` up to block ``last``.

    Probes of the same blocks are salted into buckets about as large as those blocks combined.
    """
    query_key = visits.columns[0]
    item_key = ranked.columns[0]
    bucket_size = (
        F.greatest(F.col("last") - 1, F.lit(0)) % SHELF_BLOCKS + 1
    ) * block_size
    bucket_counts = visits.groupBy("shelf", "last").agg(
        F.ceil(F.count("*") / bucket_size).alias("parties")
    )
    bucket_counts = materialize(bucket_counts)
    probes = skew_join(
        visits.join(barred, [query_key, "shelf"], "left"),
        bucket_counts,
        ["shelf", "last"],
    )
    probes = probes.withColumn("party", F.pmod(F.xxhash64(query_key), F.col("parties")))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    blocks = skew_join(
        ranked, bucket_counts, "shelf", where=F.col("block") <= F.col("last")
    )
    blocks = blocks.withColumn("party", all_salts)

    def score_bucket(queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("rank").combine_chunks()
        batch_size = max(1, _SCORES_AT_ONCE // max(len(items), 1))
        starts = range(0, max(len(queries), 1), batch_size)
        return pa.concat_tables(
            score_batch(queries.slice(i, batch_size), items) for i in starts
        )

    def score_batch(queries: pa.Table, items: pa.Table) -> pa.Table:
        top_indices = np.zeros((len(queries), n), np.int64)
        top_scores = np.full(top_indices.shape, -np.inf)
        if len(queries) and len(items):
            left, right = (
                pc.list_flatten(side["vector"]).to_numpy() for side in (queries, items)
            )
            scores = left.reshape(len(queries), -1) @ right.reshape(len(items), -1).T
            excluded = queries["barred"].combine_chunks()
            parent_rows = pc.list_parent_indices(excluded).to_numpy()
            offsets = excluded.flatten().to_numpy() - items["rank"][0].as_py()
            scores[parent_rows[offsets < len(items)], offsets[offsets < len(items)]] = (
                -np.inf
            )
            all_rows = np.arange(len(queries))
            for k in range(min(n, len(items))):
                top_indices[:, k] = scores.argmax(axis=1)
                top_scores[:, k] = scores[all_rows, top_indices[:, k]]
                scores[all_rows, top_indices[:, k]] = -np.inf
        query_indices, offsets = np.nonzero(top_scores > -np.inf)
        item_indices = top_indices[query_indices, offsets]
        return pa.table(
            {
                query_key: queries[query_key].take(query_indices),
                item_key: items[item_key].take(item_indices),
                "rank": items["rank"].take(item_indices),
                "score": top_scores[query_indices, offsets],
            }
        )

    key_schema = ", ".join(" ".join(side.dtypes[0]) for side in (visits, ranked))
    left, right = (
        spread(side.drop("parties"), "last", "party").groupBy("last", "party")
        for side in (probes, blocks)
    )
    return left.cogroup(right).applyInArrow(
        score_bucket, f"{key_schema}, rank long, score double"
    )
