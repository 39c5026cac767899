"""Packing documents into training sequences of several allowed lengths."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.llm.best_fit import pack_items
from playlore.llm.steps import materialize_with_metric
from playlore.operators.joins import skew_join, spread

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
SHARD_CHUNKS = 2000

_PLACEMENT_SCHEMA = (
    "doc_id long, token_start long, n_tokens int, "
    "sequence_id long, capacity int, sequence_start int"
)


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_breakeven: int = 49_152,
) -> dict[int, float]:
    """Return the compute cost of each sequence length, in token equivalents.

    The cost is the sum of a fixed ``overhead``, the token count including padding, and a quadratic
    attention term that equals the token count at ``attention_breakeven`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_breakeven
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_chunks: int = SHARD_CHUNKS,
) -> DataFrame:
    """Assign every token of the documents (``doc_id``, ``n_tokens``) to exactly one sequence.

    The keys of ``costs`` are the allowed sequence lengths. A document is split only if it exceeds
    the maximum length, into chunks of that length plus a remainder. Each output row places
    ``n_tokens`` tokens of a document, starting at ``token_start``, at offset ``sequence_start`` in
    sequence ``sequence_id``, whose length is ``capacity``. A document with a null or non-positive
    token count gets one row with 0 tokens and no sequence. Rows with duplicate or null ids are all
    packed, and other columns are ignored.

    Chunks are hash-partitioned into shards of about ``shard_chunks``, each packed independently.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    max_length = max(costs)
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    doc_lengths, chunk_count = materialize_with_metric(
        docs.select(
            F.col("doc_id").cast("long"),
            length.alias("length"),
            F.monotonically_increasing_id().alias("row"),
        ),
        F.sum(F.ceil(F.col("length") / max_length)),
    )
    # Shard by id so that the result does not depend on input partitioning. Only duplicate ids,
    # which could skew a shard, are salted with their row position.
    keyed_docs = doc_lengths.withColumn("key", F.xxhash64("doc_id"))
    duplicate_keys = keyed_docs.groupBy("key").count().where("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col("row"))
    chunk_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))
    remaining_tokens = F.col("length") - F.col("token_start")
    n_shards = (chunk_count or 0) // shard_chunks + 1
    chunks = (
        skew_join(keyed_docs.where("length > 0"), duplicate_keys, "key", "left")
        .withColumn("token_start", F.explode(chunk_starts))
        .select(
            "doc_id",
            "token_start",
            F.least(remaining_tokens, F.lit(max_length)).cast("int").alias("n_tokens"),
            F.pmod(F.xxhash64("key", "token_start", salt), F.lit(n_shards)).alias(
                "shard"
            ),
        )
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs, n_shards)

    placements = (
        spread(chunks, "shard").groupBy("shard").applyInArrow(pack, _PLACEMENT_SCHEMA)
    )
    zero_columns = (F.lit(0).alias(name) for name in ("token_start", "n_tokens"))
    empty_docs = doc_lengths.where("length = 0").select("doc_id", *zero_columns)
    return placements.unionByName(empty_docs, allowMissingColumns=True)


def fill_sequences(
    placements: DataFrame, tokenized_docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build the sequences planned by ``pack_sequences`` from the documents' ``token_ids``.

    Each row has a ``sequence_id``, its ``token_ids`` padded to capacity, and the ``starts`` of its
    chunks, for masking attention between them. Placements reference documents only by id, so rows
    with the same id, including null, all use the tokens of the longest one.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("id")).alias("key")
    longest_token_ids = F.max(F.struct(F.size("token_ids"), "token_ids"))["token_ids"]
    doc_tokens = tokenized_docs.groupBy(join_key).agg(
        longest_token_ids.alias("token_ids")
    )
    chunk_token_ids = F.slice(
        "token_ids", F.col("token_start").cast("int") + 1, F.col("n_tokens")
    )
    chunks = F.sort_array(
        F.collect_list(F.struct("sequence_start", chunk_token_ids.alias("ids")))
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("load")).cast("int")
    )
    return (
        skew_join(
            placements.where("n_tokens > 0").select("*", join_key), doc_tokens, "key"
        )
        .groupBy("sequence_id", "capacity")
        .agg(chunks.alias("chunks"), F.sum("n_tokens").alias("load"))
        .select(
            "sequence_id",
            F.concat(F.flatten("chunks.ids"), padding).alias("token_ids"),
            F.col("chunks.sequence_start").alias("starts"),
        )
    )


def _pack_shard(
    chunks: pa.Table, costs: Mapping[int, float], n_shards: int
) -> pa.Table:
    chunks = chunks.sort_by([("doc_id", "ascending"), ("token_start", "ascending")])
    bins, offsets, capacities = pack_items(chunks["n_tokens"].to_pylist(), costs)
    return pa.table(
        {name: chunks[name] for name in ("doc_id", "token_start", "n_tokens")}
        | {
            "sequence_id": np.array(bins, np.int64) * n_shards
            + chunks["shard"].to_numpy(),
            "capacity": np.array(capacities, np.int32)[bins],
            "sequence_start": np.array(offsets, np.int32),
        }
    )
