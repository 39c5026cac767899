"""Jaccard similarity join over a sharded inverted index of shingle sets."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.llm.batches import iter_groups
from playlore.llm.components import find_component_roots, compute_star_edges
from playlore.llm.divide_skip import InvertedIndex
from playlore.llm.steps import materialize, materialize_with_metric
from playlore.operators.joins import skew_join, spread

# Approximate limit on the query sets that search a shard in one task. Above it, the shard is
# replicated.
PARTY_SETS = 5_000

ShardReporter = Callable[["_Shard", pa.RecordBatch], Iterator[pa.RecordBatch]]

_PAYLOAD_COLUMNS = ("set_id", "n_shingles", "copies", "lists.list_id", "lists.weight")
_PARTITION_KEY = ("shard", "party")


@dataclass(frozen=True)
class ShardedIndex:
    """An index of the sets that share enough shingles to have a match, with their posting lists."""

    profiles: DataFrame
    threshold: Fraction
    shard_postings: int
    shards: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction, shard_postings: int) -> Self:
        """Index a materialized table of ``set_id``, ``n_shingles``, ``shingles`` and ``copies``."""
        profiles, num_postings = materialize_with_metric(
            _build_set_profiles(sets, threshold), _count_postings()
        )
        return cls(
            profiles,
            threshold,
            shard_postings,
            (num_postings or 0) // shard_postings + 1,
        )

    def links(self) -> DataFrame:
        """Return each matching pair of sets once, as ``set_a``, ``set_b`` and ``similarity``."""
        schema = "set_a long, set_b long, similarity double"
        return _search_shards(self.visits(), self.threshold, _list_links, schema)

    def link_summary(self) -> DataFrame:
        """Summarise all matches without emitting a row per pair, regardless of component size.

        Rows with a ``root`` are edges that preserve the connected components. Summing ``partners``
        per ``node`` gives the number of matching documents in other sets.
        """
        return self._summary(self.visits())

    def spanning_edges(self) -> DataFrame:
        """Return edges from a ``node`` to a smaller ``root`` that preserve the connected components.

        Matches within a known component cannot change connectivity, so the search skips them.
        This makes the cost of a cluster of mutual near duplicates linear rather than quadratic.
        """
        known_roots = self.crowd_roots()
        if known_roots is None:
            return self._edges(self.visits())
        return self._edges(self.visits_between(known_roots)).unionByName(known_roots)

    def crowd_roots(self) -> DataFrame | None:
        """Find connected components among the sets that overflow a shard, or None if no sets do.

        These sets are sharded twice, by independent anchors, and search only their own shard. The
        two partitionings overlap heavily, so few members of a cluster fall outside its component.
        """
        if self._crowded(self.profiles, "anchor").isEmpty():
            return None
        first_pass, second_pass = (
            skew_join(
                self.profiles, self._crowded(self.profiles, anchor), anchor
            ).select(
                _part_hash(anchor).alias("shard"),
                F.lit(pass_id).alias("party"),
                *_PAYLOAD_COLUMNS,
            )
            for pass_id, anchor in enumerate(("anchor", "second_anchor"))
        )
        indexed_flags = F.explode(F.lit([True, False]))
        return find_component_roots(
            self._edges(
                first_pass.union(second_pass).withColumn("indexed", indexed_flags)
            )
        )

    def visits(self) -> DataFrame:
        """Route each set to its own shard (``indexed``) and to every shard that may hold a match."""
        sets = self._sharded(self.profiles)
        routes = skew_join(
            self._probes(sets),
            self._offers(sets),
            "list_id",
            where=_is_before_last_rank(),
        )
        return _route_to_shards(sets, routes)

    def visits_between(self, roots: DataFrame) -> DataFrame:
        """Route sets to the shards that may hold a match outside their component in ``roots``."""
        with_roots = self.profiles.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "set_id"))
        # Reshard large components by root, so the sets they still need to search span few shards.
        anchor = F.when(F.isnull("parts"), F.col("anchor")).otherwise(F.col("root"))
        with_parts = skew_join(
            with_roots, self._crowded(with_roots, "root"), "root", "left"
        )
        sets = self._sharded(
            materialize(with_parts.withColumn("anchor", anchor).drop("parts"))
        )

        sole_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias(
            "sole_root"
        )
        probes = self._probes(sets)
        prefix_index = self._offers(sets, sole_root)
        # Probe each list once per component, so its members never join to its own index entries.
        component_probes = probes.groupBy("list_id", "root").agg(
            F.min("rank").alias("rank")
        )
        is_cross_component = ~F.equal_null("root", "sole_root")
        candidates = skew_join(
            component_probes,
            prefix_index,
            "list_id",
            where=is_cross_component & _is_before_last_rank(),
        )
        routes = skew_join(
            probes,
            candidates.drop("rank"),
            ["list_id", "root"],
            where=_is_before_last_rank(),
        )
        return _route_to_shards(sets, routes)

    def _summary(self, routed_sets: DataFrame) -> DataFrame:
        schema = "node long, root long, partners long"
        return materialize(
            _search_shards(routed_sets, self.threshold, _summarise_links, schema)
        )

    def _edges(self, routed_sets: DataFrame) -> DataFrame:
        return extract_edges(self._summary(routed_sets))

    def _crowded(self, profiles: DataFrame, key: str) -> DataFrame:
        """Find the hot keys whose sets overflow a shard, and how many ``parts`` each needs."""
        num_parts = F.ceil(_count_postings() / self.shard_postings).alias("parts")
        return profiles.groupBy(key).agg(num_parts).where("parts > 1")

    def _sharded(self, profiles: DataFrame) -> DataFrame:
        """Assign each set a ``shard`` by its anchor, which matching sets usually share.

        Anchors that would overflow a shard are salted across as many shards as they need.
        """
        with_parts = skew_join(
            profiles, self._crowded(profiles, "anchor"), "anchor", "left"
        )
        return with_parts.withColumn(
            "shard", F.pmod(_part_hash("anchor"), F.lit(self.shards))
        )

    def _offers(self, sets: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build the prefix index: one row per list and shard, with the highest set rank as ``last``.

        Matching sets overlap in at least t of the larger set and 2t / (1 + t) of the smaller, so
        their shortest shared list is in both the larger's index prefix and the smaller's probe prefix.
        """
        prefixes = sets.withColumn("list_id", F.explode(_prefix_lists(self.threshold)))
        return prefixes.groupBy("list_id", "shard").agg(
            F.max(_set_sort_key()).alias("last"), *extra_aggs
        )

    def _probes(self, sets: DataFrame) -> DataFrame:
        """Return the posting lists that each set probes for matches of higher ``rank``."""
        probe_list_id = F.explode(
            _prefix_lists(2 * self.threshold / (1 + self.threshold))
        )
        return (
            sets.drop("shard")
            .withColumn("rank", _set_sort_key())
            .withColumn("list_id", probe_list_id)
        )


def extract_edges(summary: DataFrame) -> DataFrame:
    return summary.where("root IS NOT NULL").select("node", "root")


def _count_postings() -> Column:
    return F.sum(F.size("lists"))


def _set_sort_key() -> Column:
    return F.struct("n_shingles", "set_id")


def _is_before_last_rank() -> Column:
    return F.col("rank") < F.col("last")


def _part_hash(anchor: str) -> Column:
    """Hash a set's anchor, adding a salt if the anchor is split into ``parts``."""
    return F.xxhash64(anchor, F.pmod(F.xxhash64(anchor, "set_id"), F.col("parts")))


def _meets_overlap_threshold(
    overlap: Column, min_fraction: Fraction, size: Column
) -> Column:
    return overlap * min_fraction.denominator >= size * min_fraction.numerator


def _build_set_profiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Collect the posting ``lists``, shortest first, of each set that shares enough shingles.

    ``anchor`` is the set's minimum shared shingle hash and ``second_anchor`` its minimum list id.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    posting_lists = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            F.bit_xor(F.xxhash64("set_id")).alias("list_id"),
        )
        .where("length > 1")
    )
    return (
        skew_join(postings, posting_lists, "shingle")
        .groupBy("set_id", "length", "list_id")
        .agg(F.count("*").alias("weight"), F.min("shingle").alias("anchor"))
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list_id", "weight"))).alias(
                "lists"
            ),
            F.sum("weight").alias("shared"),
            F.min("anchor").alias("anchor"),
            F.min("list_id").alias("second_anchor"),
        )
        .join(sets.select("set_id", "n_shingles", "copies"), "set_id")
        .where(
            _meets_overlap_threshold(F.col("shared"), threshold, F.col("n_shingles"))
        )
    )


def _prefix_lists(min_fraction: Fraction) -> Column:
    """Take a set's shortest lists until the remaining weight is below ``min_fraction`` of its size."""

    def extend_prefix(acc: Column, entry: Column) -> Column:
        in_prefix = _meets_overlap_threshold(
            acc["left"], min_fraction, F.col("n_shingles")
        ).cast("int")
        remaining = acc["left"] - entry["weight"]
        return F.struct(
            remaining.alias("left"), (acc["taken"] + in_prefix).alias("taken")
        )

    initial = F.struct(F.col("shared").alias("left"), F.lit(0).alias("taken"))
    return F.slice(
        "lists.list_id", 1, F.aggregate("lists", initial, extend_prefix)["taken"]
    )


def _route_to_shards(sets: DataFrame, routes: DataFrame) -> DataFrame:
    """Route query sets to shards, salted by ``party``, and replicate each shard once per salt."""
    routes = materialize(routes.select("set_id", "shard").distinct())
    replica_counts = routes.groupBy("shard").agg(
        F.ceil(F.count("*") / PARTY_SETS).alias("parties")
    )
    salt = F.pmod(F.xxhash64("set_id"), F.col("parties")).alias("party")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party")
    salted_routes = skew_join(routes, replica_counts, "shard").select(
        "set_id", "shard", salt
    )
    query_sets = skew_join(
        salted_routes, sets.select(*_PAYLOAD_COLUMNS), "set_id"
    ).withColumn("indexed", F.lit(False))
    indexed_sets = skew_join(sets, replica_counts, "shard").select(
        "shard", all_salts, *_PAYLOAD_COLUMNS
    )
    return indexed_sets.withColumn("indexed", F.lit(True)).unionByName(query_sets)


class _Shard:
    """An in-memory index of one shard's sets, numbered by size and probed by streamed query sets."""

    def __init__(self, batches: list[pa.RecordBatch], threshold: Fraction):
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        self.ids = table["set_id"].to_numpy()
        self.sizes = table["n_shingles"].to_numpy()
        self.copies = table["copies"].to_numpy()
        list_ids = table["list_id"].combine_chunks()
        set_indices = pc.list_parent_indices(list_ids)
        self._index = InvertedIndex(
            list_ids.flatten().to_numpy(), set_indices.to_numpy()
        )
        self._threshold = threshold

    def search(
        self, guests: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query set's row index, its matches ranked after it by size, and their overlaps."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sort_keys = zip(guests["n_shingles"].to_pylist(), guests["set_id"].to_pylist())
        for row, (size, set_id) in enumerate(sort_keys):
            max_size = size * denominator // numerator
            tie_start, tie_end, end = self.sizes.searchsorted(
                [size, size + 1, max_size + 1]
            )
            start = int(
                tie_start + self.ids[tie_start:tie_end].searchsorted(set_id, "right")
            )
            if start < end:
                min_overlaps = -(
                    -numerator
                    * (size + self.sizes[start:end])
                    // (numerator + denominator)
                )
                ids_and_weights = (
                    guests[c][row].values.to_numpy().tolist()
                    for c in ("list_id", "weight")
                )
                yield row, *self._index.search(
                    dict(zip(*ids_and_weights)), start, min_overlaps
                )


def _search_shards(
    routed_sets: DataFrame, threshold: Fraction, reporter: ShardReporter, schema: str
) -> DataFrame:
    """Index each shard in turn and apply ``reporter`` to each batch of its query sets."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, indexed), group_batches in iter_groups(
            batches, *_PARTITION_KEY, "indexed"
        ):
            if indexed:
                shard = _Shard(list(group_batches), threshold)
            else:
                for query_batch in group_batches:
                    yield from reporter(shard, query_batch)

    sorted_sets = spread(routed_sets, *_PARTITION_KEY).sortWithinPartitions(
        *_PARTITION_KEY, F.desc("indexed")
    )
    return sorted_sets.mapInArrow(search_partition, schema)


def _list_links(shard: _Shard, guests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = guests["set_id"].to_numpy()
    sizes = guests["n_shingles"].to_numpy()
    for row, matches, overlaps in shard.search(guests):
        yield pa.record_batch(
            {
                "set_a": np.full(len(matches), ids[row]),
                "set_b": shard.ids[matches],
                "similarity": overlaps / (sizes[row] + shard.sizes[matches] - overlaps),
            }
        )


def _summarise_links(shard: _Shard, guests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    num_indexed = len(shard.ids)
    ids = np.concatenate([shard.ids, guests["set_id"].to_numpy()])
    query_copies = guests["copies"].to_numpy()
    match_counts = np.zeros(len(ids), np.int64)
    labels = ids.copy()
    for row, matches, _ in shard.search(guests):
        if len(matches):
            match_counts[matches] += query_copies[row]
            match_counts[num_indexed + row] = shard.copies[matches].sum()
            labels[num_indexed + row] = label = labels[matches[0]]
            if (labels[matches] != label).any():
                labels[np.isin(labels, labels[matches])] = label
    nodes, roots = compute_star_edges(ids, labels)
    yield pa.record_batch(
        {"node": nodes, "root": roots, "partners": np.zeros_like(nodes)}
    )
    has_matches = match_counts > 0
    null_roots = pa.nulls(int(has_matches.sum()), pa.int64())
    yield pa.record_batch(
        {
            "node": ids[has_matches],
            "root": null_roots,
            "partners": match_counts[has_matches],
        }
    )
