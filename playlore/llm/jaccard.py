"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Prune documents with too many unique shingles to match any other. This single pass eliminates
   most of a corpus.
2. Deduplicate the shingle sets of the remaining documents.
3. Index the sets in size-bounded shards. Shingles that occur in exactly the same sets share one
   posting list, weighted by the number of shingles it represents.
4. Use the prefix filter to route each set to the shards that may contain a match of equal or
   greater size, then run a T-occurrence search there. When only the groups are needed, skip shards
   with no possible match outside the set's known group.

Shingles are compared by 64-bit hash. Posting lists are never truncated and no matches are dropped.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlore.llm.components import find_component_roots
from playlore.llm.documents import DOCUMENT_KEY, with_document_key, join_results
from playlore.llm.shard_search import ShardedIndex, extract_edges
from playlore.llm.shingles import find_provably_unique_docs, shingle_set
from playlore.llm.steps import broadcast_if_small, materialize, materialize_with_metric
from playlore.operators.joins import skew_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
POSTINGS_PER_SHARD = 100_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to each row.

    Documents are compared by their distinct shingles, with ASCII letters lower-cased. Text shorter
    than a shingle counts as one shingle; null or blank text has none and never matches. Rows match
    if their Jaccard similarity is at least ``min_similarity``. ``n_links`` counts a row's matches,
    including duplicate rows. ``component_id`` is the smallest ``doc_id`` in the row's connected
    component, including its own, and is null only if every id in the component is null.
    """
    join = JaccardJoin.of(docs, shingle_words, min_similarity)
    canonical_id = F.col("leader.doc_key")
    results = join.groups().select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.nullif(canonical_id, F.col("doc_key")).alias("component_id"),
        "n_links",
    )
    doc_id = F.col("doc_id").cast("long")
    component_id = F.coalesce("component_id", doc_id)
    return join_results(join.rows, results).withColumn("component_id", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    Null ids sort last, and ties are broken by row hash. Texts without words belong to no group and
    are kept, but rows with the same id and text are still deduplicated.
    """
    join = JaccardJoin.of(docs, shingle_words, min_similarity)
    duplicate_keys = broadcast_if_small(
        *materialize_with_metric(join.followers(), F.count("*"))
    )
    deduped = skew_join(
        join.rows.select(*DOCUMENT_KEY, "row"),
        duplicate_keys,
        DOCUMENT_KEY,
        "left_anti",
    )
    # Deduplicating by key shuffles the texts, so skip it when the keys are already unique.
    if not join.members.groupBy(*DOCUMENT_KEY).count().where("count > 1").isEmpty():
        window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        deduped = deduped.withColumn("repeat", F.row_number().over(window)).where(
            "repeat = 1"
        )
    return deduped.select("row.*")


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for similarity search.

    Derived DataFrames are materialized, so computing results does not rescan the text.
    """

    rows: DataFrame  # input rows with DOCUMENT_KEY
    loners: (
        DataFrame  # DOCUMENT_KEY and n_shingles of documents proven to have no match
    )
    members: DataFrame  # DOCUMENT_KEY, n_shingles and fingerprint (null if no words) of other rows
    sets: DataFrame  # set_id, fingerprint, copies and the key of the first document
    index: ShardedIndex

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_similarity: float = SIMILARITY_THRESHOLD,
        shard_postings: int = POSTINGS_PER_SHARD,
    ) -> Self:
        if shingle_words < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )
        threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        keyed_docs = with_document_key(docs)
        texts = keyed_docs.drop("row")
        unique_docs, num_unique = materialize_with_metric(
            find_provably_unique_docs(texts, shingle_words, threshold), F.count("*")
        )
        shingles = shingle_set(F.col("text"), shingle_words)
        candidates = skew_join(
            texts,
            broadcast_if_small(unique_docs.select(*DOCUMENT_KEY), num_unique),
            DOCUMENT_KEY,
            "left_anti",
        )
        members = materialize(
            candidates.select(*DOCUMENT_KEY, shingles.alias("set")).select(
                *DOCUMENT_KEY, "set.*"
            )
        )
        sets = materialize(
            members.where("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        index = ShardedIndex.of(sets, threshold, shard_postings)
        members = members.drop("shingles")
        sets = sets.drop("shingles", "n_shingles")
        return cls(keyed_docs, unique_docs, members, sets, index)

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_a``, ``set_b``, ``similarity``."""
        return self.index.links()

    def groups(self) -> DataFrame:
        """Return ``DOCUMENT_KEY``, ``n_shingles``, ``n_links`` and ``leader`` for each document.

        ``leader`` is the key of the group's canonical document.
        """
        link_summary = self.index.link_summary()
        nodes = (
            link_summary.select("node", "partners")
            .unionByName(
                find_component_roots(extract_edges(link_summary)),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.sum("partners").alias("partners"), F.max("root").alias("root"))
        )
        n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
        sets = self._led_sets(nodes).select(
            "fingerprint", "leader", n_links.alias("n_links")
        )
        members = skew_join(self.members.distinct(), sets, "fingerprint", "left")
        return members.unionByName(self.loners, allowMissingColumns=True).select(
            *DOCUMENT_KEY,
            "n_shingles",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader", F.struct(*DOCUMENT_KEY)).alias("leader"),
        )

    def followers(self) -> DataFrame:
        """Return the ``DOCUMENT_KEY`` of each non-canonical document, without counting matches."""
        sets = self._led_sets(find_component_roots(self.index.spanning_edges()))
        members = skew_join(self.members.distinct(), sets, "fingerprint")
        return members.where(F.struct(*DOCUMENT_KEY) != F.col("leader")).select(
            *DOCUMENT_KEY
        )

    def _led_sets(self, roots: DataFrame) -> DataFrame:
        """Left join the sets to ``roots`` and add each group's canonical key as ``leader``."""
        sets = self.sets.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        sets = sets.withColumn("root", F.coalesce("root", "set_id"))
        return skew_join(
            sets, sets.groupBy("root").agg(F.min("first").alias("leader")), "root"
        )
