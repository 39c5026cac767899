"""Song embeddings that place consecutively played songs close together.

Each song's vector is initialised randomly, then repeatedly replaced by the normalised sum of its
neighbours' vectors (iterated random projection, as in Chen et al., 2019). Each step is a tiled
sparse matrix product, so unlike with Word2Vec no single machine has to hold the vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.functions.songs import (
    SONG_HASH_COLUMNS,
    SONG_KEY,
    filter_valid_plays,
    with_song_hash,
    with_song_key,
)
from playlore.operators.joins import skew_join
from playlore.operators.ranking import with_row_index
from playlore.operators.sparse import SparseMatrix
from playlore.operators.timeline import Timeline, plan_slices
from playlore.storage.scratch import materialize, materialize_with_count


def embed_songs(
    listens: DataFrame,
    dimensions: int = 32,
    min_plays: int = 5,
    steps: int = 4,
    max_gap_seconds: int = 1_800,
) -> DataFrame:
    """Return a unit-length embedding for each song with at least ``min_plays`` distinct plays."""
    play_counts = (
        with_song_key(Timeline.of_plays(listens).rows())
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("plays"))
        .where(F.col("plays") >= min_plays)
    )
    # Assign ids in song key order, so sorting by id is equivalent to sorting by key.
    indexed = with_row_index(play_counts, SONG_KEY, "id").withColumn(
        "id", F.col("id").cast("int")
    )
    songs, num_songs = materialize_with_count(indexed.drop("total"))
    transitions = materialize(
        _extract_song_transitions(listens, songs, max_gap_seconds)
    )
    edges = transitions.union(transitions.select("id", "previous_id")).union(
        songs.select("id", "id")
    )
    adjacency = SparseMatrix.of(
        edges.withColumn("count", F.lit(1)), num_songs, dimensions
    )

    axes = range(dimensions)
    initial_vector = F.array(
        *(F.xxhash64(*SONG_KEY, F.lit(f"axis_{n}")) / 2.0**63 for n in axes)
    )
    norm = F.sqrt(sum(F.col("vector")[axis] ** 2 for axis in axes))
    normalised = F.array(
        *((F.col("vector")[axis] / F.col("norm")).cast("float") for axis in axes)
    )

    vectors = songs.select("id", initial_vector.alias("vector"))
    for _ in range(steps):
        summed = adjacency.times(vectors).withColumn("norm", norm)
        vectors = materialize(summed.select("id", normalised.alias("vector")))
    return songs.join(vectors, "id").select(
        *SONG_KEY, "plays", F.col("vector").alias("embedding")
    )


def _extract_song_transitions(
    listens: DataFrame, songs: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return one ``(previous_id, id)`` row per pair of consecutive plays of different songs."""
    plays = with_song_hash(with_song_key(filter_valid_plays(listens))).drop(*SONG_KEY)
    plays = skew_join(plays, with_song_hash(songs), SONG_HASH_COLUMNS)
    sort_columns = ("start_song", "id")
    return (
        Timeline.of(
            plays.select("username", *sort_columns), sort_columns, plan_slices(listens)
        )
        .rows()
        .where(F.col("start_song") - F.col("previous_start_song") <= max_gap_seconds)
        .where(F.col("id") != F.col("previous_id"))
        .select("previous_id", "id")
    )
