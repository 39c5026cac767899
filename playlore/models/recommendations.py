"""Artist recommendations from a low-rank factorisation of the play count matrix.

An artist's score for a user measures how much similar users play that artist. Comparing users
directly would require an all-pairs join, so user vectors are projected onto the top singular
vectors, computed by randomised subspace iteration (Halko et al., 2011). Every step multiplies by
the full (user, artist) count matrix, with no sampling or pruning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.audience.profiles import count_plays_by_artist
from playlore.operators.inner_products import top_n_inner_products
from playlore.operators.joins import skew_join
from playlore.operators.sparse import SparseMatrix
from playlore.storage.scratch import materialize


def recommend_artists(
    listens: DataFrame, size: int = 10, rank: int = 64, passes: int = 3
) -> DataFrame:
    """Recommend ``size`` unplayed artists per user, or fewer if there are not enough candidates."""
    users, artists, interactions = _build_interactions(
        materialize(count_plays_by_artist(listens))
    )

    def build_matrix(column_ids: DataFrame, *entry_cols: str) -> SparseMatrix:
        return SparseMatrix.of(
            interactions.select(*entry_cols), column_ids.count(), rank
        )

    def map_ids_to_keys(vectors: DataFrame, id_lookup: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        return id_lookup.join(vectors, "id").select(id_lookup.columns[0], vector)

    user_artist = build_matrix(artists, "user", "artist", "telling")
    artist_user = build_matrix(users, "artist", "user", "telling")
    noise = F.array(
        *(F.xxhash64("artist_key", F.lit(dim)) / 2.0**63 for dim in range(rank))
    )
    basis = artists.select("id", noise.alias("vector"))
    for _ in range(passes):
        product = artist_user.times(materialize(user_artist.times(basis)))
        basis = _orthonormalise(materialize(product), rank)
    user_factors = materialize(user_artist.times(basis))
    artist_factors = build_matrix(users, "artist", "user", "weight").times(user_factors)
    return top_n_inner_products(
        materialize(map_ids_to_keys(user_factors, users)),
        map_ids_to_keys(artist_factors, artists),
        interactions.select("username", "artist_key"),
        size,
    )


def _build_interactions(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the users and artists, each with an ``id``, and their weighted interactions.

    ``weight`` is the play count normalised per user; ``telling`` discounts it by artist popularity.
    """

    def assign_ids(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("id", F.monotonically_increasing_id()))

    users = assign_ids(counts.groupBy("username").agg(F.sum("count").alias("plays")))
    # The square root of the play share gives every user a unit vector, regardless of activity.
    weight = F.sqrt(F.col("count") / F.col("plays")).alias("weight")
    interactions = skew_join(counts, users, "username").select(
        "username", "artist_key", F.col("id").alias("user"), weight
    )
    artists = assign_ids(
        interactions.groupBy("artist_key").agg(
            F.sqrt(F.sum("weight") + 1).alias("fame")
        )
    )
    interactions = skew_join(
        interactions, artists.withColumnRenamed("id", "artist"), "artist_key"
    )
    discounted = F.col("weight") / F.col("fame")
    return (
        users,
        artists,
        materialize(interactions.withColumn("telling", discounted).drop("fame")),
    )


def _orthonormalise(vectors: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise the columns of a tall-and-skinny matrix using its Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            rows = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(-1, rank)
                .astype(np.float64)
            )
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    gram = np.zeros((rank, rank))
    for cell, total in partials.groupBy("cell").sum("part").collect():
        gram.flat[cell] = total
    eigvals, eigvecs = np.linalg.eigh(gram)
    # Zero out directions that the data does not span (near-zero eigenvalues).
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
    )

    @F.arrow_udf("array<double>")
    def whiten(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy().reshape(-1, rank) @ whitening
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * rank, values.ravel())

    return vectors.withColumn("vector", whiten("vector"))
