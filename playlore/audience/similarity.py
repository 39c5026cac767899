"""Jaccard similarity between artists' audiences and between listeners' artist sets."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.functions.songs import filter_valid_plays
from playlore.operators.cooccurrence import candidate_pairs, find_frequent_pairs
from playlore.operators.joins import skew_join, spread
from playlore.operators.overlap import USER_PAIR_KEY, shared_items, with_both_users
from playlore.operators.ranking import top_n_per_group
from playlore.storage.scratch import materialize

_ARTISTS_PER_TASK = 10_000
_WORD_BITS = 64
# An artist with more users than this is a hot key, so its pairs are generated by multiple tasks.
_CROWD = 256


def find_similar_artists(
    listens: DataFrame, size: int = 10, min_shared: int = 5
) -> DataFrame:
    """Find each artist's most similar artists with at least ``min_shared`` listeners in common.

    Artists with identical audiences are compared only once, using the first as a representative.
    Accounts that all play the same long list of artists therefore generate no candidate pairs
    among those artists, however many such accounts there are.
    """
    user_artists = _get_distinct_user_artists(listens)
    audiences = user_artists.groupBy("item").agg(
        F.count("*").alias("shared"), _set_fingerprint("username")
    )
    audiences = audiences.where(F.col("shared") >= min_shared)
    representative_by_set = audiences.groupBy("set").agg(
        F.min("item").alias("stand_in")
    )
    artists = materialize(
        skew_join(audiences, representative_by_set, "set").drop("set")
    )
    representatives = artists.where(F.col("item") == F.col("stand_in"))

    representative_listeners = skew_join(
        user_artists, representatives.select("item"), "item", "left_semi"
    )
    union_size = F.col("item_baskets") + F.col("other_baskets") - F.col("shared")
    pairs = find_frequent_pairs(
        representative_listeners, ["username"], min_shared
    ).select(
        "item", "other", "shared", (F.col("shared") / union_size).alias("similarity")
    )
    pairs = pairs.union(
        representatives.select("item", "stand_in", "shared", F.lit(1.0))
    )

    # Ties are broken by name, so only the first few artists with an identical audience can rank.
    # Keep size + 1 of them, because self-matches are removed afterwards.
    eligible = top_n_per_group(artists, ["stand_in"], ["item"], size + 1).select(
        "stand_in", "item"
    )
    order = [F.desc("similarity"), F.desc("shared"), "other_key"]
    expanded_pairs = skew_join(pairs, eligible.toDF("other", "other_key"), "other")
    top_pairs = top_n_per_group(expanded_pairs, ["item"], order, size + 1)
    members = artists.select("stand_in", "item").toDF("item", "artist_key")
    matches = skew_join(members, top_pairs, "item").where(
        F.col("artist_key") != F.col("other_key")
    )
    ranked = top_n_per_group(matches, ["artist_key"], order, size)
    return ranked.select("artist_key", "position", "other_key", "shared", "similarity")


def find_similar_listeners(
    listens: DataFrame,
    threshold: float = 0.5,
    min_artists: int = 10,
    bands: int = 80,
    band_size: int = 4,
) -> DataFrame:
    """Find user pairs whose artist sets have a Jaccard similarity of at least ``threshold``.

    Candidates come from prefix filtering on each user's rarest artists, which has no false
    negatives. Pairs whose MinHash sketches (``bands * band_size`` bits) differ too much are pruned
    before any shuffle, and the rest are verified exactly. Pruning misses about 0.2% of the pairs
    right at the threshold. Users with identical sets are searched only once, using the first as a
    representative.
    """
    user_artists = _get_distinct_user_artists(listens)
    artist_sets = user_artists.groupBy("username").agg(
        F.count("*").alias("size"), _set_fingerprint("item")
    )
    artist_sets = artist_sets.where(F.col("size") >= min_artists)
    representative_by_set = artist_sets.groupBy("set").agg(
        F.min("username").alias("stand_in")
    )
    users = materialize(
        skew_join(artist_sets, representative_by_set, "set").drop("set")
    )
    representatives = users.where(F.col("username") == F.col("stand_in")).select(
        "username", "size"
    )

    representative_items = materialize(
        skew_join(user_artists, representatives, "username")
    )
    candidates = materialize(
        _find_candidate_pairs(representative_items, threshold, bands, band_size)
    )
    candidate_users = materialize(
        candidates.select(
            F.explode(F.array(*USER_PAIR_KEY)).alias("username")
        ).distinct()
    )
    candidate_items = skew_join(user_artists, candidate_users, "username", "left_semi")
    overlaps = (
        shared_items(candidates, candidate_items, ["item"])
        .groupBy(*USER_PAIR_KEY)
        .count()
    )
    similarity = F.col("count") / (F.col("size_a") + F.col("size_b") - F.col("count"))
    similar_pairs = (
        with_both_users(overlaps, representatives)
        .select(
            *USER_PAIR_KEY,
            F.col("count").alias("shared"),
            similarity.alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )

    for representative_col, member_col in zip(USER_PAIR_KEY, ("first", "second")):
        members = users.select("stand_in", "username").toDF(
            representative_col, member_col
        )
        similar_pairs = skew_join(similar_pairs, members, representative_col).drop(
            representative_col
        )
    identical_pairs = candidate_pairs(users, ["stand_in", "size"], "username").select(
        "first", "second", F.col("size").alias("shared"), F.lit(1.0).alias("similarity")
    )
    return similar_pairs.unionByName(identical_pairs).select(
        F.least("first", "second").alias("user_a"),
        F.greatest("first", "second").alias("user_b"),
        "shared",
        "similarity",
    )


def _set_fingerprint(member_col: str) -> Column:
    """Fingerprint a ``set`` with two independent 64-bit XOR checksums, without collecting it."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), member_col)) for seed in range(2))
    ).alias("set")


def _get_distinct_user_artists(listens: DataFrame) -> DataFrame:
    user_artists = filter_valid_plays(listens).select(
        "username", F.lower("artist").alias("item")
    )
    return materialize(user_artists.distinct())


def _find_candidate_pairs(
    user_artists: DataFrame, threshold: float, bands: int, band_size: int
) -> DataFrame:
    """Find distinct user pairs that share a rare artist and have similar MinHash sketches.

    Uses prefix and positional filtering (Xiao et al., 2008). With each set sorted rarest first,
    the overlap of two sets is at most ``rest``, the length of the suffix starting at their first
    common artist. Popular artists sort last, so they generate no candidates for users with enough
    other artists.
    """
    popularity = user_artists.groupBy("item").agg(F.count("*").alias("fame"))
    popularity_window = Window.partitionBy("username").orderBy(F.desc("fame"), "item")
    prefix_items = (
        skew_join(user_artists, popularity, "item")
        .withColumn("rest", F.row_number().over(popularity_window))
        .where((F.col("rest") / F.col("size") >= threshold) & (F.col("fame") > 1))
    )
    sketches = _compute_minhash_sketches(user_artists, bands, band_size)
    word_cols = sketches.columns[1:]
    user_struct = F.struct("username", "size", "rest", *word_cols).alias("user")
    postings = materialize(
        prefix_items.join(sketches, "username").select("item", user_struct)
    )
    hot_keys = materialize(
        postings.groupBy("item").count().where(F.col("count") > _CROWD)
    )
    hot_postings, regular_postings = (
        skew_join(postings, hot_keys, "item", how) for how in ("left_semi", "left_anti")
    )

    first, second = F.col("first"), F.col("second")
    is_ordered = first["username"] < second["username"]
    # Spark greatly underestimates materialized postings, so hint a merge join to avoid a broadcast.
    right_postings = regular_postings.toDF("item", "second").hint("merge")
    pairs = skew_join(
        regular_postings.toDF("item", "first"), right_postings, "item", where=is_ordered
    )
    max_overlap = F.least(first["rest"], second["rest"])
    hamming_distance = sum(
        F.bit_count(first[word].bitwiseXOR(second[word])) for word in word_cols
    )
    # Each bit differs with this probability at the threshold. Allow three standard deviations.
    num_bits = bands * band_size
    mismatch_prob = max(1 - threshold, 0) / 2
    return (
        pairs.unionByName(candidate_pairs(hot_postings, ["item"], "user"))
        .where(
            max_overlap / (first["size"] + second["size"] - max_overlap) >= threshold
        )
        .where(
            hamming_distance
            <= num_bits * mismatch_prob
            + 3 * math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )
        .select(first["username"], second["username"])
        .toDF(*USER_PAIR_KEY)
        .distinct()
    )


def _compute_minhash_sketches(
    user_artists: DataFrame, bands: int, band_size: int
) -> DataFrame:
    """Compute a 1-bit MinHash sketch per ``username``, packed into 64-bit columns."""

    def pack_word(word_index: int) -> Column:
        bits = F.lit(0).cast("long")
        for row in range(band_size):
            bit_offset = F.col("band") * band_size + row - word_index * _WORD_BITS
            bit = F.call_function(
                "shiftleft", F.col(f"least_{row}").bitwiseAND(1), bit_offset
            )
            bits = bits.bitwiseOR(
                F.when(bit_offset.between(0, _WORD_BITS - 1), bit).otherwise(0)
            )
        return F.bit_or(bits).alias(f"word_{word_index}")

    def build_sketches(df: DataFrame) -> DataFrame:
        hashes = (F.xxhash64("hash", "band", F.lit(row)) for row in range(band_size))
        return (
            df.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
            .groupBy("username", "band")
            .agg(
                *(
                    F.min(value).alias(f"least_{row}")
                    for row, value in enumerate(hashes)
                )
            )
            .groupBy("username")
            .agg(*map(pack_word, range(math.ceil(bands * band_size / _WORD_BITS))))
        )

    # A typical user's min hashes are computed in one task. Only oversized sets need theirs shuffled.
    hashed = user_artists.select("username", "size", F.xxhash64("item").alias("hash"))
    is_oversized = F.col("size") > _ARTISTS_PER_TASK
    salt = F.pmod("hash", F.ceil(F.col("size") / _ARTISTS_PER_TASK))
    regular_sketches = build_sketches(spread(hashed.where(~is_oversized), "username"))
    return regular_sketches.union(
        build_sketches(spread(hashed.where(is_oversized), "username", salt))
    )
