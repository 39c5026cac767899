"""Listener models: churn prediction and segmentation by genre preference."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.functions.days import utc_date
from playlore.functions.songs import NO_GENRE, distinct_plays, filter_valid_plays
from playlore.storage.scratch import materialize, materialize_measured

_FEATURE_WINDOW_DAYS = 84


def predict_churn(
    listens: DataFrame, as_of: date, horizon_days: int = 14, active_days: int = 28
) -> DataFrame:
    """Predict the churn probability of each user active in the ``active_days`` before ``as_of``.

    A logistic regression on recency and frequency is trained with the cutoff shifted back by one
    horizon, so its labels also precede ``as_of``. ``churned`` is the observed outcome over the
    horizon and is included only for evaluation.
    """
    user_days = materialize(
        filter_valid_plays(listens)
        .select("username", utc_date().alias("date"))
        .distinct()
    )
    train_df = _build_churn_features(
        user_days, as_of - timedelta(horizon_days), horizon_days, active_days
    )
    train_df = train_df.select(
        array_to_vector(F.col("habits")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    train_df, churn_rate = materialize_measured(train_df, F.avg("label"))

    if churn_rate in (None, 0, 1):
        probability = F.lit(0.5 if churn_rate is None else churn_rate)
    else:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        weights = enumerate(model.coefficients.toArray().tolist())
        log_odds = model.intercept + sum(
            F.col("habits")[i] * weight for i, weight in weights
        )
        probability = 1 / (1 + F.exp(-log_odds))
    user_features = _build_churn_features(user_days, as_of, horizon_days, active_days)
    return user_features.select("username", probability.alias("probability"), "churned")


def segment_listeners(
    listens: DataFrame,
    snapshot: DataFrame,
    num_segments: int = 8,
    num_genres: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means on their share of plays in each of the most played genres."""
    play_counts = materialize(
        join_catalog(distinct_plays(listens), snapshot, "genre")
        .where(F.col("genre") != NO_GENRE)
        .groupBy("username", "genre")
        .count()
    )
    genre_totals = play_counts.groupBy("genre").agg(F.sum("count").alias("plays"))
    top_genres = [
        row.genre
        for row in genre_totals.orderBy(F.desc("plays"), "genre").take(num_genres)
    ]
    if not top_genres:
        return play_counts.select(
            "username", F.col("count").alias("plays"), F.lit(0).alias("segment")
        )

    def genre_share(genre: str) -> Column:
        return F.sum(
            F.when(F.col("genre") == genre, F.col("count")).otherwise(0)
        ) / F.sum("count")

    user_features = materialize(
        play_counts.where(F.col("genre").isin(top_genres))
        .groupBy("username")
        .agg(
            F.sum("count").alias("plays"),
            F.array(*map(genre_share, top_genres)).alias("shares"),
        )
    ).withColumn("features", array_to_vector(F.col("shares")))
    model = KMeans(
        k=num_segments, maxIter=50, tol=1e-3, seed=seed, predictionCol="segment"
    ).fit(user_features)
    return model.transform(user_features).select("username", "plays", "segment")


def _build_churn_features(
    user_days: DataFrame, as_of: date, horizon_days: int, active_days: int
) -> DataFrame:
    """Label recently active users and build ``habits`` features from days before ``as_of`` only."""
    days_ago = F.date_diff(F.lit(as_of), "date")

    def log_active_days(window_days: int) -> Column:
        return F.log1p(F.count_if(days_ago.between(1, window_days)))

    recency = F.min(F.when(days_ago >= 1, days_ago))
    features = F.array(
        F.log(recency),
        log_active_days(7),
        log_active_days(active_days),
        log_active_days(_FEATURE_WINDOW_DAYS),
        # Interaction term: inactivity is a stronger signal for regular than occasional listeners.
        F.log(recency) * log_active_days(_FEATURE_WINDOW_DAYS),
    )
    return (
        user_days.groupBy("username")
        .agg(
            recency.alias("silence"),
            features.alias("habits"),
            (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .where(F.col("silence") <= active_days)
        .drop("silence")
    )
