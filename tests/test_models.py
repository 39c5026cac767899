"""Tests evaluating models on held-out data and against simple baselines."""

from datetime import date

import numpy as np
import pytest

from playlore.functions.days import midnight_epoch_seconds
from playlore.functions.sql import CATALOG_CTE, PLAYS_CTE
from playlore.models import queries
from playlore.models.recommendations import recommend_artists
from playlore.schemas import LISTENS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_dataframe,
    collect_row_counts,
    run_duckdb_sql,
    get_test_data_folder,
    write_tables,
)

TRAINING_CUTOFF_SQL = f"DATE '{queries.TRAINING_END}'"
LISTEN_SPLIT_CTES = f"""{PLAYS_CTE},
heard AS (SELECT DISTINCT username, artist_key FROM plays WHERE date < {TRAINING_CUTOFF_SQL}),
later AS (SELECT DISTINCT username, artist_key FROM plays WHERE date >= {TRAINING_CUTOFF_SQL})"""
SONG_SPLIT_CTES = f"{CATALOG_CTE}, split AS (SELECT *, length(title_key) % 5 = 0 AS is_held FROM songs)"


@pytest.fixture(scope="module")
def exported():
    return get_test_data_folder("sf0.1")


def measure(metrics_sql: str, folder: str, result_df) -> dict:
    return run_duckdb_sql(metrics_sql, folder, result=result_df).to_pylist()[0]


def test_recommendations_beat_popularity_baseline(spark, exported):
    hits = measure(
        f"""WITH {LISTEN_SPLIT_CTES},
        artists AS (SELECT artist_key, count(*) AS listeners FROM heard GROUP BY ALL),
        popular AS (
            FROM (FROM (SELECT DISTINCT username FROM heard), artists)
            ANTI JOIN heard USING (username, artist_key)
            QUALIFY row_number() OVER (
                PARTITION BY username ORDER BY listeners DESC, artist_key) <= 10)
        SELECT (SELECT count(*) FROM result NATURAL JOIN later) AS model,
               (SELECT count(*) FROM popular NATURAL JOIN later) AS guess""",
        exported,
        queries.artist_recommendations(spark, exported),
    )
    assert hits["model"] > 1.1 * hits["guess"]


def test_recommendations_are_unplayed_ranked_and_filled_to_limit(spark, awkward):
    train_pdf = run_duckdb_sql(
        f"WITH {LISTEN_SPLIT_CTES} FROM heard", awkward
    ).to_pandas()
    recs_pdf = queries.artist_recommendations(spark, awkward).toArrow().to_pandas()
    assert set(recs_pdf.username) <= set(train_pdf.username)
    for user, user_train_pdf in train_pdf.groupby("username"):
        unplayed_artists = set(train_pdf.artist_key) - set(user_train_pdf.artist_key)
        user_recs_pdf = recs_pdf[recs_pdf.username == user].sort_values("position")
        assert user_recs_pdf.position.tolist() == list(
            range(1, min(10, len(unplayed_artists)) + 1)
        )
        assert (
            user_recs_pdf.artist_key.is_unique
            and set(user_recs_pdf.artist_key) <= unplayed_artists
        )
        assert (
            np.isfinite(user_recs_pdf.score).all()
            and user_recs_pdf.score.is_monotonic_decreasing
        )


def test_least_played_artist_influences_recommendations(spark):
    plays_by_user = {
        user: [*[f"{user} favourite {i}" for i in range(10)] * 3, least_played_artist]
        for user, least_played_artist in (("ann", "folk a"), ("bob", "jazz a"))
    }
    plays_by_user |= {
        f"{genre} fan": [f"{genre} a", f"{genre} b"] for genre in ("folk", "jazz")
    }
    rows = [
        (user, artist, "Tide", n)
        for user in plays_by_user
        for n, artist in enumerate(plays_by_user[user])
    ]
    recs_df = recommend_artists(
        create_dataframe(spark, LISTENS, rows), size=1, rank=8, passes=1
    )
    recs_by_user = dict(recs_df.select("username", "artist_key").collect())
    assert (recs_by_user["ann"], recs_by_user["bob"]) == ("folk b", "jazz b")


def test_genre_prediction_beats_majority_class_baseline(spark, exported):
    accuracy = measure(
        f"""WITH {SONG_SPLIT_CTES},
        commonest AS (SELECT mode(genre) FROM split WHERE NOT is_held AND genre <> 'no-genre')
        SELECT avg((genre = predicted_genre)::INTEGER) AS model,
               avg((genre = (FROM commonest))::INTEGER) AS guess
        FROM result NATURAL JOIN split WHERE held_out""",
        exported,
        queries.genre_prediction(spark, exported),
    )
    assert accuracy["model"] >= accuracy["guess"] + 0.3


def test_duration_estimation_beats_median_baseline(spark, exported):
    mae = measure(
        f"""WITH {SONG_SPLIT_CTES},
        usual AS (SELECT median(duration) FROM split WHERE NOT is_held AND duration > 0)
        SELECT avg(abs(duration - predicted_seconds)) AS model,
               avg(abs(duration - (FROM usual))) AS guess
        FROM result NATURAL JOIN split WHERE held_out""",
        exported,
        queries.duration_estimation(spark, exported),
    )
    assert mae["model"] <= 0.6 * mae["guess"]


@pytest.mark.parametrize(
    ("query", "eligible", "known", "distort"),
    [
        (
            queries.genre_prediction,
            "duration <> -1",
            "genre <> 'no-genre'",
            lambda genre, duration: (
                genre if genre == "no-genre" else f"{genre}\0",
                duration,
            ),
        ),
        (
            queries.duration_estimation,
            "duration >= 0",
            "duration > 0",
            lambda genre, duration: (genre, max(duration, 3 * duration)),
        ),
    ],
    ids=["genres", "durations"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, query, eligible, known, distort
):
    predictions = collect_row_counts(query(spark, awkward))
    target_songs = run_duckdb_sql(
        f"""WITH {SONG_SPLIT_CTES} SELECT artist_key, title_key, {known} FROM split
        WHERE {eligible} AND (is_held OR NOT {known})""",
        awkward,
    )
    expected = sorted(tuple(song.values()) for song in target_songs.to_pylist())
    assert sorted(row[:3] for row in predictions.elements()) == expected
    assert all(row[3] is not None for row in predictions)

    tables = generate_edge_case_tables()
    tables["tracks"] = [
        (artist, title, *(labels if len(title or "") % 5 else distort(*labels)), day)
        for artist, title, *labels, day in tables["tracks"]
    ]
    assert (
        collect_row_counts(query(spark, write_tables(tmp_path, **tables)))
        == predictions
    )


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, exported):
    users_pdf = queries.churn_prediction(spark, exported).toArrow().to_pandas()
    churned_probs, retained_probs = (
        users_pdf.probability[users_pdf.churned == label].values
        for label in (True, False)
    )
    assert (np.sign(churned_probs[:, None] - retained_probs).mean() + 1) / 2 >= 0.75
    assert users_pdf.probability.between(0, 1).all()
    assert abs(users_pdf.probability.mean() - users_pdf.churned.mean()) <= 0.05


def test_future_plays_do_not_leak_into_churn_predictions(spark, awkward, tmp_path):
    predictions_df = queries.churn_prediction(spark, awkward)
    labels = run_duckdb_sql(
        f"""WITH {PLAYS_CTE}
        SELECT username, NOT bool_or(date BETWEEN {TRAINING_CUTOFF_SQL} AND {TRAINING_CUTOFF_SQL} + 13) FROM plays
        GROUP BY ALL HAVING bool_or(date BETWEEN {TRAINING_CUTOFF_SQL} - 28 AND {TRAINING_CUTOFF_SQL} - 1)""",
        awkward,
    )
    expected = sorted(tuple(user.values()) for user in labels.to_pylist())
    assert (
        sorted(collect_row_counts(predictions_df, "username", "churned").elements())
        == expected
    )

    train_rows = [
        row
        for row in generate_edge_case_tables()["listens"]
        if row[3] < midnight_epoch_seconds(date(2024, 1, 17))
    ]
    train_only_predictions_df = queries.churn_prediction(
        spark, write_tables(tmp_path, listens=train_rows)
    )
    probs, train_only_probs = (
        dict(df.drop("churned").collect())
        for df in (predictions_df, train_only_predictions_df)
    )
    assert train_only_probs == pytest.approx(probs)


def test_listener_segments_form_compact_clusters(spark, exported):
    counts_pdf = run_duckdb_sql(
        f"""WITH {PLAYS_CTE}, {CATALOG_CTE},
        matched AS (SELECT username, genre FROM distinct_plays
                    JOIN songs USING (artist_key, title_key) WHERE genre <> 'no-genre'),
        main AS (SELECT genre FROM matched GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 16),
        counts AS (SELECT *, count(*) AS heard FROM matched NATURAL JOIN main GROUP BY ALL)
        FROM counts FULL JOIN result USING (username)""",
        exported,
        result=queries.listener_segments(spark, exported),
    ).to_pandas()
    assert counts_pdf.notna().all(axis=None)
    shares_pdf = counts_pdf.assign(share=counts_pdf.heard / counts_pdf.plays)
    shares_pdf = shares_pdf.pivot(
        index=["segment", "username"], columns="genre", values="share"
    ).fillna(0)
    np.testing.assert_allclose(shares_pdf.sum(axis=1), 1)

    centroids_pdf = shares_pdf.groupby("segment").mean()
    assignments = shares_pdf.index.get_level_values("segment")
    assert centroids_pdf.index.tolist() == list(range(8))
    squared_distances = ((shares_pdf.values[:, None] - centroids_pdf.values) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    total_sum_of_squares = ((shares_pdf - shares_pdf.mean()) ** 2).values.sum()
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.6 * total_sum_of_squares
    )


def test_consecutive_songs_have_similar_embeddings(spark, exported):
    songs_pdf = queries.song_embeddings(spark, exported).toArrow().to_pandas()
    embeddings = np.stack(songs_pdf.embedding)
    assert embeddings.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(embeddings, axis=1), 1, rtol=1e-4)

    play_counts_sql = f"""WITH {PLAYS_CTE} SELECT artist_key, title_key, count(*) FROM distinct_plays
                 WHERE date < {TRAINING_CUTOFF_SQL} GROUP BY ALL HAVING count(*) >= 5"""
    expected = {
        tuple(song.values())
        for song in run_duckdb_sql(play_counts_sql, exported).to_pylist()
    }
    assert (
        set(zip(songs_pdf.artist_key, songs_pdf.title_key, songs_pdf.plays)) == expected
    )

    held_out_sql = f"""WITH {PLAYS_CTE} FROM distinct_plays WHERE date >= {TRAINING_CUTOFF_SQL}
                ORDER BY username, start_song, artist_key, title_key"""
    plays_pdf = (
        run_duckdb_sql(held_out_sql, exported)
        .to_pandas()
        .merge(songs_pdf.reset_index(names="song"), "left")
    )
    prev_pdf = plays_pdf.shift()
    is_transition = (plays_pdf.username == prev_pdf.username) & (
        plays_pdf.start_song - prev_pdf.start_song <= 1_800
    )
    is_transition &= (plays_pdf.song - prev_pdf.song).abs() > 0
    percentile_ranks = []
    for prev_song, next_songs in (
        plays_pdf.song[is_transition].astype(int).groupby(prev_pdf.song[is_transition])
    ):
        similarities = embeddings @ embeddings[int(prev_song)]
        percentile_ranks.extend(
            np.sort(similarities).searchsorted(similarities[next_songs])
            / len(embeddings)
        )
    assert np.mean(percentile_ranks) >= 0.72
