"""Live and recorded providers of friend lists, histories and song metadata."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.ingest.audits import audit_fetches
from playlore.ingest.fetching import fetch_pages, create_fetches
from playlore.operators.joins import skew_join
from playlore.sources.dataset import Dataset
from playlore.sources.friends import FriendSource, live_friends, recorded_friends
from playlore.sources.lookups import SongLookup, live_lookup, recorded_lookup
from playlore.sources.pages import FETCH_KEY, fetch_history_pages, recorded_pages
from playlore.sources.service import MusicService

# A history source takes distinct users, each with a ``since`` start date, and an end date.
# It returns the pages of at most one fetch per user. Every incomplete fetch includes a page
# with a non-null ``failure``.
HistorySource = Callable[[DataFrame, date], DataFrame]


@dataclass(frozen=True)
class Provider:
    friends: FriendSource
    histories: HistorySource
    songs: SongLookup

    @classmethod
    def live(cls, service: MusicService, max_friend_pages: int | None = None) -> Self:
        """Create a provider that calls the live service.

        Friend lists are fetched in full unless ``max_friend_pages`` is set.
        """

        def fetch_histories(users: DataFrame, end_date: date) -> DataFrame:
            source = fetch_history_pages(service.history, users, end_date)
            return fetch_pages(create_fetches(users), source, keep_empty=True)

        friend_source = live_friends(service.friends, max_pages=max_friend_pages)
        return cls(friend_source, fetch_histories, live_lookup(service.songs))

    @classmethod
    def recorded(cls, dataset: Dataset) -> Self:
        """Create a provider that replays responses, paging through each user's latest fetch."""

        def fetch_histories(users: DataFrame, end_date: date) -> DataFrame:
            fetches = _select_fetch_per_user(dataset.pages(), users, F.max)
            return fetch_pages(
                fetches, recorded_pages(dataset.pages()), keep_empty=True
            )

        return cls(
            recorded_friends(dataset.friends()),
            fetch_histories,
            recorded_lookup(dataset.track_info()),
        )


def make_history_source(
    pages: DataFrame, fetch_id_agg: Callable[[str], Column] = F.max
) -> HistorySource:
    """Create a source returning all pages of the fetch that ``fetch_id_agg`` selects per user."""

    def fetch_histories(users: DataFrame, end_date: date) -> DataFrame:
        selected_pages = skew_join(
            pages,
            _select_fetch_per_user(pages, users, fetch_id_agg),
            FETCH_KEY,
            "left_semi",
        )
        incomplete_fetches = audit_fetches(selected_pages).where(
            F.col("status") == "incomplete"
        )
        failure_cols = F.col("first_missing").alias("page_no"), F.lit(
            "no answer"
        ).alias("failure")
        return selected_pages.unionByName(
            incomplete_fetches.select(*FETCH_KEY, *failure_cols),
            allowMissingColumns=True,
        )

    return fetch_histories


def _select_fetch_per_user(
    pages: DataFrame, users: DataFrame, fetch_id_agg: Callable[[str], Column]
) -> DataFrame:
    fetches = pages.groupBy("username").agg(fetch_id_agg("fetch_id").alias("fetch_id"))
    return fetches.join(users, "username", "left_semi")
