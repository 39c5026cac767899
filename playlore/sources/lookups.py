"""Song metadata sources.

A song lookup maps distinct spellings ``(artist, title)`` to rows of ``schemas.TRACK_INFO``, at
most one per spelling. A spelling without a row is a failed lookup; rows for spellings that
were not requested are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlore import schemas
from playlore.functions.songs import SPELLING_COLUMNS
from playlore.operators.joins import skew_join
from playlore.sources.service import Client, Record, ServiceEndpoint
from playlore.storage.scratch import materialize

SongLookup = Callable[[DataFrame], DataFrame]


def recorded_lookup(track_info: DataFrame) -> SongLookup:
    """Return a lookup backed by a table, assuming rows with the same spelling are exact duplicates."""
    deduplicated = track_info.dropDuplicates(list(SPELLING_COLUMNS))
    return lambda spellings: deduplicated


def materialized_lookup(track_info: DataFrame) -> SongLookup:
    """Return a lookup like :func:`recorded_lookup`, materialized once for reuse across batches."""
    deduplicated = materialize(track_info.dropDuplicates(list(SPELLING_COLUMNS)))
    return lambda spellings: skew_join(
        deduplicated, spellings.select(*SPELLING_COLUMNS), SPELLING_COLUMNS, "left_semi"
    )


def live_lookup(endpoint: ServiceEndpoint) -> SongLookup:
    """Return a lookup that sends one request per spelling to the service.

    The client is called as ``client(artist, title)`` and returns a mapping with
    ``canonical_artist``, ``canonical_title``, ``tags`` and ``duration``. It returns None or
    raises if the song cannot be looked up.
    """

    def fetch_metadata(client: Client, spelling: Record) -> Record | None:
        metadata = client(spelling["artist"], spelling["title"])
        return None if metadata is None else {**metadata, **spelling}

    def on_error(spelling: Record, error: Exception) -> None:
        return None

    return lambda songs: endpoint.ask(
        songs.select(*SPELLING_COLUMNS), schemas.TRACK_INFO, fetch_metadata, on_error
    )
