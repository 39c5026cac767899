"""Listening history page sources.

A page source maps requests ``(fetch_id, username, page_no)`` to rows of ``schemas.PAGES``, at
most one per request. A missing row means the request received no response.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import SECONDS_PER_DAY, midnight_epoch_seconds
from playlore.operators.joins import skew_join
from playlore.sources.service import Client, Record, ServiceEndpoint

PageSource = Callable[[DataFrame], DataFrame]

FETCH_KEY = ("fetch_id", "username")
REQUEST_KEY = (*FETCH_KEY, "page_no")
PAGE_SIZE = 200


def recorded_pages(pages: DataFrame) -> PageSource:
    """Return a source backed by previously fetched pages, using the latest response per request."""
    response = F.struct("total_pages", "fetched_at", "failure", "entries")
    latest_pages = (
        pages.groupBy(*REQUEST_KEY)
        .agg(F.max_by(response, "fetched_at").alias("answer"))
        .select(*REQUEST_KEY, "answer.*")
    )
    return lambda requests: latest_pages.join(requests, list(REQUEST_KEY), "left_semi")


def fetch_history_pages(
    endpoint: ServiceEndpoint,
    since: date | DataFrame,
    until: date,
    page_size: int = PAGE_SIZE,
) -> PageSource:
    """Return a source that queries the service for plays from ``since`` up to ``until``.

    ``since`` is a date, or a DataFrame with a ``since`` date for each ``username``. The client is
    called as ``client(username, page_no, since, until, page_size)``, with times in epoch seconds,
    and returns a mapping with ``total_pages`` and ``entries``. Client exceptions are recorded in
    the page's ``failure`` column.
    """
    end = midnight_epoch_seconds(until)

    def build_page_record(request: Record, **fields: object) -> Record:
        return {**request, **fields, "fetched_at": datetime.now(UTC)}

    def fetch_page(client: Client, request: Record) -> Record:
        page = client(
            request["username"], request["page_no"], request["start"], end, page_size
        )
        return build_page_record(
            request, total_pages=page["total_pages"], entries=page["entries"]
        )

    def on_error(request: Record, error: Exception) -> Record:
        return build_page_record(request, failure=f"{type(error).__name__}: {error}")

    def fetch_pages(requests: DataFrame) -> DataFrame:
        if isinstance(since, date):
            dated_requests = requests.withColumn("since", F.lit(since))
        else:
            dated_requests = skew_join(requests, since, "username")
        start = (F.unix_date("since").cast("long") * SECONDS_PER_DAY).alias("start")
        return endpoint.ask(
            dated_requests.select(*REQUEST_KEY, start),
            schemas.PAGES,
            fetch_page,
            on_error,
        )

    return fetch_pages
