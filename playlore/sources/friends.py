"""Friend list sources, which map distinct ``src`` users to rows of ``schemas.FRIENDS``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join
from playlore.sources.service import Client, Record, ServiceEndpoint
from playlore.storage.scratch import materialize

FriendSource = Callable[[DataFrame], DataFrame]

# Page size of the service's friend lists.
FRIENDS_PER_PAGE = 200

_FRIEND_PAGES_SCHEMA = "src string, total_pages int, friends array<string>"


def recorded_friends(friends: DataFrame) -> FriendSource:
    """Return a source backed by a table of previously fetched friend lists."""
    return lambda users: skew_join(friends, users.select("src"), "src", "left_semi")


def live_friends(
    endpoint: ServiceEndpoint,
    page_size: int = FRIENDS_PER_PAGE,
    max_pages: int | None = None,
) -> FriendSource:
    """Return a source that fetches each friend list from the service, up to ``max_pages`` if set.

    The client is called as ``client(username, page_no, page_size)`` and returns a mapping with
    ``total_pages`` and ``friends``. An unreadable list fails the job, because continuing would
    advance the high-water mark past the plays of users reachable through that list.
    """

    def fetch_page(client: Client, request: Record) -> Record:
        page = client(request["src"], request["page_no"], page_size)
        return {
            **request,
            "total_pages": page["total_pages"],
            "friends": page["friends"],
        }

    def on_error(request: Record, error: Exception) -> None:
        raise RuntimeError(f"cannot read the friends of {request['src']!r}") from error

    def fetch_friends(users: DataFrame) -> DataFrame:
        first_requests = users.select("src", F.lit(1).alias("page_no"))
        first_pages = materialize(
            endpoint.ask(first_requests, _FRIEND_PAGES_SCHEMA, fetch_page, on_error)
        )
        last_page_no = F.least("total_pages", F.lit(max_pages))
        page_numbers = F.explode(F.sequence(F.lit(2), last_page_no)).alias("page_no")
        remaining_requests = first_pages.where(last_page_no > 1).select(
            "src", page_numbers
        )
        remaining_pages = endpoint.ask(
            remaining_requests, _FRIEND_PAGES_SCHEMA, fetch_page, on_error
        )
        return first_pages.unionByName(remaining_pages).select(
            "src", F.explode("friends").alias("dst")
        )

    return fetch_friends
