"""Paginated fetching of user histories, with requests distributed across the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.functions.days import epoch_seconds
from playlore.functions.songs import SPELLING_COLUMNS, filter_valid_plays
from playlore.operators.joins import skew_join
from playlore.operators.repetition import explode_into_blocks
from playlore.operators.timeline import Timeline, plan_slices
from playlore.sources.pages import FETCH_KEY, PAGE_SIZE, REQUEST_KEY, PageSource
from playlore.storage.scratch import materialize, materialize_measured

_PAGES_PER_BLOCK = 1_000
_WAVE_GROWTH = 1_000


def create_fetches(users: DataFrame) -> DataFrame:
    """Assign a ``fetch_id`` to each user. The input users must be distinct."""
    return materialize(
        users.select(F.monotonically_increasing_id().alias("fetch_id"), "username")
    )


def fetch_pages(
    fetches: DataFrame, source: PageSource, *, keep_empty: bool = False
) -> DataFrame:
    """Request page 1 of each distinct fetch, then the remaining pages up to its ``total_pages``.

    Returns one row per request, with any error in ``failure``. Empty histories are omitted unless
    ``keep_empty`` is set. Responses are materialized immediately, so downstream steps never call
    the source again. Very long histories are fetched in exponentially growing batches to limit
    the cost of a failed fetch or an implausibly large page count.
    """
    first_pages, max_total_pages = materialize_measured(
        _fetch_responses(fetches.select(*FETCH_KEY, F.lit(1).alias("page_no")), source),
        F.max("total_pages"),
    )
    missing_count_error = F.when(F.isnull("total_pages"), "no page count")
    first_pages = first_pages.withColumn(
        "failure", F.coalesce("failure", missing_count_error)
    )

    is_failed_or_nonempty = F.isnotnull("failure") | (F.col("total_pages") >= 1)
    first_pages = first_pages.withColumn(
        "entries", F.when(is_failed_or_nonempty, F.col("entries"))
    )
    pages = first_pages.where(is_failed_or_nonempty | keep_empty)
    last_requested_page = 1
    while last_requested_page < (max_total_pages or 0):
        batch_end_page = min(last_requested_page * _WAVE_GROWTH, max_total_pages)
        pending_fetches = first_pages.where(F.col("total_pages") > last_requested_page)
        batch = skew_join(
            pending_fetches, get_failed_fetches(pages), FETCH_KEY, "left_anti"
        ).select(
            *FETCH_KEY, F.least("total_pages", F.lit(batch_end_page)).alias("wanted")
        )
        requests = (
            explode_into_blocks(batch, "wanted", _PAGES_PER_BLOCK)
            .repartition(*FETCH_KEY, "first")
            .select(*FETCH_KEY, F.explode(F.sequence("first", "last")).alias("page_no"))
            .where(F.col("page_no") > last_requested_page)
        )
        pages = pages.unionByName(materialize(_fetch_responses(requests, source)))
        last_requested_page = batch_end_page
    return pages


def extract_fetched_entries(pages: DataFrame) -> DataFrame:
    """Extract finished plays from successful fetches, with each play's position in its page."""
    successful_pages = skew_join(
        pages, get_failed_fetches(pages), FETCH_KEY, "left_anti"
    )
    return (
        successful_pages.select(
            *REQUEST_KEY, F.posexplode("entries").alias("index", "entry")
        )
        .where(
            ~F.col("entry.now_playing").eqNullSafe(True)
            & F.isnotnull("entry.played_at")
        )
        .select(
            *REQUEST_KEY,
            (F.col("index") + 1).alias("position"),
            "entry.artist",
            "entry.title",
            epoch_seconds("entry.played_at").alias("start_song"),
        )
    )


def get_failed_fetches(pages: DataFrame) -> DataFrame:
    """Return one row per failed fetch, with its first failed page."""
    first_failure = F.min(F.struct("page_no", "failure")).alias("first")
    failed_fetches = (
        pages.where(F.isnotnull("failure")).groupBy(*FETCH_KEY).agg(first_failure)
    )
    return failed_fetches.select(*FETCH_KEY, "first.*")


def plan_pages(listens: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute the page requests needed to backfill these listens, newest plays first."""
    age = (-F.col("start_song")).alias("age")
    plays = filter_valid_plays(listens).select("username", age, *SPELLING_COLUMNS)
    pages = materialize(
        Timeline.of(
            plays,
            ("age", *SPELLING_COLUMNS),
            plan_slices(listens.select("username", age), "age"),
        )
        .with_position("position")
        .with_columns(page_no=F.ceil(F.col("position") / page_size).cast("int"))
        .summarise(
            lambda df: df.groupBy("username", "page_no").agg(
                F.count("*").alias("plays"),
                (-F.min("age")).alias("newest"),
                (-F.max("age")).alias("oldest"),
            )
        )
    )
    page_counts = pages.groupBy("username").agg(F.max("page_no").alias("total_pages"))
    return skew_join(pages, page_counts, "username").select(
        "username", "page_no", "total_pages", "plays", "newest", "oldest"
    )


def _fetch_responses(requests: DataFrame, source: PageSource) -> DataFrame:
    responses = requests.join(source(requests), list(REQUEST_KEY), "left")
    failure = F.when(F.isnull("fetched_at"), "no answer").otherwise(F.col("failure"))
    return responses.withColumn("failure", failure)
