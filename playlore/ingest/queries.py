"""Named ingestion queries over a folder of exported tables.

Queries that write data use a new scratch folder and return results read back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.functions.songs import PLAY_KEY
from playlore.ingest import audits, compaction, fetching, validation
from playlore.sources.dataset import LOAD_DATE, REPORT_DATE, Dataset
from playlore.sources.pages import FETCH_KEY, recorded_pages
from playlore.storage.scratch import create_scratch_folder

BACKFILL_START = date(2023, 10, 1)
COMPARISON_DATE = date(2023, 12, 9)


def history_page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page requests needed to backfill each user, at 200 plays per page."""
    return fetching.plan_pages(
        Dataset(spark, folder).listens(BACKFILL_START, REPORT_DATE)
    )


def history_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays from fetches in which every page succeeded."""
    return fetching.extract_fetched_entries(_refetch(Dataset(spark, folder).pages()))


def history_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed fetch with its first failed page and the failure reason."""
    return fetching.get_failed_fetches(_refetch(Dataset(spark, folder).pages()))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the items quarantined by a load, grouped by fetch and reason."""
    dataset = Dataset(spark, folder)
    rejects_path = create_scratch_folder(spark, "rejects")
    classified_items = validation.classify_fetches(
        dataset.pages(), dataset.mark(), LOAD_DATE
    )
    validation.write_rejects(classified_items, rejects_path, LOAD_DATE)
    rejects = validation.read_rejects(spark, rejects_path)
    return rejects.groupBy(*FETCH_KEY, "reason").agg(F.count("*").alias("items"))


def fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fetch's status and missing pages, and whether its user needs a refetch."""
    return audits.audit_fetches(Dataset(spark, folder).pages())


def listens_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history to one row per play and return the result."""
    output_root = create_scratch_folder(spark, "compaction")
    source_path = Dataset(spark, folder).path("listens")
    compaction.compact_history(
        spark, source_path, f"{output_root}/listens", f"{output_root}/rejects"
    )
    return compaction.read_compacted(spark, f"{output_root}/listens").select(
        *PLAY_KEY, "date", "copies"
    )


def listens_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily data quality metrics for the history."""
    return audits.compute_daily_quality(Dataset(spark, folder).listens())


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored days that match each comparison operator against ``COMPARISON_DATE``."""
    return audits.audit_period_filter(Dataset(spark, folder).listens(), COMPARISON_DATE)


def _refetch(pages: DataFrame) -> DataFrame:
    return fetching.fetch_pages(
        pages.select(*FETCH_KEY).distinct(), recorded_pages(pages)
    )
