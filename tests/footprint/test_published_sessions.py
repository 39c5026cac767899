"""Tests for the compression codec of published sessions."""

from playlore.sessions.publish import publish_sessions
from playlore.sources.dataset import REPORT_DATE, Dataset
from tests.footprint.plans import get_compression_codecs


def test_sessions_are_written_with_zstandard(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    publish_sessions(
        spark,
        dataset.path("listens"),
        dataset.path("tracks"),
        str(tmp_path),
        REPORT_DATE,
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
