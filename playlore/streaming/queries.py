"""Named streaming queries over a directory of exported tables.

Each query streams a table through its job in a new scratch directory and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from playlore import schemas
from playlore.sources.dataset import Dataset
from playlore.sources.lookups import materialized_lookup
from playlore.storage.scratch import create_scratch_folder
from playlore.streaming.listening import FriendCoListens, LiveSessions
from playlore.streaming.pages import NewSongs, NowPlaying, PlayIngest


def _create_job_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")
