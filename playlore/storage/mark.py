"""The ingestion watermark: a one-line file with the run date of the last completed load.

All plays that started before that date have been loaded. The format is day-month-year without
zero padding, such as ``7-2-2024``.
"""

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import SparkSession

from playlore.functions.days import EPOCH
from playlore.storage import files

_DAY_MONTH_YEAR = re.compile(r"(\d{1,2})-(\d{1,2})-(\d{1,4})", re.ASCII)


def parse_latest_watermark(lines: Iterable[str]) -> date:
    """Return the latest valid date in ``lines``, or the epoch (nothing loaded) if there is none."""
    watermarks = []
    for line in lines:
        if match := _DAY_MONTH_YEAR.fullmatch(line.strip()):
            day, month, year = map(int, match.groups())
            with suppress(ValueError):
                watermarks.append(date(year, month, day))
    return max(watermarks, default=EPOCH)


def read_watermark(spark: SparkSession, path: str) -> date:
    """Return the stored watermark, or 1970-01-01 before the first load."""
    if not files.exists(spark, path):
        return EPOCH
    return parse_latest_watermark(files.read_text(spark, path).splitlines())


def write_mark(spark: SparkSession, path: str, watermark: date) -> None:
    files.write_text(
        spark, path, f"{watermark.day}-{watermark.month}-{watermark.year}\n"
    )
