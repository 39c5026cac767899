"""Helpers for inspecting the resource cost of physical plans and output files."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playlore.storage import scratch


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_shuffles(*dfs: DataFrame) -> list[tuple[set[str], str]]:
    """Return the input columns and partitioning of each shuffle."""
    pattern = r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)"
    matches = (match for df in dfs for match in re.findall(pattern, plan_of(df)))
    return [
        (set(columns.split(", ")), partitioning) for columns, partitioning in matches
    ]


def capture_materializations(monkeypatch) -> list[DataFrame]:
    """Return a list that records every intermediate DataFrame materialized after this call."""
    materialized_dfs = []
    original_store = scratch._stored

    def spy_store(df: DataFrame, path: str) -> DataFrame:
        materialized_dfs.append(df)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", spy_store)
    return materialized_dfs


def get_compression_codecs(directory: Path) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
