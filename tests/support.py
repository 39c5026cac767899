"""Helpers for building small tables and for comparing Spark results with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlore import schemas

TABLE_SCHEMAS = {
    "listens": schemas.LISTENS,
    "history_pages": schemas.PAGES,
    "track_info": schemas.TRACK_INFO,
    "tracks": schemas.TRACKS,
    "friends": schemas.FRIENDS,
    "ingestion_state": schemas.STATE,
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: object, **options: object) -> None:
    """Raise SimulatedJobFailure. Patch this over a step to fail the job at that point."""
    raise SimulatedJobFailure


def get_test_data_folder(name: str) -> str:
    """Return the path of the named folder of exported tables under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def second(iso_timestamp: str) -> int:
    """Convert an ISO-formatted UTC date or timestamp to epoch seconds."""
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: str, rows: Sequence[tuple]) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each table in TABLE_SCHEMAS to the folder as Parquet; omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def read_data_files(folder: Path | str) -> dict[str, bytes]:
    """Return file contents under a folder by relative path, skipping marker and checksum files."""
    paths = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_sql(sql: str, folder: str, **dataframes: DataFrame) -> pa.Table:
    """Run DuckDB SQL with the exported tables and any named DataFrames registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(table)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in exact_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                *(t.select(exact_columns).to_pylist() for t in (actual, expected))
            ):
                assert actual_row == expected_row
