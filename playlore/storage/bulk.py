"""Bulk copy of a table into partition directories.

Each row must be shuffled to the task that writes its partition. Spark's row-based shuffle is far
larger than the source files for play data, so rows are shuffled as compressed Parquet blobs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.storage.parquet import append_files, append_partitions, create_zstd_writer
from playlore.storage.scratch import temporary

# Tables below this row count use a regular shuffle.
MIN_ROWS = 100_000
ROWS_PER_WRITER = 1_000_000

_BYTES_PACKED_AT_ONCE = 48 * 2**20


def copy_partitions(
    rows: DataFrame, path: str, by: Sequence[str], distribute_by: Sequence[Column | str]
) -> None:
    """Append rows to a partitioned table. The input is scanned twice, so should be cheap to read.

    A small partition is written as one file. A large one is split across tasks, with rows that
    have the same ``distribute_by`` values going to the same task.
    """
    partition_hash = F.xxhash64(F.lit(0), *by).alias("_folder")
    with temporary(rows.groupBy(partition_hash).count()) as partition_counts:
        total = partition_counts.select(F.zeroifnull(F.sum("count"))).first()[0]
        if total < MIN_ROWS:
            append_partitions(rows, path, by)
            return
        rows_per_task = min(
            ROWS_PER_WRITER,
            total // rows.sparkSession.sparkContext.defaultParallelism + 1,
        )
        row_offset = F.sum("count").over(Window.orderBy("_folder")) - F.col("count")
        writer_ranges = partition_counts.select(
            "_folder",
            F.floor(row_offset / rows_per_task).alias("_first"),
            F.ceil(F.col("count") / rows_per_task).alias("_writers"),
        )
        writer_id = F.col("_first") + F.pmod(
            F.xxhash64(*distribute_by), F.col("_writers")
        )
        assigned_df = (
            rows.select("*", partition_hash)
            .join(F.broadcast(writer_ranges), "_folder", "left")
            .select(*rows.columns, F.zeroifnull(writer_id).cast("int").alias("_writer"))
        )
        shuffled_df = _in_parcels(assigned_df, total // rows_per_task + 1)
        append_files(create_zstd_writer(shuffled_df).partitionBy(*by), path)


def _in_parcels(rows: DataFrame, writers: int) -> DataFrame:
    """Repartition by ``_writer``, shuffling rows as Parquet blobs, and drop that column."""

    def encode_by_writer(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("_writer")
        groups = np.unique(
            table["_writer"].to_numpy(), return_index=True, return_counts=True
        )
        for writer_id, start, size in zip(*groups):
            sink = pa.BufferOutputStream()
            chunk = table.slice(start, size).drop_columns("_writer")
            pq.write_table(chunk, sink, compression="zstd", write_statistics=False)
            payload = [sink.getvalue().to_pybytes()]
            yield pa.record_batch(
                {"writer": pa.array([writer_id], pa.int32()), "parcel": payload}
            )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BYTES_PACKED_AT_ONCE:
                yield from encode_by_writer(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from encode_by_writer(buffer)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["parcel"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(blob.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    blobs = rows.mapInArrow(serialize, "writer int, parcel binary")
    return blobs.repartitionById(writers, "writer").mapInArrow(
        deserialize, rows.drop("_writer").schema
    )
