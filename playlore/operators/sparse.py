"""Sparse-dense matrix multiplication that avoids shuffling one vector per matrix entry.

A join and aggregation shuffle a partial vector for every matrix row in each task, which approaches
one per entry with many tasks. Instead, the matrix is partitioned into a grid of tiles. The vectors
are shuffled once, by column band, and all tiles in a band reuse that shuffle. Each row yields one
partial sum per column band. Values are shuffled in single precision and accumulated in double.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.storage.scratch import materialize

# Approximate per-task limits: vector elements per column band and matrix entries per tile.
BAND_VALUES = 64_000_000
TILE_ENTRIES = 4_000_000

_BUNDLE_ENTRIES = 5_000


@dataclass(frozen=True)
class SparseMatrix:
    """A materialized, tiled sparse matrix that multiplies vectors of dimension ``width``."""

    bundles: DataFrame
    row_bands: int
    column_bands: int
    width: int

    @classmethod
    def of(cls, entries: DataFrame, columns: int, width: int) -> Self:
        """Build a tiled matrix from ``(row, column, weight)`` entries with integer indices.

        ``columns`` is the number of distinct column indices. The entries are read twice, so they
        should be materialized. Duplicate entries are summed.
        """
        entries = entries.toDF("row", "column", "weight")
        nnz = entries.count()
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        column_bands = max(2, math.ceil(columns * width / BAND_VALUES))
        row_bands = math.ceil(max(parallelism, nnz / TILE_ENTRIES) / column_bands)
        num_row_buckets = row_bands * max(
            1, nnz // (row_bands * column_bands * _BUNDLE_ENTRIES)
        )

        row_bucket = F.pmod(F.xxhash64("row"), F.lit(num_row_buckets))
        column_band = F.pmod(
            F.xxhash64(F.col("column").cast("long")), F.lit(column_bands)
        )
        entry = F.struct("row", "column", F.col("weight").cast("float").alias("weight"))
        row_band = (F.col("strip") % row_bands).alias("row_band")
        bundles = (
            entries.repartition(row_bucket, column_band)
            .withColumns({"strip": row_bucket, "band": column_band})
            .groupBy("strip", "band")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(row_band, "band", "entries.row", "entries.column", "entries.weight")
        )
        return cls(materialize(bundles), row_bands, column_bands, width)

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply by a table of ``(id, vector)``, returning one ``(id, vector)`` per matrix row.

        Every matrix column with an entry must have a vector. ``vectors`` should be materialized.
        """
        width = self.width

        def multiply_tile(band_vectors: pa.Table, tile: pa.Table) -> pa.Table:
            row_ids = [np.empty(0, np.int64)]
            sums = [np.empty(0, np.float32)]
            ids = band_vectors["id"].to_numpy()
            order = np.argsort(ids)
            ids = ids[order]
            values = (
                pc.list_flatten(band_vectors["vector"]).to_numpy().reshape(-1, width)
            )
            for bundle in zip(tile["row"], tile["column"], tile["weight"]):
                rows, columns, weights = (field.values.to_numpy() for field in bundle)
                for start in range(0, len(rows), 2 * _BUNDLE_ENTRIES):
                    chunk = slice(start, start + 2 * _BUNDLE_ENTRIES)
                    terms = values[order[np.searchsorted(ids, columns[chunk])]].astype(
                        np.float64
                    )
                    terms *= weights[chunk, None]
                    unique_rows, inverse = np.unique(rows[chunk], return_inverse=True)
                    flat_indices = inverse[:, None] * width + np.arange(width)
                    row_ids.append(unique_rows)
                    sums.append(
                        np.bincount(flat_indices.ravel(), terms.ravel()).astype(
                            np.float32
                        )
                    )
            row_ids = np.concatenate(row_ids)
            sums = np.concatenate(sums)
            row_vectors = pa.ListArray.from_arrays(
                np.arange(len(row_ids) + 1) * width, sums
            )
            return pa.table({"id": row_ids, "vector": row_vectors})

        def compute_partial_sums(row_band: int) -> DataFrame:
            tiles = self.bundles.where(F.col("row_band") == row_band).groupBy("band")
            return bands.cogroup(tiles).applyInArrow(
                multiply_tile, "id long, vector array<float>"
            )

        column_band = F.pmod(F.xxhash64("id"), F.lit(self.column_bands)).alias("band")
        typed = vectors.select(
            F.col("id").cast("long"), F.col("vector").cast("array<float>")
        )
        bands = typed.select(column_band, "id", "vector").groupBy("band")
        totals = (F.sum(F.col("vector")[dim]).cast("float") for dim in range(width))
        return (
            reduce(DataFrame.union, map(compute_partial_sums, range(self.row_bands)))
            .repartition("id")
            .groupBy("id")
            .agg(F.array(*totals).alias("vector"))
        )
