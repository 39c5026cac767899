"""Helpers for processing Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use roughly 20x the memory of the input text.
MAX_SLICE_BYTES = 2 << 20


def iter_bounded_slices(
    sizes: pa.Array, limit: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into slices, each totalling at most ``limit`` plus the size of its first row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy())
    splits = np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *splits.tolist(), len(cumulative_sizes)])
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the number of ``text`` bytes in each."""
    for batch in batches:
        for row_slice in iter_bounded_slices(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def iter_groups(
    batches: Iterator[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream (key, batches) for each group of consecutive rows with equal ``key_columns``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy(zero_copy_only=False) for name in key_columns]
            for start, end in pairwise([*find_run_starts(*keys), batch.num_rows]):
                yield tuple(key[start] for key in keys), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def map_texts(text: Column, func: Callable[[str], Any], return_type: str) -> Column:
    """Apply ``func`` to each value of a non-null text column. ``return_type`` is a DDL string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_text_arrays(
        text,
        lambda texts: pa.array(map(func, texts.to_pylist()), arrow_type),
        return_type,
    )


def map_text_arrays(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded text arrays. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(pc.binary_length(texts)):
                yield func(texts[row_slice])

    # Nondeterministic, so the optimizer does not re-evaluate the UDF for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null strings and their n + 1 boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
