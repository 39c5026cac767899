"""Deduplicate passages across a corpus using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks so that each word window falls in exactly one block.
All blocks are indexed as references by their window hashes. Each block is then parsed against the
references found in the index: one earlier block for each window that has an earlier occurrence.
Other references are skipped, as they could only add factors that are too short or redundant.

The index stores no positions and parsing compares the actual words, so a hash collision can
never cause a word to be removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.llm.batches import (
    iter_bounded_slices,
    positions_within_groups,
    find_run_starts,
    split_text_batches,
)
from playlore.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    sanitize_text,
    with_struct_fields,
    join_results,
)
from playlore.llm.postings import (
    OWNER_DTYPE,
    PACKED_POSTINGS_SCHEMA,
    PACKED_RECORDS_SCHEMA,
    Postings,
    estimate_bucket_count,
    map_buckets,
    build_owners,
    pack_postings,
    pack_records_by_owner,
    unpack_postings,
    unpack_bytewise,
    unpack_column,
)
from playlore.llm.rlz import duplicate_spans
from playlore.llm.steps import broadcast_if_small, materialize, materialize_with_metric
from playlore.llm.words import window_hashes, word_hashes
from playlore.operators.joins import skew_join, spread

MIN_WORDS = 20
BLOCK_WINDOWS = 512

_BLOCK_KEY = (*DOCUMENT_KEY, "block")
_REFERENCE_KEY = tuple(f"reference_{name}" for name in _BLOCK_KEY)
_LINK_DTYPE = np.dtype([("block", OWNER_DTYPE), ("reference", OWNER_DTYPE)])
_LINKS_SCHEMA = (
    "doc_key long, version long, block int, "
    "reference_doc_key long, reference_version long, reference_block int"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_DEDUP_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("duplicate_spans", _SPANS_TYPE),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``duplicate_spans`` and ``kept_text`` to each row.

    A word is removed if it falls in a window of ``min_words`` words that also occurs earlier, in
    the same document or one with a smaller id. ``duplicate_spans`` are the maximal [start, end)
    runs of removed words. ``kept_text`` is the remaining text with all other whitespace preserved;
    it is empty if the text is null or entirely removed.

    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash, and null ids sort last. ``block_windows`` only affects
    performance.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("windows and blocks cannot be empty")
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.drop("row")
    links = materialize(_find_reference_links(texts, min_words, block_windows))
    blocks = materialize(_extract_linked_blocks(texts, links, min_words, block_windows))
    spans = _find_duplicate_spans(blocks, links, min_words, block_windows)
    spans = broadcast_if_small(
        *materialize_with_metric(spans, F.sum(F.size("duplicate_spans")))
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches,
        "n_words long, n_removed long, "
        "duplicate_spans array<struct<start long, end long>>, kept_text string",
    ).asNondeterministic()
    return with_struct_fields(
        join_results(keyed_docs, spans),
        remove_spans_udf(sanitize_text(), "duplicate_spans"),
    )


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated passages from ``text``, keeping all rows and columns. Nulls stay null."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    deduped = remove_repeated_passages(
        docs.select(row_struct.alias("row"), "doc_id", "text"), min_words
    )
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return deduped.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_reference_links(
    texts: DataFrame, width: int, block_windows: int
) -> DataFrame:
    """Link each block to the references (possibly itself) where its windows occur earlier."""
    buckets = estimate_bucket_count(texts)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield from _index_slice(batch, width, block_windows, buckets)

    # Sorting puts each slice in corpus order and keeps slices deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    packed = sorted_texts.mapInArrow(
        index_partition, f"{PACKED_POSTINGS_SCHEMA}, links binary"
    )
    links = map_buckets(
        packed, buckets, partial(_link_bucket, buckets=buckets), PACKED_RECORDS_SCHEMA
    )
    return map_buckets(links, buckets, _deduplicate_links, _LINKS_SCHEMA)


def _index_slice(
    batch: pa.RecordBatch, width: int, block_windows: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each window's first block in a slice, and link later occurrences to it.

    This limits skew: even a very common window adds only one posting per slice to its bucket.
    """
    batch = batch.take(
        find_run_starts(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
    )
    words, word_counts = word_hashes(batch["text"])
    window_counts = np.maximum(word_counts - width + 1, 0)
    block_counts = -(-window_counts // block_windows)
    row_indices = np.repeat(np.arange(batch.num_rows), block_counts)
    owners = build_owners(batch, row_indices, positions_within_groups(block_counts))
    offsets = positions_within_groups(window_counts)
    starts = np.repeat(np.cumsum(word_counts) - word_counts, window_counts) + offsets
    owner_ids = (
        np.repeat(np.cumsum(block_counts) - block_counts, window_counts)
        + offsets // block_windows
    )
    hashes = window_hashes(words, width)[starts]
    unique_indices, first_owner_ids, links = _find_first_occurrences(hashes, owner_ids)

    # Bucket by a second hash, the sum of the word hashes. Windows can then only collide within
    # a bucket, so the collision probability does not grow with corpus size.
    prefix_sums = np.cumulative_sum(words, include_initial=True)
    starts = starts[unique_indices]
    packed = pack_postings(
        Postings(hashes[unique_indices], first_owner_ids, owners),
        ((prefix_sums[starts + width] - prefix_sums[starts]) >> 16) % buckets,
    )
    # Attach the links to a single output row, which varies from slice to slice.
    packed_links: list[bytes | None] = [None] * packed.num_rows
    if packed_links:
        packed_links[int(owners["doc_key"].sum() % len(packed_links))] = owners[
            links
        ].tobytes()
        yield packed.append_column("links", pa.array(packed_links, pa.binary()))


def _find_first_occurrences(
    hashes: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an index and the first owner of each distinct hash, plus (owner, first owner) pairs.

    The first owner has the lowest id. It is paired with itself if it has the hash more than once.
    """
    order = np.argsort(hashes)
    owner_ids = owner_ids[order]
    starts = find_run_starts(hashes[order])
    lengths = np.diff(starts, append=len(order))
    first_owner_ids = np.minimum.reduceat(owner_ids, starts)

    repeated = np.flatnonzero(lengths > 1)
    groups = np.repeat(repeated, lengths[repeated])
    owner_ids = owner_ids[starts[groups] + positions_within_groups(lengths[repeated])]
    is_duplicate = np.ones(len(groups), bool)
    first_owner_positions = np.flatnonzero(owner_ids == first_owner_ids[groups])
    is_duplicate[
        first_owner_positions[find_run_starts(groups[first_owner_positions])]
    ] = False
    pairs = np.unique(
        owner_ids[is_duplicate].astype(np.int64) << 32
        | first_owner_ids[groups[is_duplicate]]
    )
    return order[starts], first_owner_ids, np.column_stack(np.divmod(pairs, 1 << 32))


def _link_bucket(bucket: pa.Table, buckets: int) -> pa.RecordBatch:
    hashes, owner_ids, owners = unpack_postings(bucket, np.uint64)
    bucket_links = owners[_find_first_occurrences(hashes, owner_ids)[2].ravel()].view(
        _LINK_DTYPE
    )
    links = np.concatenate([bucket_links, unpack_column(bucket, "links", _LINK_DTYPE)])
    return pack_records_by_owner(links, links["block"], buckets)


def _deduplicate_links(bucket: pa.Table) -> pa.RecordBatch:
    links = unpack_bytewise(bucket, "records", _LINK_DTYPE)
    columns = [
        links[side][name] for side in _LINK_DTYPE.names for name in OWNER_DTYPE.names
    ]
    order = np.lexsort(columns)
    unique_indices = order[find_run_starts(*(column[order] for column in columns))]
    return pa.record_batch(
        [column[unique_indices] for column in columns], [*_BLOCK_KEY, *_REFERENCE_KEY]
    )


def _extract_linked_blocks(
    texts: DataFrame, links: DataFrame, width: int, block_windows: int
) -> DataFrame:
    """Return the space-separated ``words`` of each block on either side of a link."""
    endpoints = links.select(*_BLOCK_KEY).union(links.select(*_REFERENCE_KEY))
    blocks_by_doc = endpoints.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("block").alias("blocks")
    )
    blocks_by_doc = broadcast_if_small(
        *materialize_with_metric(blocks_by_doc, F.sum(F.size("blocks")))
    )

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            block_texts = []
            for text, block_ids in zip(
                batch["text"].to_pylist(), batch["blocks"].to_pylist()
            ):
                words = text.encode().split()
                for start in (block_id * block_windows for block_id in block_ids):
                    block_texts.append(
                        b" ".join(words[start : start + block_windows + width - 1])
                    )
            keys = batch.select(list(DOCUMENT_KEY)).take(
                pc.list_parent_indices(batch["blocks"])
            )
            keys = keys.append_column("block", batch["blocks"].flatten())
            yield keys.append_column("words", pa.array(block_texts, pa.binary()))

    linked_docs = skew_join(texts, blocks_by_doc, DOCUMENT_KEY).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return linked_docs.mapInArrow(
        extract_blocks, "doc_key long, version long, block int, words binary"
    )


def _find_duplicate_spans(
    blocks: DataFrame, links: DataFrame, width: int, block_windows: int
) -> DataFrame:
    """Return the unmerged ``duplicate_spans`` of each document that has any.

    A block has at most one reference per window, which bounds the size of its reference list.
    """
    # Link each parsed block to itself so the reference join also fetches its own words.
    self_links = links.select(
        *_BLOCK_KEY, *(F.col(a).alias(b) for a, b in zip(_BLOCK_KEY, _REFERENCE_KEY))
    )
    joined = skew_join(
        links.union(self_links).distinct(),
        blocks.toDF(*_REFERENCE_KEY, "words"),
        _REFERENCE_KEY,
    )
    is_self_link = F.struct(*_BLOCK_KEY) == F.struct(
        *(F.col(b).alias(a) for a, b in zip(_BLOCK_KEY, _REFERENCE_KEY))
    )
    blocks_with_references = (
        spread(joined, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max(F.when(is_self_link, F.col("words"))).alias("words"),
            F.collect_list(F.when(~is_self_link, F.col("words"))).alias("references"),
            F.sum(F.octet_length("words")).alias("size"),
        )
    )
    parse = partial(_parse_blocks, width=width, block_windows=block_windows)
    return (
        blocks_with_references.mapInArrow(
            parse, "doc_key long, version long, start long, end long"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("duplicate_spans"))
    )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_bounded_slices(batch["size"]):
            spans = []
            for row in batch[rows].to_pylist():
                offset = row["block"] * block_windows
                references = map(bytes.split, row["references"])
                for start, end in duplicate_spans(
                    row["words"].split(), references, width
                ):
                    spans.append(
                        (row["doc_key"], row["version"], offset + start, offset + end)
                    )
            columns = np.array(spans, np.int64).reshape(-1, 4).T.copy()
            yield pa.record_batch(list(columns), [*DOCUMENT_KEY, "start", "end"])


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for rows in iter_bounded_slices(pc.binary_length(texts)):
            yield pa.array(
                map(_remove_spans, texts[rows].to_pylist(), spans[rows].to_pylist()),
                _DEDUP_RESULT_TYPE,
            )


def _remove_spans(
    text: str, spans: list[dict] | None
) -> tuple[int, int, list[tuple[int, int]], str]:
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = _find_true_runs(in_word).T
    if not spans:
        return len(starts), 0, [], text
    is_removed = np.zeros(len(starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    merged_spans = [(start, end) for start, end in _find_true_runs(is_removed).tolist()]
    keep_mask = np.ones(len(data), bool)
    for start, end in merged_spans:
        # Also drop the passage's trailing whitespace, or its leading whitespace if it ends the text.
        if end < len(starts):
            keep_mask[starts[start] : starts[end]] = False
        else:
            keep_mask[ends[start - 1] if start else 0 :] = False
    return (
        len(starts),
        int(is_removed.sum()),
        merged_spans,
        data[keep_mask].tobytes().decode(),
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, end) row per run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
