"""T-occurrence search in one shard of an inverted index, using DivideSkip (Li, Lu and Lu, 2008).

Document ids start at 0. Each posting list is run-length encoded as the boundaries of its runs of
consecutive ids, so near duplicates, which share most of their posting lists, are cheap to merge.
A list contains a document if an odd number of boundaries are less than or equal to its id.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from playlore.llm.batches import positions_within_groups, find_run_starts

WeightedList = tuple[np.ndarray, int]


class InvertedIndex:
    def __init__(self, list_ids: np.ndarray, doc_ids: np.ndarray):
        """Index one or more postings, where ``doc_ids[i]`` belongs to list ``list_ids[i]``."""
        order = np.lexsort([doc_ids, list_ids])
        list_ids = list_ids[order]
        doc_ids = doc_ids[order]
        list_starts = find_run_starts(list_ids)
        run_starts = find_run_starts(list_ids, doc_ids - np.arange(len(doc_ids)))
        run_end_ids = doc_ids[run_starts] + np.diff(run_starts, append=len(doc_ids))
        bounds = np.column_stack([doc_ids[run_starts], run_end_ids]).ravel()
        keys = list_ids[list_starts].tolist()
        self._bounds = dict(
            zip(
                keys, np.split(bounds, 2 * np.searchsorted(run_starts, list_starts[1:]))
            )
        )
        self._lengths = dict(
            zip(keys, np.diff(list_starts, append=len(doc_ids)).tolist())
        )

    def search(
        self, weights: dict[int, int], start_id: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the documents that meet their thresholds.

        A document's score is the total weight of the posting lists that contain it. The search
        covers consecutive ids from ``start_id``, one per entry in ``thresholds``, which must be
        positive and ascending. The longest lists are excluded from the merge while their combined
        weight stays below the minimum threshold. Merging the short lists therefore finds every
        match, and the long lists are only probed for those candidates.
        """
        list_ids = sorted(weights.keys() & self._bounds.keys(), key=self._lengths.get)
        short_lists = [
            (self._bounds[list_id], weights[list_id]) for list_id in list_ids
        ]
        long_lists = []
        long_weight = 0
        min_threshold = int(thresholds[0])
        while short_lists and long_weight + short_lists[-1][1] < min_threshold:
            long_lists.append(short_lists.pop())
            long_weight += long_lists[-1][1]

        ranges = list(
            _merge_skip(
                short_lists,
                min_threshold - long_weight,
                start_id,
                start_id + len(thresholds),
            )
        )
        starts, lengths, range_scores = np.array(ranges, np.int64).reshape(-1, 3).T
        candidates = np.repeat(starts, lengths) + positions_within_groups(lengths)
        scores = np.repeat(range_scores, lengths)
        min_scores = thresholds[candidates - start_id]
        # Probe lists in growing batches so that candidates that cannot qualify are pruned early.
        batch_size = 1
        while True:
            is_viable = scores + long_weight >= min_scores
            candidates = candidates[is_viable]
            scores = scores[is_viable]
            min_scores = min_scores[is_viable]
            if not long_lists or not len(candidates):
                return candidates, scores
            batch, long_lists, batch_size = (
                long_lists[-batch_size:],
                long_lists[:-batch_size],
                4 * batch_size,
            )
            scores += _probe_posting_lists(batch, candidates)
            long_weight -= sum(weight for _, weight in batch)


def _probe_posting_lists(
    posting_lists: Sequence[WeightedList], candidates: np.ndarray
) -> np.ndarray:
    """Sum the weights of the posting lists containing each candidate, using binary search.

    ``candidates`` must be sorted. If the lists average fewer boundaries than there are candidates,
    the boundaries are looked up in the candidates instead of the reverse.
    """
    bounds, weights = zip(*posting_lists)
    sizes = list(map(len, bounds))
    if sum(sizes) >= len(posting_lists) * len(candidates):
        return sum(
            weight * (runs.searchsorted(candidates, "right") & 1)
            for runs, weight in posting_lists
        )
    deltas = np.repeat(weights, sizes)
    deltas[1::2] *= -1
    positions = candidates.searchsorted(np.concatenate(bounds))
    return (
        np.bincount(positions, deltas, len(candidates) + 1)[:-1]
        .cumsum()
        .astype(np.int64)
    )


def _merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int, doc_id: int, end_id: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, score) for each range of documents scoring at least ``threshold``."""
    # The active heap holds the lists containing the current document, keyed by the end of their
    # run. The pending heap holds the rest, keyed by the next document they may contain.
    active: list[tuple[int, int]] = []
    pending = [(doc_id, list_index) for list_index in range(len(posting_lists))]
    score = 0
    while doc_id < end_id:
        while active and active[0][0] <= doc_id:
            score -= posting_lists[active[0][1]][1]
            heappush(pending, heappop(active))
        while pending and pending[0][0] <= doc_id:
            list_index = heappop(pending)[1]
            bounds, weight = posting_lists[list_index]
            bound_index = bisect_right(bounds, doc_id)
            if bound_index % 2:
                score += weight
                heappush(active, (int(bounds[bound_index]), list_index))
            elif bound_index < len(bounds):
                heappush(pending, (int(bounds[bound_index]), list_index))
        if score >= threshold:
            range_end = min(active[0][0], pending[0][0] if pending else end_id, end_id)
            yield doc_id, range_end - doc_id, score
            doc_id = range_end
            continue
        # Skip ahead: no document can qualify until enough lists start a run to reach the threshold.
        max_score, skipped = score, []
        while max_score < threshold:
            if not pending:
                return
            doc_id, list_index = heappop(pending)
            max_score += posting_lists[list_index][1]
            skipped.append(list_index)
        for list_index in skipped:
            heappush(pending, (doc_id, list_index))
