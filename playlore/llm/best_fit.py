"""In-memory best-fit decreasing packing with variable-sized bins (Friesen and Langston, 1986)."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Maximum number of pending items to try when estimating a bin's load.
_LOOKAHEAD = 64


class Packing(NamedTuple):
    bins: list[int]  # bin index of each item
    offsets: list[int]  # start offset of each item within its bin
    capacities: list[int]  # capacity of each bin


def pack_items(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack items of positive length into bins. ``costs`` maps each allowed bin size to its cost.

    Items are placed longest first, with ties in input order, into the tightest-fitting open bin.
    If none fits, a new bin is opened using the size with the lowest cost per unit of estimated
    load. Finally, each bin is resized to the cheapest size that holds its contents.
    """
    order = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    pending = sorted(lengths)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    loads = []
    open_bins: list[tuple[int, int]] = []  # sorted (free space, bin index) pairs
    for item in order:
        length = pending.pop()
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            candidate_sizes = (size for size in sorted(costs) if size >= length)
            free_space = min(
                candidate_sizes,
                key=lambda size: costs[size]
                / _estimate_bin_load(size, length, pending),
            )
            bin_index = len(loads)
            loads.append(0)
        bins[item], offsets[item] = bin_index, loads[bin_index]
        loads[bin_index] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return Packing(
        bins, offsets, [next(s for s in sizes_by_cost if s >= load) for load in loads]
    )


def _estimate_bin_load(capacity: int, load: int, sorted_lengths: list[int]) -> int:
    """Estimate a bin's final load by greedily adding the longest remaining item that fits."""
    end = len(sorted_lengths)
    for _ in range(_LOOKAHEAD):
        end = bisect_right(sorted_lengths, capacity - load, 0, end) - 1
        if end < 0:
            break
        load += sorted_lengths[end]
    return load
