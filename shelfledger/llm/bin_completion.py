"""Bin packing by bin completion (Korf, 2002), for a single bounded batch of item lengths.

Best-fit decreasing gives the initial incumbent. A branch-and-bound search then looks for a packing with one
fewer bin: it puts the largest remaining item into a new bin and branches on the undominated completions
of that bin, pruning when the accumulated waste leaves too little room for the remaining items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

Bins = list[list[int]]


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack ``lengths``, each between 1 and ``capacity``, into bins.

    The packing is optimal unless a search exhausts ``max_steps``, and is never worse than best-fit decreasing.
    The bins that best fit left partially filled are repacked first, which is much cheaper and usually sufficient.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    full_bins = [items for items in incumbent if sum(items) == capacity]
    partial_bins = [items for items in incumbent if sum(items) < capacity]
    incumbent = full_bins + _improve_packing(partial_bins, capacity, max_steps)
    return _improve_packing(incumbent, capacity, max_steps) if full_bins else incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Place each item, in decreasing order of length, into the fullest bin that has room for it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the number of bins.

    Free space next to items larger than half a bin counts as waste unless enough small items fit into it.
    """
    lengths = np.asarray(lengths, np.int64)
    residuals = capacity - lengths[2 * lengths > capacity]
    small_lengths = lengths[2 * lengths <= capacity]
    unfilled_by_size = np.bincount(residuals, residuals, capacity) - np.bincount(
        small_lengths, small_lengths, capacity
    )
    return -(-int(lengths.sum() + np.cumsum(unfilled_by_size).max()) // capacity)


def _improve_packing(incumbent: Bins, capacity: int, max_steps: int) -> Bins:
    lengths = list(chain.from_iterable(incumbent))
    lower_bound = bin_count_lower_bound(lengths, capacity)
    while len(incumbent) > lower_bound:
        search = _BinCompletionSearch(lengths, capacity, max_steps)
        improved = search.fit_into(len(incumbent) - 1)
        if improved is None:
            break
        incumbent, max_steps = improved, search.steps_left
    return incumbent


def _range_bitmask(low: int, high: int) -> int:
    """Return a bitmask of the non-negative integers from ``low`` to ``high``, inclusive."""
    return (2 << high) - (1 << max(low, 0)) if high >= max(low, 0) else 0


class _BinCompletionSearch:
    """A single depth-first search. Sets of lengths and of subset sums are stored as integer bitmasks."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.steps_left = max_steps
        self._capacity = capacity
        self._stock = Counter()
        self._in_stock = 0
        self._total = 0
        self._restock(lengths, 1)

    def fit_into(self, n_bins: int) -> Bins | None:
        """Return a packing into at most ``n_bins`` bins, or None if none exists or the step budget is exhausted."""
        bins, branches = [], []
        while self._total:
            if len(branches) == len(bins):
                branches.append(
                    self._completions(
                        max_waste=(n_bins - len(bins)) * self._capacity - self._total
                    )
                )
            if items := next(branches[-1], None):
                bins.append(items)
                self._restock(items, -1)
            elif bins and self.steps_left > 0:
                branches.pop()
                self._restock(bins.pop(), 1)
            else:
                return None
        return bins

    def _restock(self, lengths: Sequence[int], delta: int) -> None:
        for length in lengths:
            previous_count = self._stock[length]
            self._stock[length] = previous_count + delta
            self._total += delta * length
            if not previous_count or not previous_count + delta:
                self._in_stock ^= 1 << length

    def _completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the largest remaining item, in ranges of increasing waste."""
        if self._total <= self._capacity:
            if self._capacity - self._total <= max_waste:
                yield list(self._stock.elements())
            return
        largest = self._in_stock.bit_length() - 1
        free_space = self._capacity - largest
        waste_low = 0
        while waste_low <= min(max_waste, free_space):
            waste_high = min(4 * waste_low, max_waste)
            for completion in self._fillings(
                free_space - waste_high, free_space - waste_low, largest, largest
            ):
                if not self._is_dominated(completion, largest):
                    yield [largest, *completion]
            waste_low = waste_high + 1

    def _fillings(
        self, min_sum: int, max_sum: int, max_length: int, placed_length: int
    ) -> Iterator[list[int]]:
        """Yield the combinations of remaining items whose sum is between ``min_sum`` and ``max_sum``.

        Only lengths up to ``max_length`` are used, and one item of ``placed_length`` is already in the bin.
        """
        min_length = (self._in_stock & -self._in_stock).bit_length() - 1
        # A combination's longest item either suffices alone, or leaves room for another and is at least the mean length.
        feasible_mask = _range_bitmask(min_sum, max_sum) | _range_bitmask(
            min_sum // max(max_sum // min_length, 1), max_sum - min_length
        )
        candidate_mask = self._in_stock & feasible_mask & _range_bitmask(0, max_length)
        while candidate_mask and self.steps_left > 0:
            length = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << length
            for count in range(
                min(self._stock[length] - (length == placed_length), max_sum // length),
                0,
                -1,
            ):
                self.steps_left -= 1
                for rest in self._fillings(
                    min_sum - count * length,
                    max_sum - count * length,
                    length - 1,
                    placed_length,
                ):
                    yield [length] * count + rest
        if min_sum <= 0:
            yield []

    def _is_dominated(self, completion: list[int], placed_length: int) -> bool:
        """Check whether an excluded item could be added, or could replace a subset of equal or smaller total length."""
        self.steps_left -= len(completion)
        excluded_mask = self._in_stock
        for length, count in Counter([placed_length, *completion]).items():
            if count == self._stock[length]:
                excluded_mask ^= 1 << length
        subset_sums, multi_item_sums = 1, 0
        for length in completion:
            multi_item_sums |= (subset_sums ^ 1) << length
            subset_sums |= subset_sums << length
        waste = self._capacity - placed_length - sum(completion)
        longer_mask = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            longer_mask |= longer_mask << min(span, waste - span)
            span *= 2
        return bool(excluded_mask & (multi_item_sums | longer_mask))
