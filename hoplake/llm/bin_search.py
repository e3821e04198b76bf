"""Bin packing for one bounded group of items: best-fit decreasing, followed by local search.

An exchange between bins is accepted if it increases the sum of squared bin loads, as in Loh, Golden
and Wasil, "Solving the one-dimensional bin packing problem with a weight annealing heuristic"
(2008). This shifts load from lighter bins to fuller ones until some bins are empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

# Indices of the zero, one or two items moved out of a bin in a single exchange.
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items, longest first, into the tightest-fitting bin. Return each bin's item indices."""
    bins, residuals = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit = bisect_left(residuals, (lengths[item],))
        residual, bin_index = (
            residuals.pop(best_fit)
            if best_fit < len(residuals)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        insort(residuals, (residual - lengths[item], bin_index))
    return bins


def improve_by_exchange(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Improve a packing by exchanging items, visiting bins in order of increasing load.

    Stops when no improving exchange remains or the bin count reaches its lower bound.
    """
    lower_bound = -(-sum(lengths) // capacity)
    if len(bins) == lower_bound:
        return bins
    search = _ExchangeSearch(bins, lengths, capacity)
    improved = True
    while improved:
        improved = False
        for target in sorted(range(len(bins)), key=search.fills.__getitem__):
            if len(bins) - search.emptied > lower_bound:
                improved |= search.top_up(target)
    return [items for items in search.bins if items]


class _ExchangeSearch:
    """Local search state: the bins, and the bundles of partially filled bins indexed by length.

    Among bundles of equal total length, the best candidate comes from the least-loaded bin. The
    cost of finding a bin's best exchange is therefore independent of the number of bins.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.emptied = 0
        self.fills = [sum(lengths[item] for item in items) for items in bins]
        self._lengths, self._capacity = lengths, capacity
        self._bundles = [_bundles(items, lengths) for items in bins]
        self._offers: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Capacity is the sentinel for lengths with no candidate, since a full bin yields no gain.
        self._lightest = np.full(capacity + 1, capacity)
        for bin_index in range(len(bins)):
            self._offer(bin_index)

    def top_up(self, target: int) -> bool:
        """Apply the bin's best exchange until none remains. Return whether any was applied."""
        initial_load = self.fills[target]
        if not 0 < initial_load < self._capacity:
            return False
        self._withdraw(target)
        while exchange := self._best_trade(target):
            out_length, in_length = exchange
            _, source = self._offers[in_length][0]
            self._withdraw(source)
            self._move(self._bundles[target][out_length], target, source)
            self._move(self._bundles[source][in_length], source, target)
            for bin_index in (target, source):
                self._bundles[bin_index] = _bundles(self.bins[bin_index], self._lengths)
            self.emptied += not self.bins[source]
            self._offer(source)
        self._offer(target)
        return self.fills[target] > initial_load

    def _best_trade(self, target: int) -> tuple[int, int] | None:
        """Return the outgoing and incoming bundle lengths that maximize the sum of squared loads.

        Returns ``None`` if no exchange increases it.
        """
        load = self.fills[target]
        load_deltas = np.arange(1, self._capacity - load + 1)
        out_lengths = np.fromiter(self._bundles[target], int)
        gains = load_deltas * (
            load + load_deltas - self._lightest[out_lengths[:, None] + load_deltas]
        )
        if gains.max(initial=0) == 0:
            return None
        row, column = divmod(gains.argmax(), len(load_deltas))
        return int(out_lengths[row]), int(out_lengths[row] + load_deltas[column])

    def _move(self, bundle: Bundle, source: int, target: int) -> None:
        for item in bundle:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self._lengths[item]
            self.fills[target] += self._lengths[item]

    def _offer(self, bin_index: int) -> None:
        if 0 < self.fills[bin_index] < self._capacity:
            for length in self._bundles[bin_index]:
                insort(self._offers[length], (self.fills[bin_index], bin_index))
                self._lightest[length] = self._offers[length][0][0]

    def _withdraw(self, bin_index: int) -> None:
        for length in self._bundles[bin_index]:
            candidates = self._offers[length]
            del candidates[bisect_left(candidates, (self.fills[bin_index], bin_index))]
            self._lightest[length] = candidates[0][0] if candidates else self._capacity


def _bundles(items: list[int], lengths: list[int]) -> dict[int, Bundle]:
    """Map each achievable total length to one bundle of at most two ``items``."""
    by_length = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(candidates, 2)}
    return pairs | {lengths[item]: (item,) for item in candidates} | {0: ()}
