"""Bin packing within one task: best-fit decreasing, then a local search that empties the least loaded bins.

A bin is a list of item indices. Sets of lengths are stored as integer bitsets, so finding the closest
length that fits takes only a shift and a bit scan.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]

# (outgoing, incoming) item counts for a bin: a move, a 1-for-1 swap, and a 2-for-1 swap in either direction.
_EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin it fits in. Lengths must be from 1 to ``capacity``."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_bits = 0
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if feasible_bits := free_space_bits >> lengths[item]:
            free_space = (
                lengths[item] + (feasible_bits & -feasible_bits).bit_length() - 1
            )
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bits ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - lengths[item]].append(target_bin)
        free_space_bits |= 1 << (free_space - lengths[item])
    return bins


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins while doing so increases the sum of squared loads.

    Each exchange moves load from an emptier bin to a fuller one, consolidating free space until a bin
    is empty. The search stops when it finds no improving exchange or the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _ExchangePass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _BundleIndex:
    """An index of the fixed-size item bundles available for exchange, keyed by total length."""

    def __init__(self) -> None:
        self._by_total: dict[int, dict[int, Bundle]] = defaultdict(dict)
        self._by_bin: dict[int, dict[int, Bundle]] = {}
        self._totals = 0

    def replace(self, donor: int, bundles: dict[int, Bundle]) -> None:
        """Replace all index entries for the ``donor`` bin with ``bundles``."""
        for total in self._by_bin.get(donor, ()):
            del self._by_total[total][donor]
            if not self._by_total[total]:
                self._totals ^= 1 << total
        self._by_bin[donor] = bundles
        for total, bundle in bundles.items():
            self._by_total[total][donor] = bundle
            self._totals |= 1 << total

    def longest(
        self, base_length: int, max_excess: int
    ) -> tuple[int, int, Bundle] | None:
        """Return (excess, bin, items) for the longest bundle 1 to ``max_excess`` over ``base_length``, or None."""
        excess = (
            (self._totals >> (base_length + 1)) & ((1 << max_excess) - 1)
        ).bit_length()
        return (
            (excess, *next(reversed(self._by_total[base_length + excess].items())))
            if excess
            else None
        )


class _ExchangePass:
    """One local search pass in which each underfull bin, fullest first, takes load from the bins after it."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins = sorted(
            (items for items in bins if self._fill(items) < capacity),
            key=self._fill,
            reverse=True,
        )
        self.offers = {1: _BundleIndex(), 2: _BundleIndex()}
        for bin_index, items in enumerate(self.bins):
            self._offer(bin_index, items)

    def run(self) -> bool:
        """Apply exchanges in place and return whether any bin changed."""
        changed = False
        for bin_index, items in enumerate(self.bins):
            self._offer(bin_index, [])
            while exchange := self._best_exchange(items):
                outgoing, donor, incoming = exchange
                items[:] = [
                    *(item for item in items if item not in outgoing),
                    *incoming,
                ]
                self.bins[donor][:] = [
                    *(item for item in self.bins[donor] if item not in incoming),
                    *outgoing,
                ]
                self._offer(donor, self.bins[donor])
                changed = True
        return changed

    def _best_exchange(self, items: Bin) -> tuple[Bundle, int, Bundle] | None:
        load, best, best_gain = self._fill(items), None, 0
        for num_outgoing, num_incoming in _EXCHANGES:
            for total, outgoing in self._bundles(items, num_outgoing).items():
                if candidate := self.offers[num_incoming].longest(
                    total, self.capacity - load
                ):
                    load_delta, donor, incoming = candidate
                    gain = load_delta * (
                        load + load_delta - self._fill(self.bins[donor])
                    )
                    if gain > best_gain:
                        best = (outgoing, donor, incoming)
                        best_gain = gain
        return best

    def _offer(self, bin_index: int, items: Bin) -> None:
        for size, bundle_index in self.offers.items():
            bundle_index.replace(bin_index, self._bundles(items, size))

    def _bundles(self, items: Bin, size: int) -> dict[int, Bundle]:
        """Return one combination of ``size`` items for each achievable total length."""
        items_by_length = defaultdict(list)
        for item in items:
            items_by_length[self.lengths[item]].append(item)
        candidates = [
            item for group in items_by_length.values() for item in group[:size]
        ]
        return {self._fill(bundle): bundle for bundle in combinations(candidates, size)}

    def _fill(self, items: Sequence[int]) -> int:
        return sum(map(self.lengths.__getitem__, items))
