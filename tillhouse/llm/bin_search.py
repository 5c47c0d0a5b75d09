"""Bin packing for one pool of lengths: best-fit decreasing, then local search on underfull bins.

A swap is accepted if it increases the sum of squared bin loads. This moves tokens from lighter bins
to heavier ones until the lightest are empty. The search terminates because the sum is bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the bin where it leaves the least free space."""
    bins_by_space: defaultdict[int, list[Bin]] = defaultdict(list)
    space_mask = 0  # Bit n is set while some bin has a remaining capacity of exactly n.
    for length in sorted(lengths, reverse=True):
        fit_mask = space_mask >> length << length
        free_space = (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else capacity
        target = bins_by_space[free_space].pop() if fit_mask else []
        if not bins_by_space[free_space]:
            space_mask &= ~(1 << free_space)
        target.append(length)
        bins_by_space[free_space - length].append(target)
        space_mask |= 1 << free_space - length
    return [bin_ for bins in bins_by_space.values() for bin_ in bins]


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run swap passes over the underfull bins until convergence and return the non-empty bins.

    In each swap, a bin takes one or two items from another and gives back up to two of its own.
    """
    underfull, swapped = bins, True
    while swapped:
        underfull = [bin_ for bin_ in underfull if 0 < sum(bin_) < capacity]
        swapped = _SwapPass(sorted(underfull, key=sum, reverse=True), capacity).run()
    return [bin_ for bin_ in bins if bin_]


class _SwapPass:
    """One local search pass that fills each bin, fullest first, from the bins after it."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._bundles: list[dict[int, Bundle]] = [{} for _ in bins]
        self._donors: defaultdict[int, list[int]] = defaultdict(list)
        self._on_offer = 0  # Bit n is set if some bin may have a bundle of n tokens.
        for index in range(len(bins)):
            self._offer(index)

    def run(self) -> bool:
        swapped = False
        for index, receiver in enumerate(self._bins):
            self._bundles[index] = {}
            while receiver and (swap := self._best_swap(receiver)):
                donor, incoming, outgoing = swap
                _move(incoming, self._bins[donor], receiver)
                _move(outgoing, receiver, self._bins[donor])
                self._offer(donor)
                swapped = True
        return swapped

    def _offer(self, index: int) -> None:
        self._bundles[index] = _bundles(self._bins[index])
        for total in self._bundles[index]:
            self._donors[total].append(index)
            self._on_offer |= 1 << total

    def _best_swap(self, receiver: Bin) -> tuple[int, Bundle, Bundle] | None:
        """Return the ``(donor, incoming, outgoing)`` swap that fills ``receiver`` most, if any."""
        load, best, best_gain = sum(receiver), None, 0
        fit_mask = (2 << self._capacity - load) - 1
        for outgoing_total, outgoing in {0: (), **_bundles(receiver)}.items():
            gain_mask = self._on_offer >> outgoing_total & fit_mask
            while (gain := gain_mask.bit_length() - 1) > best_gain:
                donor = self._donor_of(outgoing_total + gain)
                if donor is not None and load + gain > sum(self._bins[donor]):
                    best = (
                        donor,
                        self._bundles[donor][outgoing_total + gain],
                        outgoing,
                    )
                    best_gain = gain
                gain_mask ^= 1 << gain
        return best

    def _donor_of(self, total: int) -> int | None:
        """Return the index of the last registered bin that still has a bundle of size ``total``.

        That bin is among the least loaded. Returns ``None`` if there is no such bin.
        """
        donors = self._donors[total]
        while donors and total not in self._bundles[donors[-1]]:
            donors.pop()
        if not donors:
            self._on_offer &= ~(1 << total)
        return donors[-1] if donors else None


def _bundles(lengths: Bin) -> dict[int, Bundle]:
    """Map each possible sum of one or two lengths to a bundle with that sum."""
    ordered = sorted(lengths)
    candidates = [
        length for i, length in enumerate(ordered) if i < 2 or ordered[i - 2] != length
    ]
    return {
        sum(bundle): bundle
        for size in (2, 1)
        for bundle in combinations(candidates, size)
    }


def _move(bundle: Bundle, source: Bin, target: Bin) -> None:
    for length in bundle:
        source.remove(length)
        target.append(length)
