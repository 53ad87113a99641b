"""Bin packing on a histogram of item lengths. Its cost does not depend on the number of items."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple


class Bins(NamedTuple):
    """``count`` identical bins with ``gap`` free capacity and (length, item count) ``contents``."""

    gap: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def given(self, length: int, times: int, count: int) -> "Bins":
        """Return ``count`` of these bins with ``times`` items of ``length`` added to each."""
        return Bins(self.gap - length * times, (*self.contents, (length, times)), count)


class SlotRange(NamedTuple):
    """Slots for items of ``length`` from ``first_rank`` on: ``each`` per bin, from ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    each: int
    offset: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pair items longer than a third of ``capacity``, then pack the rest by best-fit decreasing."""
    large_items = {
        length: n for length, n in histogram.items() if 3 * length > capacity
    }
    bins = sorted(_pair_large_items(large_items, capacity))
    for length in sorted(histogram.keys() - large_items.keys(), reverse=True):
        _pack_best_fit(bins, length, histogram[length], capacity)
    return bins


def assign_slots(packing: Iterable[Bins]) -> Iterator[SlotRange]:
    """Number the bins from 0 and assign their slots to the items of each length in rank order."""
    first_sequence, assigned_counts = 0, Counter()
    for bins in packing:
        offset = 0
        for length, per_bin in bins.contents:
            yield SlotRange(
                length, assigned_counts[length], first_sequence, per_bin, offset
            )
            assigned_counts[length] += per_bin * bins.count
            offset += length * per_bin
        first_sequence += bins.count


def _pair_large_items(histogram: Mapping[int, int], capacity: int) -> Iterator[Bins]:
    """Greedily pair the longest item with the longest one that fits. At most two fit in a bin."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect_right(lengths, capacity - longest)
        if n_fitting == len(lengths) and remaining[longest] == 1:
            n_fitting -= 1
        contents = Counter([longest, *lengths[max(n_fitting - 1, 0) : n_fitting]])
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in contents.items()
        )
        yield Bins(capacity - sum(contents.elements()), tuple(contents.items()), n_bins)
        for length, per_bin in contents.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _pack_best_fit(bins: list[Bins], length: int, n_items: int, capacity: int) -> None:
    """Best-fit equal-length items in place. A chosen bin stays the best fit until no more fit."""
    while n_items:
        index = bisect_left(bins, length, key=attrgetter("gap"))
        best_fit = bins.pop(index) if index < len(bins) else Bins(capacity, (), n_items)
        per_bin = min(best_fit.gap // length, n_items)
        n_filled = min(best_fit.count, n_items // per_bin)
        insort(bins, best_fit.given(length, per_bin, n_filled))
        if best_fit.contents and n_filled < best_fit.count:
            insort(bins, best_fit._replace(count=best_fit.count - n_filled))
        n_items -= per_bin * n_filled
