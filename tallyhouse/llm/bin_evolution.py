"""A grouping genetic algorithm for bin packing, run on a single island (subpopulation).

A packing is an array mapping each item to a bin. Bins act as genes and are inherited intact.
Best fit alone rarely fills a bin with a few large items, so initialisation and mutation also use
a bin-completion heuristic that builds bins as close to capacity as possible.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
# A crossover or mutation selects at most this many bins plus this fraction of the candidates.
MOST_CHANGED, CHANGED_SHARE = 8, 0.125
# Maximum fraction of items, longest first, that an initial packing reserves for best fit.
MAX_PRESERVED_FRACTION = 0.25
# Displaced items are reinserted longest first, with lengths jittered by up to this fraction.
ORDER_NOISE = 0.2

type Packing = np.ndarray


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with positive ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[Packing]:
        """Seed the population with best-fit decreasing, plus variants unless provably optimal."""
        unassigned = np.full(len(self.lengths), UNASSIGNED, np.int32)
        baseline = self.best_fit(unassigned, noise=0)
        num_variants = 0 if self.is_optimal(baseline) else count - 1
        fractions = (
            MAX_PRESERVED_FRACTION * ((n + self.random.random()) / num_variants) ** 2
            for n in range(num_variants)
        )
        return [
            baseline,
            *(self.best_fit(self.fill_bins(unassigned, f), 0) for f in fractions),
        ]

    def evolve(
        self, packings: Sequence[Packing], size: int, max_offspring: int
    ) -> list[Packing]:
        """Generate up to ``max_offspring`` packings and return the ``size`` fittest, best first."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(max_offspring):
            fittest = sorted(population)[:size]
            population = {cost: population[cost] for cost in fittest}
            if self.is_optimal(population[fittest[0]]):
                break
            # Choose each parent by binary tournament selection.
            base, donor = self.random.integers(len(fittest), size=(2, 2)).min(axis=1)
            child = self.crossover(
                population[fittest[base]], population[fittest[donor]]
            )
            child = self.best_fit(self.mutate(child), ORDER_NOISE)
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def crossover(self, base: Packing, donor: Packing) -> Packing:
        """Inject some of the fuller ``donor`` bins and empty the ``base`` bins that overlap them.

        A donor bin is a candidate only if it is fuller than the base bin of one of its items. This
        excludes bins common to both parents, such as those filled by a single item.
        """
        loads = self.fills(donor)
        candidates = np.flatnonzero(
            np.bincount(donor[loads[donor] > self.fills(base)[base]])
        )
        if not len(candidates):
            return base
        fullest_bins = candidates[loads[candidates] >= np.median(loads[candidates])]
        injected = np.isin(
            donor, self.random.choice(fullest_bins, self._some_of(len(candidates)))
        )
        child = np.where(np.isin(base, base[injected]), UNASSIGNED, base)
        child[injected] = base.max() + 1 + donor[injected]
        return child

    def mutate(self, packing: Packing) -> Packing:
        """Empty random bins, weighted by unused capacity, and repack them with probability 0.5."""
        loads = self.fills(packing)
        slack = np.where(loads > 0, self.capacity - loads, 0)
        if not slack.any():
            return packing
        count = self._some_of(np.count_nonzero(slack))
        bins_to_empty = self.random.choice(len(slack), count, p=slack / slack.sum())
        packing = np.where(np.isin(packing, bins_to_empty), UNASSIGNED, packing)
        return self.fill_bins(packing, spared=0) if self.random.integers(2) else packing

    def fill_bins(self, packing: Packing, spared: float) -> Packing:
        """Pack unassigned items into new bins, filling each as much as possible.

        The longest ``spared`` fraction stays unassigned, since those items would use up the short
        items needed to complete other bins.
        """
        items = np.flatnonzero(packing == UNASSIGNED)
        items = items[np.argsort(-self.lengths[items], kind="stable")][
            int(spared * len(items)) :
        ]
        bins = list(
            _fill_bins(np.bincount(self.lengths[items], minlength=self.capacity + 1))
        )
        lengths = np.array(
            [length for contents in bins for length in contents], np.int64
        )
        bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        packing = packing.copy()
        packing[items] = (
            packing.max() + 1 + bin_ids[np.argsort(-lengths, kind="stable")]
        )
        return packing

    def best_fit(self, packing: Packing, noise: float) -> Packing:
        """Place each unassigned item in the fullest bin it fits in, then renumber the bins."""
        packing, loads = packing.copy(), self.fills(packing)
        partial = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[partial]).tolist(), partial.tolist())
        )
        items = np.flatnonzero(packing == UNASSIGNED)
        jitter = 1 + noise * self.random.random() * self.random.uniform(
            -1, 1, len(items)
        )
        items = items[np.argsort(-self.lengths[items] * jitter, kind="stable")]
        assignments, next_bin_id = [], len(loads)
        for length in self.lengths[items].tolist():
            best_index = bisect_left(open_bins, (length,))
            if best_index == len(open_bins):
                open_bins.append((self.capacity, next_bin_id))
                next_bin_id += 1
            slack, bin_id = open_bins.pop(best_index)
            assignments.append(bin_id)
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(self.fills(packing) > 0, dtype=np.int32) - 1)[packing]

    def fills(self, packing: Packing) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing - UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which help empty a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: Packing) -> bool:
        """Check whether the bin count meets a lower bound.

        The bounds come from the total length and from the items too long to share a bin.
        """
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def _some_of(self, num_bins: int) -> int:
        """Sample the number of bins to change from a log-uniform distribution."""
        return round((MOST_CHANGED + CHANGED_SHARE * num_bins) ** self.random.random())


def _fill_bins(counts: np.ndarray) -> Iterator[list[int]]:
    """Yield the item lengths in each bin, starting each bin with the longest remaining item.

    ``counts`` holds the number of items of each length up to the capacity and is consumed in place.
    """
    capacity = len(counts) - 1
    for longest in np.flatnonzero(counts)[::-1].tolist():
        while counts[longest]:
            contents, slack, length = [], capacity, longest
            while length:
                contents.append(length)
                counts[length] -= 1
                slack -= length
                length = _select_next_length(counts[: slack + 1])
            yield contents


def _select_next_length(counts: np.ndarray) -> int:
    """Return the next length for a remaining capacity of ``len(counts) - 1``, or 0 if none fits.

    Prefer an exact fit, then an item from the most frequent exactly fitting pair, then the longest
    item that leaves space for another, and finally the longest item that fits.
    """
    slack = len(counts) - 1
    if counts[slack] or not slack:
        return slack
    pair_counts = counts * counts[::-1]
    if slack % 2 == 0:
        pair_counts[slack // 2] -= counts[slack // 2]
    if pair_counts[length := int(pair_counts.argmax())]:
        return length
    candidates = np.flatnonzero(counts)
    pairable = candidates[candidates + candidates[:1] <= slack]
    return int((pairable if len(pairable) else candidates).max(initial=0))
