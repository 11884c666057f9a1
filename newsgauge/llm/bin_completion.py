"""Bin packing by bin completion (Korf, 2002), for one pool of items within a task.

The search fills one bin at a time, always starting with the largest remaining item, and branches
on the ways to complete it. Items are identified only by size, so equal sizes cause no branching.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

Bin = tuple[int, ...]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all ``sizes`` into bins. Each size must be between 1 and ``capacity``, inclusive.

    The bin count is optimal if the search finishes within ``max_steps``, and is never higher
    than that of best-fit decreasing.
    """
    return _BranchAndBoundSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + _lowest_bit(feasible_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return [tuple(items) for items in bins]


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Sets of sizes and subset sums are stored as integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.total = 0
        self._give_back(sizes)

    def run(self) -> list[Bin]:
        best = best_fit_decreasing(self._remaining(), self.capacity)
        lower_bound = -(-(self.total + self._least_waste()) // self.capacity)
        path: list[tuple[Bin, int]] = []
        branch, max_depth = 0, 0
        while len(best) > lower_bound:
            # The capacity that can still be wasted while using one bin fewer than the best solution.
            waste_budget = (len(best) - 1 - len(path)) * self.capacity - self.total
            completion = next(
                islice(self._completions(waste_budget), branch, None), None
            )
            if completion:
                self._take(completion)
                path.append((completion, branch))
                branch = 0
                continue
            if not self.total or len(path) > max_depth:
                max_depth = len(path)
                solution = [items for items, _ in path] + best_fit_decreasing(
                    self._remaining(), self.capacity
                )
                best = min(best, solution, key=len)
                self.steps_left -= len(solution)
            if not path or self.steps_left <= 0:
                break
            last_bin, last_branch = path.pop()
            self._give_back(last_bin)
            branch = last_branch + 1
        return best

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most ``waste_budget``."""
        if not self.total or waste_budget < 0 or self.steps_left <= 0:
            return
        self.steps_left -= 1
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        if self.counts[free_space] > (free_space == largest):
            yield (largest, free_space)
            return
        if self._least_waste() > waste_budget:
            return

        sizes = [
            size
            for size in range(1, free_space + 1)
            if self.counts[size] > (size == largest)
        ]
        reachable, capacity_mask = [1], (
            2 << free_space
        ) - 1  # Entry i: subset sums of the i smallest sizes.
        for size in sizes:
            subset_sums = reachable[-1]
            for _ in range(
                min(self.counts[size] - (size == largest), free_space // size)
            ):
                subset_sums |= subset_sums << size
            reachable.append(subset_sums & capacity_mask)
        self.steps_left -= len(sizes)

        # Try bins with few items first, provided they stay within their share of the waste budget.
        per_bin_budget = waste_budget * self.capacity // (self.total + waste_budget)
        seen = set()
        for max_items, max_waste in (
            (2, per_bin_budget),
            (3, per_bin_budget),
            (self.capacity, waste_budget),
        ):
            for waste in range(min(max_waste, free_space) + 1):
                if reachable[-1] >> free_space - waste & 1:
                    for items in self._with_waste(
                        largest, waste, max_items, sizes, reachable
                    ):
                        if items not in seen:
                            seen.add(items)
                            yield items

    def _with_waste(
        self,
        largest: int,
        waste: int,
        max_items: int,
        sizes: list[int],
        reachable: list[int],
    ) -> Iterator[Bin]:
        """Yield the undominated bins whose unused capacity is exactly ``waste``.

        Splitting the free space evenly is tried first, which saves small items for gaps in later bins.
        """

        def iter_extensions(items: Bin, gap: int) -> Iterator[Bin]:
            n_fitting = bisect_right(sizes, min(gap, items[-1]))
            n_below_half = bisect_left(sizes, gap / 2, hi=n_fitting)
            n_too_small = bisect_left(sizes, gap / (max_items - len(items)))
            larger_indices = range(max(n_below_half, n_too_small), n_fitting)
            for idx in chain(
                larger_indices, reversed(range(n_too_small, n_below_half))
            ):
                self.steps_left -= 1
                size = sizes[idx]
                if (
                    reachable[idx + 1] >> gap - size & 1
                    and items.count(size) < self.counts[size]
                ):
                    yield (*items, size)

        stack = [iter([(largest,)])]
        while stack and self.steps_left > 0:
            items = next(stack[-1], None)
            if items is None:
                stack.pop()
            elif gap := self.capacity - waste - sum(items):
                # Items larger than the last one can no longer be added, so prune early if one dominates.
                if not self._is_dominated(items, waste, above=items[-1]):
                    stack.append(iter_extensions(items, gap))
            elif not self._is_dominated(items, waste, above=0):
                yield items

    def _is_dominated(self, items: Bin, waste: int, above: int) -> bool:
        """Return whether an excluded item could be added, or replace a subset of no greater total size."""
        excluded_sizes = self.present >> above + 1 << above + 1
        subset_sums = multi_item_sums = 0
        for size in items[1:]:
            multi_item_sums |= subset_sums << size
            subset_sums |= multi_item_sums | 1 << size
        for size in set(items):
            if items.count(size) == self.counts[size]:
                excluded_sizes &= ~(1 << size)
        improving_sizes, covered = ((subset_sums | 1) << 1, 1) if waste else (0, 0)
        while covered < waste:
            shift = min(covered, waste - covered)
            improving_sizes = improving_sizes | improving_sizes << shift
            covered = covered + shift
        self.steps_left -= len(items)
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))

    def _least_waste(self) -> int:
        """Return a lower bound on waste in bins with an item over half capacity, treating others as divisible."""
        waste = surplus = 0
        for free_space in range((self.capacity + 1) // 2):
            surplus += free_space * (
                self.counts[free_space] - self.counts[self.capacity - free_space]
            )
            if surplus < 0:
                waste, surplus = waste - surplus, 0
        self.steps_left -= self.capacity // 8
        return waste

    def _remaining(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size
        self.total -= sum(sizes)

    def _give_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size
        self.total += sum(sizes)


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
