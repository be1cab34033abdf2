"""Sparse suffix array construction using polynomial hash comparisons.

Prefix sums give the hash of any substring in constant time. Two suffixes are compared by binary
searching for their longest common prefix (LCP) and then comparing the next byte. A mergesort uses
this comparator. Hashes may collide, so the result is verified byte by byte and re-sorted with a
different base if verification fails. Collisions therefore affect runtime but never correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelwright.llm.arrays import ragged_range, run_bounds

# The largest prime whose square fits in a signed 64-bit integer with headroom.
MODULUS = 2**31 - 1


class HashedSuffixes:
    """Hash-based comparator for the suffixes ``data[start:stop]``, addressed by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        base: int,
        modulus: int,
    ) -> None:
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = stops - starts
        self._modulus = modulus
        powers = np.ones(1, np.int64)
        while (n_missing := len(self._data) - len(powers)) > 0:
            multiplier = pow(base, len(powers), modulus)
            powers = np.append(powers, self._reduce(powers[:n_missing] * multiplier))
        self._scales = powers[starts]
        # Prefix sums may overflow, but the difference over one suffix is small and stays exact.
        self._sums = np.append(0, np.cumsum(self._data * powers))

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on hash equality."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[a], self._lengths[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) >> 1
            # Each hash includes a factor of base**start, so cross-multiply before comparing.
            diff = (
                self._hash(a, mid) * self._scales[b]
                - self._hash(b, mid) * self._scales[a]
            )
            is_equal = self._reduce(diff) == 0
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative if ``a`` sorts before ``b``, zero if they are equal."""
        lcp = self.common_extension(a, b)
        return self._byte(a, lcp) - self._byte(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check byte by byte that every pair has the given LCP length and is in ascending order."""
        next_a = self._byte(a, lcp)
        next_b = self._byte(b, lcp)
        in_order = (next_a < next_b) | ((next_a < 0) & (next_b < 0))
        left, right = (
            self._data[ragged_range(self._starts[side], lcp)] for side in (a, b)
        )
        return bool(in_order.all()) and np.array_equal(left, right)

    def _hash(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = self._starts[suffixes]
        return self._reduce(self._sums[starts + lengths] - self._sums[starts])

    def _byte(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 past the end."""
        byte = self._data[self._starts[suffixes] + offset].astype(np.int64)
        return np.where(offset < self._lengths[suffixes], byte, -1)

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self._modulus * self._modulus


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and each one's LCP with its predecessor (``common``).

    Each group is sorted within its original index range. The first entry of a group has LCP -1.
    """

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes ``data[start:stop]`` within each run of equal ``groups``."""
    bounds = run_bounds(groups)
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    rng = np.random.default_rng(0)
    while True:
        suffixes = HashedSuffixes(
            data, starts, stops, int(rng.integers(2, modulus)), modulus
        )
        order = _mergesort(suffixes, bounds)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and suffixes.verify(
            order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return SuffixArray(order, lcp)


def _mergesort(suffixes: HashedSuffixes, bounds: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorised across all groups.

    A suffix's position in a merged run is its position in its own run plus its rank in the other
    run, found by binary search.
    """
    sizes = np.diff(bounds)
    group_start = np.repeat(bounds[:-1], sizes)
    group_stop = np.repeat(bounds[1:], sizes)
    positions = np.arange(bounds[-1])
    order = np.arange(bounds[-1])
    width = 1
    while width < sizes.max(initial=0):
        splits = positions - (positions - group_start) % (2 * width) + width
        merge_idx = np.flatnonzero(splits < group_stop)
        split = splits[merge_idx]
        suffix = order[merge_idx]
        is_right = merge_idx >= split
        low = np.where(is_right, split - width, split)
        high = np.where(
            is_right, split, np.minimum(split + width, group_stop[merge_idx])
        )
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            # Keep the sort stable: on a tie, the suffix from the left run goes first.
            precedes = suffixes.compare(order[mid], suffix[active]) < is_right[active]
            low[active[precedes]] = mid[precedes] + 1
            high[active[~precedes]] = mid[~precedes]
        order[merge_idx + low - split] = suffix
        width *= 2
    return order


def repeated_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_length`` extend before and after each anchor.

    Strings in a group are aligned at their anchor offsets. A forward suffix array sorts the bytes
    after the anchors, and a backward one sorts the reversed bytes before them. Strings that share
    a prefix after the anchor form an LCP interval in the forward array. Within that interval, a
    string's longest backward match is with a neighbour in backward order, so only adjacent pairs
    need to be compared.
    """
    forward = sort_suffixes(data, offsets[:-1] + anchors, offsets[1:], groups)
    reversed_stops = len(data) - offsets[:-1]
    backward = sort_suffixes(
        data[::-1], reversed_stops - anchors, reversed_stops, groups
    )
    backward_rank = np.argsort(backward.order)
    backward_lcp = _RangeMinimum(backward.common)

    before, after = np.zeros((2, len(anchors)), np.int64)
    string_ids, lcp = forward.order, forward.common
    while (has_prev := lcp >= 0).any():
        in_interval = has_prev | np.roll(has_prev, -1)
        string_ids = string_ids[in_interval]
        lcp = lcp[in_interval]
        has_prev = has_prev[in_interval]
        interval_ids = np.cumsum(~has_prev) - 1
        min_lcp = np.minimum.reduceat(
            np.where(has_prev, lcp, len(data)), np.flatnonzero(~has_prev)
        )
        forward_len = min_lcp[interval_ids]

        neighbours = string_ids[np.lexsort((backward_rank[string_ids], interval_ids))]
        pair_idx = np.flatnonzero(has_prev)
        a = neighbours[pair_idx - 1]
        b = neighbours[pair_idx]
        backward_len = backward_lcp(backward_rank[a] + 1, backward_rank[b] + 1)
        is_match = backward_len + forward_len[pair_idx] >= min_length
        for side in (a[is_match], b[is_match]):
            before[side] = np.maximum(before[side], backward_len[is_match])
            after[side] = forward_len[pair_idx][is_match]
        lcp = np.where(lcp > forward_len, lcp, -1)
    return before, after


class _RangeMinimum:
    """Sparse table for constant-time range minimum queries over ``values[start:stop]``."""

    def __init__(self, values: np.ndarray) -> None:
        levels = [values]
        while (width := 2 ** (len(levels) - 1)) < len(values):
            levels.append(np.minimum(levels[-1], np.roll(levels[-1], -width)))
        self._levels = np.stack(levels)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._levels[level, starts], self._levels[level, stops - (1 << level)]
        )
