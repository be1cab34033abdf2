"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_mask_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal runs of true values, split at sequence boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    return mix64(first * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


class SpanHasher:
    """A 64-bit polynomial rolling hash of array slices that depends only on their content."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``values[start:stop]`` for each (start, stop) pair."""
        n = len(values)
        if n >= len(self._powers):
            self._powers = np.cumprod(np.full(2 * n + 1, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(
                np.full(2 * n + 1, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64)))
            )
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._powers[:n], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]
        )
