"""Recompression: parse token sequences so that identical spans get identical interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
alphabet into left and right sets, and replaces each adjacent left-right pair with a single symbol.
Symbol IDs are content hashes, and the ID determines which set a symbol is in, so all tasks derive
the same global grammar without sharing a dictionary.

Each symbol tracks its *context*, the span of tokens inspected to produce it. Every occurrence of
that span produces the same symbol. A symbol is interior to a window that contains its context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from panelwright.llm.arrays import (
    SpanHasher,
    combine_hashes,
    ragged_range,
    run_bounds,
    mix64,
)
from panelwright.llm.batches import factorize

_NO_SYMBOL = np.iinfo(np.uint64).max

# The initial context is a token and its two neighbours. Each round merges one in four adjacent pairs.
_INITIAL_CONTEXT_LENGTH = 3
_GROWTH_PER_ROUND = 4 / 3


@dataclass(frozen=True)
class Symbols:
    """One level of a parse. Symbol ``i`` spans the tokens from ``bounds[i]`` to the next bound."""

    names: np.ndarray
    bounds: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray


def rounds_for_window(window: int) -> int:
    """Return the number of rounds after which a context is about half as long as ``window``."""
    return max(
        0, math.ceil(math.log(window / 2 / _INITIAL_CONTEXT_LENGTH, _GROWTH_PER_ROUND))
    )


def recompress(tokens: np.ndarray, n_rounds: int) -> Symbols:
    """Parse a non-empty sequence of 64-bit token IDs and return the top-level symbols."""
    bounds = np.arange(len(tokens) + 1)
    symbols = Symbols(tokens, bounds, bounds[:-1], bounds[1:])
    for round_number in range(n_rounds):
        symbols = _compress_pairs(_compress_runs(symbols, tokens), round_number)
    return symbols


def window_symbols(
    tokens: np.ndarray, window: int, span_hasher: SpanHasher
) -> np.ndarray:
    """Return each window's minimum interior top-level symbol, hashed together with its context.

    Identical windows get the same symbol, as do most adjacent windows. A window with no interior
    symbol, such as one inside a long run, falls back to a hash of the whole window.
    """
    top_level = recompress(tokens, rounds_for_window(window))
    n_windows = len(tokens) - window + 1
    first_window = np.maximum(top_level.context_stop - window, 0)
    last_window = np.minimum(top_level.context_start, n_windows - 1)
    interior = np.flatnonzero(first_window <= last_window)
    context_hashes = span_hasher(
        tokens, top_level.context_start[interior], top_level.context_stop[interior]
    )
    ids = combine_hashes(top_level.names[interior], context_hashes)
    counts = (last_window - first_window + 1)[interior]

    min_symbols = np.full(n_windows, _NO_SYMBOL)
    np.minimum.at(
        min_symbols,
        ragged_range(first_window[interior], counts),
        np.repeat(ids, counts),
    )
    missing_idx = np.flatnonzero(min_symbols == _NO_SYMBOL)
    min_symbols[missing_idx] = span_hasher(tokens, missing_idx, missing_idx + window)
    return min_symbols


def exact_window_ids(tokens: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return IDs that are equal only for identical windows. Tokens must be numbered from 0.

    This also combines pairs in rounds, but uses dictionary encoding, so IDs cannot collide.
    """
    ids, width = tokens, 1
    while 2 * width < window:
        ids = factorize(ids[:-width] << 32 | ids[width:])
        width *= 2
    return factorize(ids[starts] << 32 | ids[starts + window - width])


def _compress_runs(symbols: Symbols, tokens: np.ndarray) -> Symbols:
    runs = run_bounds(symbols.names)
    first = runs[:-1]
    last = runs[1:] - 1
    bounds = symbols.bounds[runs]
    ids = symbols.names[first]
    repeated_idx = np.flatnonzero(last > first)
    ids[repeated_idx] = combine_hashes(~ids[repeated_idx], (last - first)[repeated_idx])

    # A run ends where the adjacent symbol differs. The nearest token is usually enough to detect
    # that, so the neighbour's full context is included only when it is not.
    start = np.minimum.reduceat(symbols.context_start, first)
    stop = np.maximum.reduceat(symbols.context_stop, first)
    start = np.minimum(start, bounds[:-1] - 1)
    stop = np.maximum(stop, bounds[1:] + 1)
    first_tokens = tokens[bounds[:-1]]
    last_tokens = tokens[bounds[1:] - 1]
    same_end_idx = np.flatnonzero(last_tokens[1:] == last_tokens[:-1]) + 1
    same_start_idx = np.flatnonzero(first_tokens[1:] == first_tokens[:-1])
    for run, neighbour in ((same_end_idx, first - 1), (same_start_idx, last + 1)):
        start[run] = np.minimum(start[run], symbols.context_start[neighbour[run]])
        stop[run] = np.maximum(stop[run], symbols.context_stop[neighbour[run]])
    return Symbols(ids, bounds, start, stop)


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    n = len(symbols.names)
    is_left = mix64(symbols.names + np.uint64(round_number)).view(np.int64) < 0
    is_boundary = np.ones(n + 1, bool)
    is_boundary[1:-1] = is_left[:-1] <= is_left[1:]
    boundary_idx = np.flatnonzero(is_boundary)
    first = boundary_idx[:-1]
    ids = symbols.names[first]
    pair_idx = np.flatnonzero(np.diff(boundary_idx) == 2)
    ids[pair_idx] = combine_hashes(ids[pair_idx], symbols.names[first[pair_idx] + 1])

    # Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbour = np.clip(first + 2 * is_left[first] - 1, 0, n - 1)
    start = np.minimum(symbols.context_start[first], symbols.context_start[neighbour])
    stop = np.maximum(symbols.context_stop[first], symbols.context_stop[neighbour])
    return Symbols(ids, symbols.bounds[boundary_idx], start, stop)
