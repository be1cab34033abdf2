"""Canonical, length-limited Huffman codes for token ids, in independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from panelwright.llm.arrays import lengths_to_offsets, run_bounds

MAX_CODE_BITS = 18

# A code must fit in the 32-bit window that starts at its first byte.
MAX_SUPPORTED_CODE_BITS = 25

_BLOCKS_AT_ONCE = 4096


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the symbols by weight with
    pairs from the level below. A symbol's code length is the number of levels that select it.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if len(used_ids) > 2**max_bits or not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS:
        raise ValueError(
            f"{len(used_ids)} ids can't get codes of at most {max_bits} bits"
        )

    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_selected].sum()
        lengths[used_ids[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, assigned in order of length and then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._table_shares = 1 << (self._width - lengths[self._ids])
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = lengths_to_offsets(self._table_shares)[:-1]
        self._codes <<= np.uint64(64 - self._width)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the MSB-first bitstream and each block's starting bit offset."""
        chunks = []
        checkpoints = [np.empty(0, np.int64)]
        n_bits = 0
        for start in range(0, len(ids), block_tokens * _BLOCKS_AT_ONCE):
            chunk_ids = ids[start : start + block_tokens * _BLOCKS_AT_ONCE].astype(
                np.intp
            )
            offsets = lengths_to_offsets(self._lengths[chunk_ids])
            chunks.append(_pack_codes(self._codes[chunk_ids], offsets))
            checkpoints.append(n_bits + offsets[:-1:block_tokens])
            n_bits += 8 * len(chunks[-1])
        return b"".join(chunks), np.concatenate(checkpoints)

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode the blocks at ``checkpoints``. A partial last block is padded with arbitrary ids.

        Decoding is vectorized across blocks. Each step uses the next bits to index a lookup table
        that gives the id and its code length.
        """
        padded = bitstream + bytes(4 * block_tokens + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        positions = checkpoints.astype(np.int64)
        ids = np.empty((block_tokens, len(positions)), "<u4")
        for row in ids:
            lookahead = windows[positions >> 3] >> (32 - self._width - (positions & 7))
            entries = self._table[lookahead & (len(self._table) - 1)]
            row[:] = entries >> 8
            positions += entries & 0xFF
        return ids.T.ravel()

    @cached_property
    def _table(self) -> np.ndarray:
        entries = np.repeat(
            self._ids << 8 | self._lengths[self._ids], self._table_shares
        )
        return np.resize(entries, 2**self._width)


def _pack_codes(codes: np.ndarray, offsets: np.ndarray) -> bytes:
    """Pack left-aligned 64-bit codes into bytes at the given bit offsets."""
    word_index = offsets[:-1] >> 6
    shift = (offsets[:-1] & 63).view(np.uint64)
    bounds = run_bounds(word_index)
    words = np.zeros(word_index[-1] + 2, np.uint64)
    words[:-1] = np.bitwise_or.reduceat(codes >> shift, bounds[:-1])
    last_in_word = bounds[1:] - 1
    words[1:] |= codes[last_in_word] << (63 - shift[last_in_word]) << 1
    return words.astype(">u8").tobytes()[: (offsets[-1] + 7) // 8]
