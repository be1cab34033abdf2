"""Vectorised word splitting for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwright.llm.arrays import find_mask_runs, lengths_to_offsets
from panelwright.llm.batches import unflatten_bytes, flatten_bytes

# Lookup tables that flag which byte values are part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_SPACE = re.compile(rb"\s")
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:stops[i]]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        """Split texts into maximal runs of word bytes, without normalisation."""
        data, text_offsets = flatten_bytes(texts)
        mask = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        starts, stops = find_mask_runs(mask, text_offsets)
        return cls(
            data,
            mask,
            starts,
            stops,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def lower_case(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Split into lowercase words, also breaking on non-ASCII whitespace and punctuation."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        return cls.of(normalized, word_bytes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def strings(self) -> pa.Array:
        """Return all words as byte strings."""
        return unflatten_bytes(
            self.data[self.inside], lengths_to_offsets(self.stops - self.starts)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = pc.dictionary_encode(self.strings())
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding words in chunks to limit Python object memory usage."""
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _CHUNK_BYTES)
        stop = space_match.end() if space_match else len(text)
        yield text[start:stop].split()
        start = stop
