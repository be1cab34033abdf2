"""Run publicly available tokenizers in Spark tasks.

The vocabulary file is read once on the driver and broadcast, so executors don't need a local copy.
Each Python worker builds its tokenizer once and reuses it across tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from panelwright.errors import ConfigError
from panelwright.llm.arrays import lengths_to_offsets
from panelwright.llm.batches import unflatten_bytes, flatten_bytes, join_byte_strings
from panelwright.llm.words import Words

Built = TypeVar("Built")

# Pre-tokenization regex for GPT-2-style byte-level BPE. Long whitespace runs are matched in
# fixed-size chunks, which limits stack usage without changing the splits.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

_MAX_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 512
_SEPARATOR = b"|"
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
_PROBE_TEXT = (
    "  It's 12  o'Clock,\tIn\r\n\nthe café . Of größe the\x0bend.\x0c\u0301x We'll. "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class WorkerResource(Generic[Built]):
    """A resource built lazily from a broadcast file's contents, at most once per worker."""

    def __init__(
        self, spark: SparkSession, path: str, build: Callable[[bytes], Built]
    ) -> None:
        self._state = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})
        self._build = build

    def get(self) -> Built:
        """Return the cached resource, building it on first use."""
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class IdEncoder:
    """Encode texts as packed token ids using a ``tokenizers`` definition, adding no special tokens.

    Many tokenizers drop whitespace, ignore case and encode each word independently. For these, a
    text's ids are the concatenation of its words' ids, and since most words repeat, a per-word
    cache avoids most of the work. Plain lowercase words skip normalisation and go directly to the
    model. A probe text detects whether this is safe; if not, texts are encoded whole.
    """

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._separator = self._ids(_SEPARATOR)
        self._model_only = Tokenizer(self._tokenizer.model)
        self._model_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        ).encode()
        self._knows_words = self._by_word(pa.array([probe])).equals(
            self._one_by_one([probe])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a byte string of token ids packed as ``dtype``."""
        if self._knows_words:
            return self._by_word(texts)
        return self._one_by_one(texts.cast(pa.large_binary()).to_pylist())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _normalize_words(Words.of(texts))
        encoded = pc.dictionary_encode(words)
        data, offsets = flatten_bytes(
            self._recall(encoded.dictionary).take(encoded.indices)
        )
        return unflatten_bytes(data, offsets[word_offsets])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up ids for distinct words, encoding cache misses and caching them if they fit."""
        positions = pc.index_in(self._known_words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses).view(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(new_words, _PLAIN_WORD))
        new_ids = [
            self._together(
                words.take(indices[start : start + _WORDS_PER_CALL]), tokenizer
            )
            for indices, tokenizer in (
                (misses[is_plain], self._model_only),
                (misses[~is_plain], None),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        misses = np.append(misses[is_plain], misses[~is_plain])
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), *new_ids])
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _together(self, words: pa.Array, tokenizer: Tokenizer | None) -> pa.Array:
        """Encode words in one call, or individually if the ids can't be split on the separator."""
        ids = self._ids(
            join_byte_strings(words, [len(words)], b" %s " % _SEPARATOR)[0].as_py(),
            tokenizer,
        )
        is_separator = np.isin(ids, self._separator)
        if len(self._separator) != 1 or is_separator.sum() != len(words) - 1:
            return self._one_by_one(words.to_pylist())
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1, append=len(ids)) - 1
        return unflatten_bytes(
            ids[~is_separator], lengths_to_offsets(lengths) * ids.itemsize
        )

    def _one_by_one(self, texts: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts], pa.large_binary()
        )

    def _ids(self, text: bytes, tokenizer: Tokenizer | None = None) -> np.ndarray:
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        return np.array(
            encode([text.decode()], add_special_tokens=False)[0].ids, self.dtype
        )


def _normalize_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Normalise words to reduce cardinality, and return them with their per-text offsets.

    An initial capital is lowercased, and a trailing period or comma is split into its own word.
    Both apply only next to an ASCII letter, where no combining character can change their meaning.
    """
    data = words.data[words.inside]
    offsets = lengths_to_offsets(words.stops - words.starts)
    multi_byte_words = np.flatnonzero(np.diff(offsets) > 1)

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (data[positions] | 0x20) - ord("a") < 26

    first_pos = offsets[multi_byte_words]
    last_pos = offsets[multi_byte_words + 1] - 1
    upper_pos = first_pos[data[first_pos] - ord("A") < 26]
    data[upper_pos[is_letter(upper_pos + 1)]] |= 0x20
    punct_pos = last_pos[np.isin(data[last_pos], list(b".,"), kind="sort")]
    boundaries = np.sort(
        np.append(offsets, punct_pos[is_letter(punct_pos - 1)]), kind="stable"
    )
    return unflatten_bytes(data, boundaries), np.searchsorted(
        boundaries, offsets[words.word_offsets]
    )


class SpanEncoder:
    """Compute token character spans using a byte-level BPE rank file."""

    def __init__(self, rank_file: bytes, pattern: str = BYTE_LEVEL_PATTERN) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and stop character offsets in the concatenated texts.

        Each text is encoded separately and in full. Partial characters count as whole in a span.
        """
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        n_bytes = self._n_bytes[np.concatenate(ids)]
        byte_stops = np.cumsum(n_bytes)
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        return (
            cumulative_chars[byte_stops - n_bytes] - 1,
            cumulative_chars[byte_stops - 1],
        )
