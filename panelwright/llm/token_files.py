"""Write a corpus as Huffman-coded token ids, and read it back in full or by token range.

A token folder contains three Parquet tables, so it works on any storage Spark can write to:

``code``
    The code length in bits for each token id, which defines the canonical code (:mod:`huffman`).
``frames``
    The token ids, ordered by ascending ``doc_id``. A frame contains whole documents: their ids and
    lengths, the encoded ``bits``, and ``checkpoints``, the bit offset of each block of
    ``block_tokens`` tokens. Frames are keyed by ``part`` and by ``first_token`` within the part.
``parts``
    The global token offset of each part. Written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from panelwright.errors import ConfigError
from panelwright.llm.arrays import lengths_to_offsets
from panelwright.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    buffer_batches,
    map_batches,
    slice_bytes,
    split_batches,
)
from panelwright.llm.documents import ROW_KEY, doc_id, row_key, valid_text
from panelwright.llm.huffman import MAX_CODE_BITS, HuffmanCode, code_lengths
from panelwright.llm.tokenization import IdEncoder, WorkerResource
from panelwright.runtime import repartition_small_scan
from panelwright.sources.files import resolve_path
from panelwright.sources.scratch import ScratchDirectory

BLOCK_TOKENS = 256
FRAME_TOKENS = 2**19

_ENCODING_BATCH_BYTES = 8 * 2**20
_FRAME_SCHEMA = (
    "part int, first_token long, n_tokens long, block_tokens int, doc_ids array<long>, "
    "doc_lengths array<long>, checkpoints array<long>, bits binary"
)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write a new folder.

    The Huffman code is built from corpus-wide token frequencies. A null or empty text is encoded
    as ``end_id`` alone. Null document ids sort last, rows with the same id are ordered
    deterministically by their texts, and duplicate rows are preserved. Empty input produces a
    valid folder with no frames.
    """
    spark = docs_df.sparkSession
    encoder = IdEncoder(Path(tokenizer_path).read_bytes())
    if not 0 <= end_id < encoder.n_ids or min(block_tokens, frame_tokens) < 1:
        raise ConfigError(
            "end_id must be in the vocabulary, and blocks and frames not empty"
        )
    scratch = ScratchDirectory(spark, "token-ids")
    dtype = encoder.dtype

    tokenize_fn = partial(
        _tokenize,
        encoder=WorkerResource(spark, tokenizer_path, IdEncoder),
        end_id=end_id,
    )
    texts_df = repartition_small_scan(
        docs_df.select(doc_id(), *row_key(), valid_text().cast("binary").alias("text"))
    )
    tokenized_df = map_batches(
        texts_df, tokenize_fn, "doc_id long, doc long, variant long, ids binary"
    )
    tokens_df = scratch.save(
        tokenized_df.withColumn("serial", monotonically_increasing_id())
    )

    lengths = code_lengths(
        _count_token_ids(tokens_df, encoder.n_ids, dtype), max_code_bits
    )
    code_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(lengths)), "n_bits": lengths})
    )
    code_df.coalesce(1).write.parquet(resolve_path(folder, "code"))

    sorted_df = tokens_df.repartitionByRange(*ROW_KEY, "serial").sortWithinPartitions(
        *ROW_KEY
    )
    partitioned_df = sorted_df.select(
        spark_partition_id().alias("part"), "doc_id", "ids"
    )
    frame_options = {
        "dtype": dtype,
        "block_tokens": block_tokens,
        "frame_tokens": frame_tokens,
    }
    frames_df = map_batches(
        partitioned_df,
        partial(_encode_frames, lengths=lengths, **frame_options),
        _FRAME_SCHEMA,
    )
    frames_df.write.parquet(resolve_path(folder, "frames"))
    scratch.release(tokens_df)

    totals_df = (
        _read_frames(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    totals_df.select("part", start.alias("part_start")).write.parquet(
        resolve_path(folder, "parts")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers and include the end id.
    """
    decode_fn = partial(_decode_documents, lengths=_read_code_lengths(spark, folder))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_frames_with_offsets(spark, folder), decode_fn, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as rows of ``start`` and an ``ids`` array.

    Only blocks that overlap the range are decoded.
    """
    frame_start = col("start")
    frame_stop = col("start") + col("n_tokens")
    overlaps = greatest(frame_start, lit(start)) < least(frame_stop, lit(stop))
    decode_fn = partial(
        _decode_token_range,
        lengths=_read_code_lengths(spark, folder),
        start=start,
        stop=stop,
    )
    frames_df = _read_frames_with_offsets(spark, folder).where(overlaps)
    return map_batches(frames_df, decode_fn, "start long, ids array<long>")


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(resolve_path(folder, "frames"))


def _read_frames_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read frames and add ``start``. ``parts`` is small (one row per write task), so broadcast it."""
    parts_df = spark.read.parquet(resolve_path(folder, "parts"))
    frames_df = _read_frames(spark, folder).join(broadcast(parts_df), "part")
    return frames_df.withColumn("start", col("part_start") + col("first_token"))


def _read_code_lengths(spark: SparkSession, folder: str) -> np.ndarray:
    return (
        spark.read.parquet(resolve_path(folder, "code"))
        .toArrow()
        .sort_by("id")["n_bits"]
        .to_numpy()
    )


def _count_token_ids(tokens_df: DataFrame, n_ids: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_ids, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(dtype), minlength=n_ids
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _tokenize(
    batches: Batches, encoder: WorkerResource[IdEncoder], end_id: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, max_bytes=_ENCODING_BATCH_BYTES):
        end_bytes = np.array([end_id], encoder.get().dtype).tobytes()
        ids = [
            text_ids + end_bytes
            for text_ids in encoder.get().encode(batch["text"]).to_pylist()
        ]
        yield batch["doc_id"], batch["doc"], batch["variant"], ids


def _encode_frames(
    batches: Batches,
    lengths: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
    frame_tokens: int,
) -> Iterator[Columns]:
    codec = HuffmanCode(lengths)
    first_token = 0
    frame_bytes = frame_tokens * dtype.itemsize
    for buffered in buffer_batches(
        split_batches(batches, "ids", frame_bytes // 8 + 1), frame_bytes
    ):
        frame = pa.concat_batches(buffered)
        data, offsets = flatten_bytes(frame["ids"])
        ids = data.view(dtype)
        doc_lengths = np.diff(offsets) // dtype.itemsize
        bits, checkpoints = codec.encode(ids, block_tokens)
        header = [frame["part"][0].as_py(), first_token, len(ids), block_tokens]
        body = [frame["doc_id"].to_pylist(), doc_lengths, checkpoints, bits]
        yield [[value] for value in (*header, *body)]
        first_token += len(ids)


def _decode_documents(batches: Batches, lengths: np.ndarray) -> Iterator[Columns]:
    codec = HuffmanCode(lengths)
    for frame in _iter_frames(batches):
        ids = codec.decode(
            frame["bits"], np.array(frame["checkpoints"]), frame["block_tokens"]
        )
        offsets = lengths_to_offsets(frame["doc_lengths"])
        packed_ids = slice_bytes(
            ids, offsets[:-1] * ids.itemsize, offsets[1:] * ids.itemsize
        )
        yield frame["doc_ids"], frame["start"] + offsets[:-1], frame[
            "doc_lengths"
        ], packed_ids


def _decode_token_range(
    batches: Batches, lengths: np.ndarray, start: int, stop: int
) -> Iterator[Columns]:
    codec = HuffmanCode(lengths)
    for frame in _iter_frames(batches):
        rel_start = max(start - frame["start"], 0)
        rel_stop = min(stop - frame["start"], frame["n_tokens"])
        block_size = frame["block_tokens"]
        checkpoints = np.array(
            frame["checkpoints"][rel_start // block_size : -(-rel_stop // block_size)]
        )
        ids = codec.decode(frame["bits"], checkpoints, block_size)[
            rel_start % block_size :
        ][: rel_stop - rel_start]
        yield [frame["start"] + rel_start], [ids.astype(np.int64)]


def _iter_frames(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()
