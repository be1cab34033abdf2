"""Joins between a large, possibly skewed fact table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from panelwright.functions.expressions import as_column, quoted, sum_of
from panelwright.runtime import (
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 10_000
ROWS_PER_SALT = 256
STREAM_SALTS = 32
SALT = "_salt"
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 8
_BYTES_PER_FIELD = 16

LookupJoinType = Literal["inner", "left", "left_semi", "left_anti"]


def measured_bytes(df: DataFrame) -> int:
    """Estimate a flat DataFrame's in-memory size in one pass, erring on the high side."""
    size_exprs = [
        f"{_BYTES_PER_FIELD} + coalesce(octet_length(string({quoted(name)})), 0)"
        for name in df.columns
    ]
    return df.agg(F.sum(sum_of(size_exprs))).first()[0] or 0


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot join key.

    Only the ``HOT_KEYS`` most frequent keys are tracked, so the list can always be broadcast, and
    any other key accounts for less than ``1 / HOT_KEYS`` of the rows. Keys are stored as hashes so
    that null, often the most frequent key, is salted too.
    """

    keys: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def of(cls, facts_df: DataFrame, keys: Sequence[str]) -> Salting:
        """Build a salting plan by counting the rows per key in ``facts_df``."""
        return cls.from_counts(facts_df.groupBy(*keys).count(), keys)

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Sequence[str]) -> Salting:
        """Build a salting plan from a precomputed ``count`` of fact rows per key."""
        spark = counts.sparkSession
        n_salts = least(
            ceil(col("count") / ROWS_PER_SALT), lit(get_shuffle_partitions(spark))
        )
        hot_keys_df = counts.where(col("count") > ROWS_PER_SALT).orderBy(desc("count"))
        rows = hot_keys_df.limit(HOT_KEYS).select(xxhash64(*keys), n_salts).collect()
        return cls(
            keys,
            (
                create_small_dataframe(spark, rows, "_hot long, _n_salts long")
                if rows
                else None
            ),
        )

    def deal(
        self, facts_df: DataFrame, hash_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Assign each row a salt by hashing its partition ID and ``hash_columns`` (default: all)."""
        if self.hot is None:
            return facts_df.withColumn(SALT, lit(0))
        row_hash = _row_hash(hash_columns or facts_df.columns)
        salted_df = self._with_n_salts(facts_df).withColumn(
            SALT, pmod(row_hash, col("_n_salts"))
        )
        return salted_df.drop("_n_salts")

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        if self.hot is None:
            return lookup_df.withColumn(SALT, lit(0))
        salts = explode(sequence(lit(0), col("_n_salts") - 1))
        return self._with_n_salts(lookup_df).withColumn(SALT, salts).drop("_n_salts")

    def _with_n_salts(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(self.hot), xxhash64(*self.keys) == col("_hot"), "left"
        )
        return joined_df.withColumn("_n_salts", coalesce("_n_salts", lit(1))).drop(
            "_hot"
        )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: LookupJoinType = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join on ``keys``, salting hot keys to spread their rows across tasks.

    Counting keys takes an extra scan of ``facts_df``, unless ``counts`` has each key's ``count``.
    """
    salting = (
        Salting.of(facts_df, keys)
        if counts is None
        else Salting.from_counts(counts, keys)
    )
    return (
        salting.deal(facts_df)
        .join(salting.copy(lookup_df), [*keys, SALT], how)
        .drop(SALT)
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: LookupJoinType = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join on ``keys`` while avoiding partition skew from hot keys.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling the facts.
    Otherwise only its hot-key rows are broadcast, falling back to a salted join if those are also
    too large. Streaming keys cannot be counted in advance, so all of them are salted.
    """
    keys = list(keys)
    if measured_bytes(lookup_df) <= max_broadcast_bytes:
        return facts_df.join(broadcast(lookup_df), keys, how)
    if facts_df.isStreaming:
        salted_df = facts_df.withColumn(
            SALT, pmod(_row_hash(facts_df.columns), lit(STREAM_SALTS))
        )
        replicated_df = lookup_df.withColumn(
            SALT, explode(lit(list(range(STREAM_SALTS))))
        )
        return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)

    key_hash = xxhash64(*keys)
    counts = facts_df.groupBy(key_hash.alias("_hot")).count()
    hot_keys_df = broadcast(
        materialize(counts.orderBy(desc("count")).limit(HOT_KEYS).select("_hot"))
    )
    is_hot = key_hash == col("_hot")
    hot_lookup_df = lookup_df.join(hot_keys_df, is_hot, "left_semi")
    if measured_bytes(hot_lookup_df) > max_broadcast_bytes:
        return salted_join(facts_df, lookup_df, keys, how)
    hot_joined_df = facts_df.join(hot_keys_df, is_hot, "left_semi").join(
        broadcast(hot_lookup_df), keys, how
    )
    return hot_joined_df.unionByName(
        facts_df.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, keys, how)
    )


def split_by_keys(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts_df`` into possible lookup matches and definite non-matches. Null keys match.

    The lookup keys are broadcast as a Bloom filter to avoid shuffling the facts. Key types must be
    the same on both sides. The filter is capped at ``MAX_FILTER_WORDS``, beyond which the false
    positive rate increases.
    """
    n_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    # Each key sets four bits in a single word.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))" for i in range(4)
    )
    bloom_exprs = [
        f"pmod(shiftright(_hash, 24), {n_words}) as _word",
        f"{' | '.join(bit_exprs)} as _bits",
    ]

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*keys)).selectExpr("*", *bloom_exprs)

    bloom_filter_df = (
        add_bloom_columns(lookup_df).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    joined_df = add_bloom_columns(facts_df).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = expr("(_set & _bits) <=> _bits")
    columns = list(map(quoted, facts_df.columns))
    return joined_df.where(might_match).select(*columns), joined_df.where(
        ~might_match
    ).select(*columns)


def _row_hash(columns: Sequence[str]) -> Column:
    return xxhash64(spark_partition_id(), *map(as_column, columns))
