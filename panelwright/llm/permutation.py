"""Pseudorandom permutations evaluated per index, without a lookup table or sort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_ROUNDS = 48


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    Each round pairs up all indexes, and one hash per pair decides whether to swap them.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_ROUNDS)), index.cast("long"), swap_or_not)
