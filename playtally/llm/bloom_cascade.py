"""Exact set membership as a column expression, for keys from a known universe.

The first Bloom filter holds the member keys. The second holds the first filter's false positives
from the universe, the third holds the members that are false positives of the second, and so on
until a level has no false positives. A key is a member if it passes an odd number of levels before
being rejected. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    when,
    xxhash64,
)

from playtally.scratch import materialize

# Each hash probe halves the false positive rate. This minimum keeps a cascade to a few levels.
_MIN_PROBES = 5

# Enough for several million member keys.
MAX_CASCADE_BYTES = 16 << 20


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed the size limit for sending it to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter in 64-bit ``words``. Different seeds give independent false positives."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, n_words: int, probes: int, seed: int) -> BloomFilter:
        """Build a filter from the ``key`` column. Only the bit array is collected to the driver."""
        positions = array(*_bit_positions(col("key"), n_words, probes, seed))
        bits = keys.select(explode(positions).alias("bit"))
        mask = call_function("shiftleft", lit(1).cast("long"), _bit_in_word(col("bit")))
        words = dict(bits.groupBy(shiftright("bit", 6)).agg(bit_or(mask)).collect())
        return cls(tuple(words.get(i, 0) for i in range(n_words)), probes, seed)

    def accepts(self, key: Column) -> Column:
        """Return true for every inserted key and for occasional false positives."""
        # The optimizer constant-folds this into one array literal, regardless of its length.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        bit_checks = (
            getbit(words[shiftright(bit, 6).cast("int")], _bit_in_word(bit)) == 1
            for bit in _bit_positions(key, len(self.words), self.probes, self.seed)
        )
        return reduce(operator.and_, bit_checks)


@dataclass(frozen=True)
class BloomCascade:
    """The Bloom filter levels built by :func:`build_cascade` for one member set and universe."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.accepts(key), is_member).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that is exact for the ``key`` column of both inputs, ignoring null keys.

    Only keys that pass the first level are shuffled. That level is sized to give about as many
    false positives as there are members, so the cascade takes a few bytes per member regardless of
    the universe size. The cascade is sent to every task, so :class:`CascadeTooLarge` is raised
    before building a level that would take it over ``max_bytes``.
    """
    levels: list[BloomFilter] = []

    def add_level(keys: DataFrame, n_candidates: int = 1) -> bool:
        if not (n_keys := keys.count()):
            return False
        probes = max(_MIN_PROBES, (n_candidates // n_keys).bit_length())
        n_words = math.ceil(n_keys * probes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise CascadeTooLarge(f"the cascade needs more than {max_bytes} bytes")
        levels.append(BloomFilter.of(keys, n_words, probes, seed=len(levels)))
        return True

    def label_keys(keys: DataFrame, is_member: bool) -> DataFrame:
        return keys.filter("key IS NOT NULL").select(
            "key", lit(is_member).alias("listed")
        )

    (universe_size,) = universe.agg(approx_count_distinct("key")).first()
    if add_level(label_keys(members, True), n_candidates=universe_size):
        accepted = label_keys(universe, False).filter(levels[0].accepts(col("key")))
        by_key = label_keys(members, True).union(accepted).groupBy("key")
        remaining_keys = materialize(
            by_key.agg(F.max("listed").alias("listed")), "cascade"
        )
        while add_level(remaining_keys.filter(col("listed") == (len(levels) % 2 == 0))):
            remaining_keys = remaining_keys.filter(levels[-1].accepts(col("key")))
    return BloomCascade(tuple(levels))


def _bit_positions(key: Column, n_words: int, probes: int, seed: int) -> list[Column]:
    digest = xxhash64(lit(seed), key)
    return [pmod(xxhash64(lit(i), digest), lit(64 * n_words)) for i in range(probes)]


def _bit_in_word(bit: Column) -> Column:
    return bit.bitwiseAND(63).cast("int")
