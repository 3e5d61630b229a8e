"""Exact set membership without a join, using a Bloom filter cascade built and probed with DataFrame functions.

Based on Larisch et al., "CRLite" (2017). The first level holds the member keys, the second holds the first level's
false positives within the universe, the third holds the members that pass the second, and so on until no false
positives remain. The first level that rejects a key determines its membership.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from lakeloom.llm.documents import materialize_and_release_shuffle

# On average, a level yields at most one false positive per 2 ** SHRINK_BITS inserted keys.
SHRINK_BITS = 4


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would exceed its memory limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `bits` bits, stored as 64-bit `words`, with `probes` hash functions."""

    seed: int
    probes: int
    bits: int
    words: Sequence[int] = ()

    def holding(self, keys: DataFrame) -> "BloomFilter":
        """Return a filter with the same parameters, populated from the `key` column."""
        positions = keys.select(
            explode(
                transform(self._probes(), lambda probe: self._bit(col("key"), probe))
            )
        )
        words = dict(
            positions.groupBy(expr("col DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(col % 64)))"))
            .collect()
        )
        return replace(
            self, words=[words.get(index, 0) for index in range(self.bits // 64)]
        )

    def passes(self, key: Column) -> Column:
        # A single string literal needs only one JVM call, and the optimizer constant-folds it into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), lit(self.bits))


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> "BloomCascade":
        """Build a cascade that tests whether each `key` in `universe` is in `members`. Duplicate keys are allowed.

        It uses about 1.5 * (SHRINK_BITS + log2(universe / members)) bits per member, so the universe size has little
        effect. The total size is checked against `max_bytes` before each level is populated.
        """
        members = materialize_and_release_shuffle(
            members.select("key").dropna().distinct(), "listed-keys"
        )
        included = members
        excluded = materialize_and_release_shuffle(
            universe.select("key").dropna().distinct(), "key-universe"
        )
        levels: list[BloomFilter] = []
        while n_included := included.count():
            probes = SHRINK_BITS + math.ceil(
                math.log2(max(excluded.count() / n_included, 1))
            )
            level = BloomFilter(
                len(levels),
                probes,
                64 * math.ceil(n_included * probes / math.log(2) / 64),
            )
            if (
                sum(bloom_filter.bits for bloom_filter in [*levels, level])
                > 8 * max_bytes
            ):
                raise CascadeTooLargeError(
                    f"the cascade needs more than {max_bytes} bytes"
                )
            levels.append(level.holding(included))
            positives = excluded.filter(levels[-1].passes(col("key")))
            false_positives = (
                positives.join(members, "key", "left_anti")
                if len(levels) == 1
                else positives
            )
            included, excluded = (
                materialize_and_release_shuffle(false_positives, "false-positives"),
                included,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe; other keys may be false positives."""
        # A key belongs to a level's set if it passes that level's filter and is not in the next level's set.
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
