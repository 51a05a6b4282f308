"""Bloom filter cascade for exact set membership, built and probed using only SQL functions.

Based on Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017). The first Bloom filter contains the member keys. The second contains the first's false
positives from the rest of the universe, the third contains the members that are false positives of
the second, and so on until a level has no false positives.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.sources.scratch import materialise

# The cascade is embedded in the query plan, so it is sent to every executor.
MAX_CASCADE_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose hash functions are seeded by its depth in the cascade."""

    depth: int
    n_hashes: int
    n_words: int
    words: Column | None = None

    @classmethod
    def sized(cls, depth: int, n_keys: int, error_rate: float) -> "BloomLevel":
        """Create an empty filter sized for a false positive rate of about ``error_rate``."""
        n_hashes = max(1, math.ceil(-math.log2(error_rate)))
        return cls(depth, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / 64))

    def _positions(self, key: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.n_hashes)),
            lambda seed: F.pmod(
                F.xxhash64(F.lit(self.depth), seed, key), 64 * self.n_words
            ),
        )

    def filled(self, keys: DataFrame) -> "BloomLevel":
        """Return a filter populated from the ``key`` column using a map-side aggregation."""
        nonzero_words = dict(
            keys.select(F.explode(self._positions(F.col("key"))).alias("position"))
            .groupBy(F.shiftright("position", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(position % 64))")))
            .collect()
        )
        # A single string is much faster to send to the JVM than a list, and is constant-folded.
        words_csv = ",".join(str(nonzero_words.get(i, 0)) for i in range(self.n_words))
        words = F.split(F.lit(words_csv), ",").cast("array<bigint>")
        return BloomLevel(self.depth, self.n_hashes, self.n_words, words)

    def may_hold(self, key: Column) -> Column:
        """Check whether the filter might contain the key. False means it is definitely absent."""
        return F.forall(
            self._positions(key),
            lambda i: F.getbit(
                F.get(self.words, F.shiftright(i, 6).cast("int")), i % 64
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member and non-member keys."""

    levels: tuple[BloomLevel, ...]

    def holds(self, key: Column) -> Column:
        """Check whether the key is a member. The result is exact for every key in the universe."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = F.when(level.may_hold(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = 1 / 64,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade that separates ``key`` values in ``members`` from the rest of ``universe``.

    The first level is sized to yield no more false positives than there are members; deeper levels
    use ``error_rate``. Size is therefore linear in the member count and logarithmic in the universe
    size. If a level would take the cascade over ``max_bytes``, ``ValueError`` is raised before it
    is collected. The universe is scanned twice, and only keys passing the first level are shuffled.
    """
    levels: list[BloomLevel] = []

    def add_level(keys: DataFrame, n_keys: int, fpp: float) -> Column:
        level = BloomLevel.sized(len(levels), n_keys, fpp)
        if 8 * sum(bloom.n_words for bloom in [*levels, level]) > max_bytes:
            raise ValueError(f"The list needs a cascade of over {max_bytes} bytes.")
        levels.append(level.filled(keys))
        return levels[-1].may_hold(F.col("key"))

    members = members.select("key").dropna().distinct()
    universe = universe.select("key").dropna()
    if n_members := members.count():
        n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
        is_candidate = add_level(
            members, n_members, min(error_rate, n_members / (n_universe + 1))
        )
        candidates = materialise(
            universe.filter(is_candidate)
            .withColumn("is_listed", F.lit(False))
            .union(members.withColumn("is_listed", F.lit(True)))
            .groupBy("key")
            .agg(F.bool_or("is_listed").alias("is_listed")),
            "cascade-keys",
        )
        while True:
            false_positives = candidates.filter(
                F.col("is_listed") == (len(levels) % 2 == 0)
            )
            if not (n_false_positives := false_positives.count()):
                break
            candidates = candidates.filter(
                add_level(false_positives, n_false_positives, error_rate)
            )
    return BloomCascade(tuple(levels))
