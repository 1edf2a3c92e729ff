"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand`` and ``uuid``, the results are stable across repartitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    md5,
    regexp_replace,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class RandomDraws:
    """Per-row random value generator. Each ``name`` selects an independent random stream."""

    key: Column
    seed: int

    def bits(self, name: str) -> Column:
        """Return 64 uniformly distributed bits. Distinct bigint keys never collide."""
        return xxhash64(xxhash64(lit(f"{self.seed}:{name}")), self.key)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return shiftrightunsigned(self.bits(name), 11) * ((high - low) / 2**53) + low

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(name) < probability

    def nearest_integer(self, name: str, low: int, high: int) -> Column:
        """Round a uniform value to the nearest integer. ``low`` and ``high`` are half as likely as other values."""
        return rint(self.uniform(name, low, high)).cast("int")

    def pick(self, name: str, values: Sequence[str]) -> Column:
        """Choose one of ``values`` at random. The first and last are half as likely as the others."""
        return get(lit(list(values)), self.nearest_integer(name, 0, len(values) - 1))

    def weighted(self, name: str, choices: Sequence[tuple[Column, int]]) -> Column:
        """Choose a value from ``(value, weight)`` pairs with probability proportional to its weight."""
        values, weights = zip(*choices, strict=True)
        random_value = self.uniform(name, 0, sum(weights))
        result = values[-1]
        for value, cumulative_weight in reversed(
            list(zip(values[:-1], accumulate(weights[:-1]), strict=True))
        ):
            result = when(random_value < cumulative_weight, value).otherwise(result)
        return result

    def uuid(self, name: str) -> Column:
        """Return a lowercase version 4 UUID."""
        digest = md5(concat(lit(f"{self.seed}:{name}:"), self.key.cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
