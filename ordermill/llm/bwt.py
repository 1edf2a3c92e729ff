"""Build Burrows-Wheeler transforms (BWTs) of small string collections and merge them without re-sorting.

The merge refines an interleave, as in Holt and McMillan, "Merging of multi-string BWTs with applications"
(2014), and derives longest common prefixes (LCPs) from the blocks, as in Egidi and Manzini, "Lightweight BWT
and LCP merging via the Gap algorithm" (2017). Those algorithms compare one more symbol per pass. This one
composes the next-suffix mapping with itself, doubling the compared prefix length on each pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import lengths_to_offsets, is_run_start

# String terminator. It sorts first and never matches any symbol, including itself. Byte b is encoded as b + 1.
END_SYMBOL = 0

# Two ranks and a position must fit in one 64-bit sort key.
_RANK_BITS = 21
MAX_SHARD_SYMBOLS = 2**_RANK_BITS - 257


class BwtShard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    transform: np.ndarray
    positions: np.ndarray


class MergedBwt(NamedTuple):
    """The suffixes of all shards, sorted by their first ``depth`` symbols.

    ``interleave`` holds row indices into the concatenated shards. ``common`` is a lower bound on each suffix's
    LCP with the previous one, and equals ``depth`` exactly when the LCP is at least ``depth``. ``long_enough``
    marks the rows whose suffix has at least ``depth`` symbols before its terminator.
    """

    interleave: np.ndarray
    common: np.ndarray
    long_enough: np.ndarray
    depth: int

    def repeated_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows whose ``depth``-symbol prefix occurs at least twice, weighting rows by ``counts``."""
        starts = np.flatnonzero(self.common < self.depth)
        occurrences = np.add.reduceat(
            (counts * self.long_enough)[self.interleave], starts
        )
        return self.interleave[
            np.repeat(occurrences > 1, np.diff(starts, append=len(self.common)))
        ]


def encode_symbols(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode byte strings as terminated symbol sequences and return the symbols and adjusted offsets."""
    return np.insert(
        content.astype(np.uint16) + 1, offsets[1:], END_SYMBOL
    ), offsets + np.arange(len(offsets))


def build_shard(symbols: np.ndarray) -> BwtShard:
    """Build a BWT and suffix array by prefix doubling. ``symbols`` must contain only complete strings."""
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    indices = np.arange(len(symbols))
    ranks = _initial_ranks(symbols)
    depth = 1
    while True:
        keys = ranks << _RANK_BITS
        keys[:-depth] |= ranks[depth:]
        keys = np.sort(keys << _RANK_BITS | indices)
        positions = keys & (2**_RANK_BITS - 1)
        is_start = is_run_start(keys >> _RANK_BITS)
        if is_start.all():
            return BwtShard(symbols[positions - 1], positions)
        ranks[positions] = np.cumsum(is_start)
        depth *= 2


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge the suffix orders of several shards using only their BWTs."""
    starts = lengths_to_offsets(np.array([len(transform) for transform in transforms]))[
        :-1
    ]
    # Inverse LF mapping: equal symbols have the same order in the first and last columns, giving the next suffix.
    next_suffix = np.concatenate(
        [
            np.argsort(transform, kind="stable") + start
            for transform, start in zip(transforms, starts, strict=True)
        ]
    )
    first_symbols = np.concatenate(transforms)[next_suffix]
    keys = _initial_ranks(first_symbols)
    long_enough = first_symbols != END_SYMBOL
    block_ids = np.empty(len(keys), np.int32)
    lcp = np.zeros(len(keys), np.int32)
    last_compared = np.arange(len(keys))
    current_depth = 1
    for shift in reversed(range((depth - 1).bit_length() + 1)):
        target_depth = -(-depth >> shift)
        if target_depth > current_depth:
            # For an odd target depth, the two halves of the prefix overlap by one symbol.
            second_half = (
                last_compared if target_depth % 2 else next_suffix.take(last_compared)
            )
            keys = block_ids.astype(np.int64) << 32 | block_ids.take(second_half)
            long_enough &= long_enough.take(second_half)
            last_compared = last_compared.take(second_half)
            current_depth = target_depth
        # Each shard's keys are already sorted, so this stable sort only merges runs.
        interleave = np.argsort(keys, kind="stable")
        is_start = is_run_start(keys.take(interleave))
        block_ids[interleave] = np.cumsum(is_start, dtype=np.int32)
        np.maximum(lcp, ~is_start * np.int32(current_depth), out=lcp)
    return MergedBwt(interleave, lcp, long_enough, depth)


def _initial_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return ranks that preserve symbol order, with a unique rank for each terminator."""
    ends = np.flatnonzero(symbols == END_SYMBOL)
    ranks = symbols.astype(np.int64) + len(ends)
    ranks[ends] = np.arange(len(ends))
    return ranks
