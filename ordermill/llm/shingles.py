"""Task-local sets of word n-grams (shingles), and signatures that bound the difference between two sets.

Each shingle is represented by a 64-bit hash, and each set by a sorted array of hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    HASH_BASE,
    assign_buckets,
    list_sums,
    lookup_sorted,
    mix_hashes,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    ranges,
    run_offsets,
)
from ordermill.llm.words import WHITE_SPACE, split_words

_BITMAP_BITS_PER_SHINGLE = 2
# Using more partitions than the pigeonhole principle requires lets a set skip its most frequent ones.
_SPARE_PART_RATIO = Fraction(1, 4)


class ShingleSets(NamedTuple):
    """Sorted shingle sets for a batch of texts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def overlap(self, left_idx: int, right_idx: int) -> int:
        """Return the exact intersection size of two sets."""
        left, right = (
            self.hashes[self.offsets[idx] : self.offsets[idx + 1]]
            for idx in (left_idx, right_idx)
        )
        return len(lookup_sorted(left, right)[1])

    def bitmaps(self) -> np.ndarray:
        """Build one bitmap per set, as a row of 64-bit words in which each shingle flips one bit.

        The Hamming distance of two rows is at most the size of their sets' symmetric difference. See Sandes,
        Teodoro and Melo, "Bitmap Filter: speeding up exact set similarity joins with bitwise operations" (2020).
        """
        num_words = int(self.sizes.max()) * _BITMAP_BITS_PER_SHINGLE // 64 + 1
        word_idx = parent_indices(self.offsets) * num_words + assign_buckets(
            self.hashes, num_words
        )
        starts = run_offsets(word_idx)[:-1]
        bitmaps = np.zeros((len(self.sizes), num_words), np.uint64)
        bitmaps.flat[word_idx[starts]] = np.bitwise_xor.reduceat(
            np.uint64(1) << (self.hashes & 63), starts
        )
        return bitmaps


class PartKeys(NamedTuple):
    """Blocking keys, each with its set index, size band, and the number of keys the set may skip in that band."""

    keys: np.ndarray
    sets: np.ndarray
    bands: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar when the Jaccard index of their ``width``-word shingles is at least ``threshold``."""

    width: int
    threshold: Fraction

    def holds(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def sets(self, texts: pa.ChunkedArray) -> ShingleSets:
        """Build the shingle set of each text. A text with 1 to ``width - 1`` words yields a single shingle."""
        words = split_words(texts, WHITE_SPACE)
        # Zeros between texts keep shingles from crossing text boundaries and pad short texts.
        starts = lengths_to_offsets(words.counts + self.width - 1)
        padded_hashes = np.zeros(starts[-1] + self.width, np.uint64)
        padded_hashes[ranges(starts[:-1], words.counts)] = words.hashes()[words.codes]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.width):
            rolling_hashes *= HASH_BASE
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        hashes = mix_hashes(rolling_hashes[ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
        distinct_mask = is_run_start(parent_indices(offsets), hashes)
        return ShingleSets(
            hashes[distinct_mask], lengths_to_offsets(list_sums(distinct_mask, offsets))
        )

    def part_keys(self, sets: ShingleSets) -> PartKeys:
        """Generate blocking keys such that any two similar sets share at least one.

        This holds even if each set skips its last ``spare`` keys under a common ordering.

        Band ``b`` contains the sets whose size has bit length ``b``, plus smaller sets that could be similar to
        one. Within a band the hash space is partitioned into equal ranges, and a key represents all of a set's
        shingles in one partition. Sets that differ in at most ``d`` shingles differ in at most ``d`` partitions,
        so their first ``d + 1`` partitions have one in common. Empty partitions sort last, and a set that needs
        any gets a single key for all of them.
        """
        non_empty_idx = np.flatnonzero(sets.sizes)
        sizes = sets.sizes[non_empty_idx]
        min_band = np.frexp(sizes)[1]
        max_band = np.frexp(sizes + self._most_differing(sizes))[1]
        members = np.repeat(non_empty_idx, max_band - min_band + 1)
        bands = ranges(min_band, max_band - min_band + 1)
        sizes = sets.sizes[members]
        num_parts = self._most_differing(2**bands) + 1
        num_parts += (
            num_parts * _SPARE_PART_RATIO.numerator // _SPARE_PART_RATIO.denominator
        )

        hashes = sets.hashes[ranges(sets.offsets[members], sizes)]
        hash_member_idx = parent_indices(lengths_to_offsets(sizes))
        part_offsets = run_offsets(
            hash_member_idx, assign_buckets(hashes, np.repeat(num_parts, sizes))
        )
        key_member_idx = hash_member_idx[part_offsets[:-1]]
        spare_counts = (
            np.bincount(key_member_idx, minlength=len(members))
            - self._most_differing(sizes)
            - 1
        )
        underfilled_idx = np.flatnonzero(spare_counts < 0)
        part_hashes = np.append(
            list_sums(hashes, part_offsets), np.zeros(len(underfilled_idx), np.uint64)
        )
        key_member_idx = np.append(key_member_idx, underfilled_idx)
        keys = mix_hashes(part_hashes + bands.astype(np.uint64)[key_member_idx])
        return PartKeys(
            keys,
            members[key_member_idx],
            bands[key_member_idx],
            np.maximum(spare_counts, 0)[key_member_idx],
        )

    def _most_differing(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set of each size and any similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )
