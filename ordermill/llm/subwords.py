"""Represent texts as bags of hashed character n-grams.

Per-text bags are never materialized. N-grams are extracted once per distinct word, and values are aggregated
from n-grams to words and then from words to texts, which is several times cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    HASH_BASE,
    list_sums,
    mix_hashes,
    lengths_to_offsets,
    ranges,
)
from ordermill.llm.words import split_words

_WORDS_PER_STEP = 2**13


@dataclass(frozen=True)
class SubwordHasher:
    """Tokenizes texts on ``separators`` into lowercase words and hashes their n-grams of the given lengths.

    Each word is first wrapped in boundary markers, and the whole word is an additional feature. Averages
    are computed as if every text had ``padding`` extra zero-valued features.
    """

    separators: bytes
    lengths: Sequence[int]
    hash_bits: int
    padding: int = 0

    def bags(self, texts: pa.ChunkedArray) -> BagMatrix:
        """Build the feature matrix for a batch of non-null texts."""
        words = split_words(texts, self.separators)
        features = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words.vocabulary), _WORDS_PER_STEP):
            chunk_features, chunk_counts = self._features(
                words.vocabulary[start : start + _WORDS_PER_STEP].to_pylist()
            )
            features.append(chunk_features)
            counts.append(chunk_counts)
        offsets = lengths_to_offsets(np.concatenate(counts))
        return BagMatrix(
            2**self.hash_bits,
            self.padding,
            np.concatenate(features),
            offsets,
            words.codes,
            words.offsets,
        )

    def _features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated features and the feature count per word. The boundary marker is a space."""
        delimited_text = (
            (b" " + b"  ".join(words) + b" ").decode(errors="replace").lower()
        )
        code_points = np.frombuffer(
            delimited_text.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        offsets = np.append(
            np.flatnonzero(code_points == ord(" "))[::2], len(code_points)
        )
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )

        hashes = np.zeros((len(code_points), len(self.lengths) + 1), np.uint64)
        is_valid = np.zeros(hashes.shape, bool)
        rolling_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, max(self.lengths) + 1):
            rolling_hashes = (
                rolling_hashes + np.roll(code_points, 1 - length)
            ) * HASH_BASE
            if length in self.lengths:
                column = self.lengths.index(length)
                hashes[:, column], is_valid[:, column] = (
                    rolling_hashes,
                    remaining >= length,
                )
        hashes[offsets[:-1], -1] = list_sums(
            mix_hashes(remaining.view(np.uint64) << 32 | code_points), offsets
        )
        is_valid[offsets[:-1], -1] = True
        return (hashes[is_valid] >> (64 - self.hash_bits)).astype(np.int32), list_sums(
            is_valid, offsets
        ).sum(axis=1)


@dataclass(frozen=True)
class BagMatrix:
    """A sparse matrix with one row per text and ``size`` columns. Multiplying by a vector gives per-text averages."""

    size: int
    padding: int
    features: np.ndarray
    feature_offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @property
    def word_counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    @cached_property
    def _shares(self) -> np.ndarray:
        feature_counts = list_sums(
            np.diff(self.feature_offsets)[self.words], self.word_offsets
        )
        return 1 / np.maximum(feature_counts + self.padding, 1)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-feature ``values`` over the features of each text."""
        per_word = list_sums(values[self.features], self.feature_offsets)
        return list_sums(per_word[self.words], self.word_offsets) * self._shares

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`average`, distributing each text's value across its features."""
        per_word = np.zeros(len(self.feature_offsets) - 1, np.float32)
        per_feature = np.zeros(self.size, np.float32)
        np.add.at(
            per_word,
            self.words,
            np.repeat((values * self._shares).astype(np.float32), self.word_counts),
        )
        np.add.at(
            per_feature,
            self.features,
            np.repeat(per_word, np.diff(self.feature_offsets)),
        )
        return per_feature

    def spread_noise(self, values: np.ndarray) -> np.ndarray:
        """Return the standard deviation of :meth:`spread` if features were assigned to texts at random."""
        return np.sqrt(self.spread(values * values * self._shares))

    def snippets(self, max_words: int) -> tuple[BagMatrix, np.ndarray]:
        """Split texts into snippets of at most ``max_words`` words. Return their matrix and source text indices."""
        counts = -(-self.word_counts // max_words)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = self.word_offsets[text_idx] + ranges(0, counts) * max_words
        return replace(self, word_offsets=np.append(starts, len(self.words))), text_idx
