"""An interpretable quality classifier whose scores decompose into additive contributions of simple text features."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.additive import AdditiveModel
from ordermill.llm.arrays import (
    HASH_BASE,
    list_sums,
    mix_hashes,
    is_run_start,
    parent_indices,
    run_offsets,
)
from ordermill.llm.documents import select_document_texts
from ordermill.llm.tasks import Columns, map_texts
from ordermill.llm.training import sample_labelled_texts
from ordermill.llm.words import WHITE_SPACE, TokenizedTexts, flatten_bytes, split_words

_SENTENCE_ENDS = b".!?"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
# After the word count and mean lengths, each feature is a fraction of the text's bytes, words or lines.
FEATURES = (
    "words",
    "word_length",
    "line_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 16
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over :data:`FEATURES`."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        max_bytes: int = 2**30,
        cycles: int = 100,
        pairs: int = 8,
    ) -> QualityClassifier:
        """Train on ``labels`` (``doc_id``, ``label`` 1 for high quality), sampling up to ``max_rows`` and ``max_bytes``.

        Features are extracted on the executors, so no text is collected to the driver. With no training examples,
        every text scores 0.5.
        """
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        schema = ", ".join(
            f"{name} double" for name in ("turn", "label", "weight", *FEATURES)
        )
        examples = (
            map_texts(sample, _featurise_examples, schema).toArrow().sort_by("turn")
        )
        feature_matrix = np.column_stack(
            [examples[name].to_numpy() for name in FEATURES]
        )
        is_positive = examples["label"].to_numpy() == 1
        weights = examples["weight"].to_numpy()
        return cls(
            AdditiveModel.fit(feature_matrix, is_positive, weights, cycles, pairs)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of high quality) and ``weakest_term`` for each document.

        ``weakest_term`` is the feature or feature pair that lowers the score most, or null if none does. All features
        of a null or empty text are zero. See :mod:`ordermill.llm` for how document ids and other columns are handled.
        """
        schema = "doc_id long, score double, weakest_term string"
        return map_texts(
            select_document_texts(docs),
            partial(_score_batch, self.model),
            schema,
            _BATCH_BYTES,
        )


def extract_features(texts: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Compute :data:`FEATURES` for a batch of non-null texts."""
    content, offsets = flatten_bytes(texts)
    byte_counts = np.bincount(
        parent_indices(offsets) * 256 + content, minlength=256 * len(texts)
    ).reshape(-1, 256)
    words = split_words(texts, WHITE_SPACE)
    lines = split_words(texts, b"\n\r")
    word_bytes = np.diff(flatten_bytes(words.vocabulary)[1])[words.codes]
    line_content, line_offsets = flatten_bytes(lines.vocabulary)
    ends_sentence = np.isin(line_content[line_offsets[1:] - 1], list(_SENTENCE_ENDS))
    return {
        "words": words.counts,
        "word_length": _mean(word_bytes, words),
        "line_length": _mean(np.diff(line_offsets)[lines.codes], lines),
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1)
            / np.maximum(np.diff(offsets), 1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "short_words": _mean(word_bytes <= _SHORT_WORD_BYTES, words),
        "long_words": _mean(word_bytes >= _LONG_WORD_BYTES, words),
        "commonest_word": _top_word_fraction(words),
        "repeated_words": _duplicate_fraction(words.codes, words),
        "repeated_triples": _duplicate_fraction(_hash_trigrams(words), words),
        "repeated_lines": _duplicate_fraction(lines.codes, lines),
        "finished_lines": _mean(ends_sentence[lines.codes], lines),
    }


def _score_batch(model: AdditiveModel, batch: pa.Table) -> Columns:
    features = extract_features(batch["text"])
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    term_names = [
        " & ".join(FEATURES[feature] for feature in term.features)
        for term in model.terms
    ]
    weakest_indices = np.column_stack(
        [np.zeros(len(feature_matrix)), model.contributions(feature_matrix)]
    ).argmin(axis=1)
    return {
        "doc_id": batch["doc_id"],
        "score": model.probabilities(feature_matrix),
        "weakest_term": pa.array([None, *term_names], pa.string()).take(
            weakest_indices
        ),
    }


def _featurise_examples(batch: pa.Table) -> Columns:
    return {
        **{name: batch[name] for name in ("turn", "label", "weight")},
        **extract_features(batch["text"]),
    }


def _mean(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    return list_sums(values, tokens.offsets) / np.maximum(tokens.counts, 1)


def _sort_codes_by_text(codes: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    return np.sort(parent_indices(tokens.offsets) << 40 | codes)


def _duplicate_fraction(codes: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    """Return the fraction of each text's codes that duplicate an earlier code in the same text."""
    return _mean(~is_run_start(_sort_codes_by_text(codes, tokens)), tokens)


def _top_word_fraction(words: TokenizedTexts) -> np.ndarray:
    keys = _sort_codes_by_text(words.codes, words)
    offsets = run_offsets(keys)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, keys[offsets[:-1]] >> 40, np.diff(offsets))
    return max_counts / np.maximum(words.counts, 1)


def _hash_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Return a 40-bit hash of the trigram starting at each word, truncated at the end of its text."""
    codes = words.codes.astype(np.uint64) + 1
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(codes))
    hashes = codes
    for shift in (1, 2):
        hashes = hashes * HASH_BASE + np.roll(codes, -shift) * (remaining > shift)
    return (mix_hashes(hashes) >> 24).view(np.int64)
