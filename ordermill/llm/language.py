"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a binary classifier on character n-grams that separates the
languages with that bit set from the rest (Dietterich and Bakiri 1995). A passage is assigned the language whose
codeword is nearest to the classifiers' margins under loss-weighted decoding: each bit's loss is weighted by its
classifier's reliability on that language (Escalera, Pujol and Radeva 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.llm.arrays import list_sums
from ordermill.llm.documents import select_document_texts
from ordermill.llm.subwords import BagMatrix, SubwordHasher
from ordermill.llm.tasks import Columns, map_texts
from ordermill.llm.training import Adam, sample_labelled_texts, sigmoid, softmax
from ordermill.llm.words import NOT_LETTERS

UNDETERMINED = "und"

_SUBWORDS = SubwordHasher(NOT_LETTERS, lengths=(2, 3, 4), hash_bits=18)
# Train on snippets: whole documents are too easy to classify, so the model would not generalise to short texts.
_SNIPPET_WORDS = 4
# Decode each passage separately, so that a short but distinctive quotation cannot outweigh the rest of the text.
_PASSAGE_WORDS = 12
_STEPS, _RATE, _GRADIENT_FLOOR = 20, 2.0, 1e-6
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 200


def build_codewords(languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, else the best of several random codes."""
    if languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(languages - 1, 1))
        return (splits >> np.arange(languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(languages)[:, None] % 2 * 2 - 1, 8 * (languages - 1).bit_length()
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted ECOC model: languages, codewords, per-bit feature weights and per-bit reliability for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 2 * 2**20,
    ) -> LanguageIdentifier:
        """Train on ``labels`` (``doc_id``, ``label``), sampling at most ``max_rows`` texts and ``max_bytes`` bytes.

        Half a megabyte per language is ample. Classes are weighted equally, regardless of their frequency.
        """
        sample = (
            sample_labelled_texts(docs, labels, max_rows, max_bytes)
            .toArrow()
            .sort_by("turn")
        )
        languages, label_indices = np.unique(
            np.array(sample["label"].to_pylist(), str), return_inverse=True
        )
        snippets, doc_indices = _SUBWORDS.bags(sample["text"]).snippets(_SNIPPET_WORDS)
        classes = label_indices[doc_indices]
        code = build_codewords(len(languages))
        sample_weights = 1 / np.bincount(classes)[classes]

        weights = np.array(
            [
                _fit_bit_classifier(snippets, bit[classes] > 0, sample_weights)
                for bit in code.T
            ]
        )
        is_correct = [
            snippets.average(bit_weights) * bit[classes] > 0
            for bit_weights, bit in zip(weights, code.T, strict=True)
        ]
        accuracy = (
            np.array(
                [
                    np.bincount(classes, sample_weights * hits, len(languages))
                    for hits in is_correct
                ]
            ).T
            + 1e-6
        )
        return cls(
            languages.tolist(),
            code,
            weights,
            accuracy / accuracy.sum(axis=1, keepdims=True),
        )

    def predict(self, docs: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag for each document.

        The score is the expected fraction of words in the predicted language. A text is ambiguous if the top two
        scores differ by less than ``min_lead``; ties are broken by language name. A null text or one without letters
        is ``und`` and ambiguous, with score 0, as is every text if the model was trained on no languages.
        Ids and other columns follow the input conventions of :mod:`ordermill.llm`.
        """
        texts = select_document_texts(docs).withColumn(
            "lettered", coalesce(col("text").rlike(r"\p{L}"), lit(False))
        )
        schema = "doc_id long, lang_pred string, score double, lead double"
        predictions = map_texts(
            texts,
            partial(
                _predict_languages,
                self.languages,
                self.code,
                self.weights,
                self.reliability,
            ),
            schema,
        )
        return predictions.select(
            "doc_id", "lang_pred", "score", (col("lead") < min_lead).alias("ambiguous")
        )


def _predict_languages(
    languages: list[str],
    code: np.ndarray,
    weights: np.ndarray,
    reliability: np.ndarray,
    batch: pa.Table,
) -> Columns:
    # The first two columns stay zero, as placeholders for an undetermined language and a missing runner-up.
    scores = np.zeros((len(batch), len(languages) + 2))
    if languages:
        passages, doc_indices = _SUBWORDS.bags(batch["text"]).snippets(_PASSAGE_WORDS)
        margins = np.column_stack(
            [passages.average(bit_weights) for bit_weights in weights]
        ).astype(np.float32)
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (reliability * (code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the difference of their losses is a mean margin.
        votes = softmax(-2 * losses) * passages.word_counts[:, None]
        totals = list_sums(
            votes, np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        )
        has_letters = batch["lettered"].to_numpy()
        scores[has_letters, 2:] = totals[has_letters] / totals[has_letters].sum(
            axis=1, keepdims=True
        )
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    predictions = pa.array([UNDETERMINED, UNDETERMINED, *languages]).take(
        scores.argmax(axis=1)
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": predictions,
        "score": best,
        "lead": best - second_best,
    }


def _fit_bit_classifier(
    snippets: BagMatrix, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression for one codeword bit and return its feature weights."""
    optimizer = Adam(np.zeros(snippets.size, np.float32), _RATE, _GRADIENT_FLOOR)
    for _ in range(_STEPS):
        optimizer.step(
            snippets.spread(
                sample_weights * (sigmoid(snippets.average(optimizer.values)) - targets)
            )
        )
    return optimizer.values
