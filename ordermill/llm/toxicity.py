"""A toxicity classifier based on averaged subword embeddings (Joulin et al. 2017, Bojanowski et al. 2017).

Each character n-gram has an embedding. A text is represented by the mean of its n-gram embeddings, which a linear
softmax layer maps to probabilities; both layers are trained jointly. An unseen misspelling of an insult
shares most of its n-grams with the original, so it gets a similar embedding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.documents import select_document_texts
from ordermill.llm.subwords import BagMatrix, SubwordHasher
from ordermill.llm.tasks import Columns, map_texts
from ordermill.llm.training import Adam, sample_labelled_texts, sigmoid, softmax
from ordermill.llm.words import NOT_ALPHANUMERIC

# Padding keeps a single spurious n-gram from dominating the score of a very short text.
_SUBWORDS = SubwordHasher(
    NOT_ALPHANUMERIC, lengths=(3, 4, 5), hash_bits=19, padding=300
)
_EMBEDDING_RATE = 30.0
_OUTPUT_RATE = 0.02
_GRADIENT_FLOOR = 1e-5
# N-grams above this relative frequency affect every score at once, so they get a lower learning rate.
_COMMON_NGRAM_FRACTION = 1e-4
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class ToxicityClassifier:
    """Hashed n-gram embeddings and a softmax layer over the non-toxic and toxic classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 16 * 2**20,
    ) -> ToxicityClassifier:
        """Train on a labelled sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). With no examples, every text scores 0.5.
        """
        sample = (
            sample_labelled_texts(docs, labels, max_rows, max_bytes)
            .toArrow()
            .sort_by("turn")
        )
        return cls.train(
            _SUBWORDS.bags(sample["text"]), sample["label"].to_numpy() == 1
        )

    @classmethod
    def train(
        cls,
        bags: BagMatrix,
        is_toxic: np.ndarray,
        dimensions: int = 8,
        steps: int = 40,
        l1_penalty: float = 1.25,
    ) -> ToxicityClassifier:
        """Minimize the class-balanced cross-entropy loss by gradient descent.

        L1 regularization shrinks each n-gram's coefficient toward zero by ``l1_penalty`` times the gradient
        expected from noise alone. Without it, the model overfits to rare words in the toxic examples.
        """
        sample_weights = 0.5 / np.bincount(is_toxic)[is_toxic.astype(int)]
        l1_strength = l1_penalty * bags.spread_noise(sample_weights / 2)
        lr_scale = 1 / (
            1 + np.sqrt(bags.spread(sample_weights) / _COMMON_NGRAM_FRACTION)
        )
        embeddings = Adam(
            np.zeros((bags.size, dimensions), np.float32),
            _EMBEDDING_RATE,
            _GRADIENT_FLOOR,
        )
        output = Adam(
            np.random.default_rng(0).normal(size=(dimensions, 2)).astype(np.float32),
            _OUTPUT_RATE,
        )
        # A two-class softmax depends only on the difference between the logits.
        contrast = np.array([-1, 1], np.float32)
        coefs = np.zeros(bags.size, np.float32)
        for step in range(steps):
            margins = bags.average(coefs)
            gradient = bags.spread(
                sample_weights
                * (
                    sigmoid(margins + _fit_bias(margins, is_toxic, sample_weights))
                    - is_toxic
                )
            )
            gradient += np.where(
                coefs == 0,
                -np.clip(gradient, -l1_strength, l1_strength),
                l1_strength * np.sign(coefs),
            )
            logit_gradient = np.outer(gradient, contrast)
            lr_decay = 1 - step / steps
            output_gradient = embeddings.values.T @ logit_gradient
            embeddings.step(
                logit_gradient @ output.values.T, lr_decay * lr_scale[:, None]
            )
            output.step(output_gradient, lr_decay)
            new_coefs = embeddings.values @ (output.values @ contrast)
            crossed_zero = new_coefs * coefs < 0
            embeddings.values[crossed_zero], coefs = 0, new_coefs * ~crossed_zero
        return cls(
            embeddings.values,
            output.values,
            np.array([0, _fit_bias(bags.average(coefs), is_toxic, sample_weights)]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, its toxicity probability assuming equal class priors.

        Null texts and texts without words map to the zero vector, so their score depends only on the bias. IDs and
        other columns follow the input rules in :mod:`ordermill.llm`.
        """
        # Both layers are linear, so the output layer can be applied before averaging.
        score_fn = partial(_score_batch, self.output.T @ self.embeddings.T, self.bias)
        return map_texts(
            select_document_texts(docs), score_fn, "doc_id long, score double"
        )


def _fit_bias(
    margins: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Use bisection to find the bias at which the weighted residuals sum to zero."""
    bias = 0.0
    step_size = np.abs(margins).max(initial=0) + 10
    for _ in range(_BISECTION_STEPS):
        step_size /= 2
        bias -= step_size * np.sign(
            sample_weights @ (sigmoid(margins + bias) - is_toxic)
        )
    return bias


def _score_batch(
    logits_by_class: np.ndarray, bias: np.ndarray, batch: pa.Table
) -> Columns:
    bags = _SUBWORDS.bags(batch["text"])
    logits = (
        np.column_stack(
            [bags.average(class_logits) for class_logits in logits_by_class]
        )
        + bias
    )
    return {"doc_id": batch["doc_id"], "score": softmax(logits)[:, 1]}
