"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections import Counter
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from ordermill.llm.documents import select_document_texts
from ordermill.operators.skew import with_group_totals
from ordermill.sources.storage import materialize

# A text counts as long if it exceeds the sample's byte budget divided by this value.
_LONG_TEXT_PARTS = 16


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of untruncated texts with columns ``turn``, ``text``, ``label`` and ``weight``.

    The sample is limited to ``max_rows`` rows and ``max_bytes`` bytes of text. ``labels`` has ``doc_id`` and
    ``label`` columns. Null labels are dropped, and a document with two labels is an example of both. Classes are
    interleaved in hash order, so a rare class is fully included if the budget allows. Texts larger than 1/16 of
    ``max_bytes`` only use the leftover budget, so a few of them cannot crowd out the rest. ``weight`` is the number
    of labelled documents that an example represents.

    Every label is first guaranteed one example: its first non-empty short text, falling back to its shortest long
    text and then to an empty one. The limits are exceeded only if these guaranteed examples alone do not fit.
    """
    texts = select_document_texts(docs).fillna({"text": ""})
    long_text_threshold = max_bytes // _LONG_TEXT_PARTS
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    labelled = materialize(
        labels.select("doc_id", "label").dropna().distinct().join(sizes, "doc_id"),
        "labels",
    )
    size = col("size")
    sample_hash = xxhash64("doc_id", "label")
    priority = struct(size == 0, greatest(size, lit(long_text_threshold)), sample_hash)
    class_aggs = count("*").alias("class_size"), min_by("doc_id", priority).alias(
        "assured_id"
    )
    sample_rank = (sample_hash / 2.0**64 + 0.5) * col("class_size")
    is_guaranteed = col("doc_id") == col("assured_id")
    ranked = with_group_totals(labelled, ["label"], *class_aggs).withColumns(
        {"turn": sample_rank, "assured": is_guaranteed}
    )
    # The rank filter is only an optimisation: it avoids sorting rows that would fall outside the limit.
    top_ranked = (
        ranked.filter(~is_guaranteed & (sample_rank < 2 * max_rows))
        .orderBy("turn")
        .limit(max_rows)
    )
    candidates = ranked.filter(is_guaranteed).unionByName(top_ranked)

    selected = _select_within_budget(
        candidates.collect(), max_rows, max_bytes, long_text_threshold
    )
    label_counts = Counter(row.label for row in selected)
    weighted_rows = [
        (row.doc_id, row.turn, row.label, row.class_size / label_counts[row.label])
        for row in selected
    ]
    schema = candidates.select(
        "doc_id", "turn", "label", col("turn").alias("weight")
    ).schema
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(weighted_rows, schema)), "doc_id"
    )
    return materialize(sample.select("turn", "text", "label", "weight"), "sample")


def _select_within_budget(
    candidates: list[Row], max_rows: int, max_bytes: int, long_text_threshold: int
) -> list[Row]:
    """Select all guaranteed candidates, then short texts until one exceeds the budget, then any long ones that fit."""
    selected = sorted(
        (row for row in candidates if row.assured), key=attrgetter("size")
    )
    remaining_bytes = max_bytes
    for row in selected:
        # A guaranteed row that does not fit is not charged to the budget, which leaves room for the other labels.
        if row.size <= remaining_bytes:
            remaining_bytes -= row.size
    optional_rows = sorted(
        (row for row in candidates if not row.assured), key=attrgetter("turn")
    )
    optional_rows = optional_rows[: max(max_rows - len(selected), 0)]
    for row in (row for row in optional_rows if row.size <= long_text_threshold):
        if row.size > remaining_bytes:
            break
        selected.append(row)
        remaining_bytes -= row.size
    for row in optional_rows:
        if long_text_threshold < row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    return selected


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates ``values`` in place.

    Parameters whose gradients stay below ``epsilon`` take smaller steps, which limits overfitting to rare features.
    """

    def __init__(self, values: np.ndarray, learning_rate: float, epsilon: float = 1e-8):
        self.values = values
        self._rate = learning_rate
        self._floor = epsilon
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr_scale: float = 1.0) -> None:
        """Apply one gradient update, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.95**self._steps)) + self._floor
        self.values -= (
            lr_scale * self._rate / (1 - 0.8**self._steps) * self._mean / denominator
        )
