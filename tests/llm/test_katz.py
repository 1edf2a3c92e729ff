"""Test the partitioned Katz backoff model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.llm import exchange
from ordermill.llm.katz import KatzModel, encode, good_turing_discounts
from ordermill.llm.queries import language_model_scores
from ordermill.sources import storage
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
)


def tokens_of(text):
    return ["begin", *(text or "").encode().lower().split(), "end"]


def build_reference_model(texts, order, min_count):
    """Return the unigram counts and a function that computes the probability of a token given its history."""
    counts = Counter(
        tuple(tokens[start : start + n])
        for tokens in map(tokens_of, texts)
        for n in range(1, order + 1)
        for start in range(len(tokens) - n + 1)
    )
    ngrams = {ngram: count for ngram, count in counts.items() if ngram != ("begin",)}
    unigrams = Counter(
        {ngram[0]: count for ngram, count in ngrams.items() if len(ngram) == 1}
    )
    counts[()] = unigrams.total()
    count_of_counts = Counter((len(ngram), count) for ngram, count in ngrams.items())
    discounts = {
        n: good_turing_discounts([count_of_counts[n, count] for count in range(1, 7)])
        for n in range(1, order + 1)
    }
    discounted_probs = defaultdict(dict)
    for ngram, count in ngrams.items():
        if len(ngram) == 1 or count >= min_count:
            discounted_probs[ngram[:-1]][ngram[-1]] = (
                discounts[len(ngram)][min(count, 6)] * count / (counts[ngram[:-1]] + 1)
            )

    @cache
    def backoff_weight(history):
        lower_order_mass = (
            sum(probability(word, history[1:]) for word in discounted_probs[history])
            if history
            else 0
        )
        return (1 - sum(discounted_probs[history].values())) / (1 - lower_order_mass)

    def probability(word, history):
        if word in discounted_probs[history]:
            return discounted_probs[history][word]
        return backoff_weight(history) * (
            probability(word, history[1:]) if history else 1
        )

    return unigrams, probability


def zipf_texts(seeds):
    vocabulary = [f"w{rank}" for rank in range(600)]
    weights = [(rank + 1) ** -1.3 for rank in range(600)]
    return {
        seed: " ".join(random.Random(seed).choices(vocabulary, weights, k=seed % 70))
        for seed in seeds
    }


def test_discounts_match_hand_computed_values():
    # The Katz correction for reliable (undiscounted) counts is 6 * 2 / 120 = 0.1, so d(1) = (2 * 30 / 120 - 0.1) / 0.9.
    expected = [0, 0.4 / 0.9, 0.5 / 0.9, (2 / 3 - 0.1) / 0.9, 1, 0.3 / 0.9, 1]
    assert good_turing_discounts([120, 30, 12, 6, 6, 2]) == pytest.approx(expected)
    assert good_turing_discounts([0] * 6).tolist() == [0, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize(
    ("order", "min_count", "fan_out"), [(1, 1, 2), (3, 2, 4), (4, 1, exchange.FAN_OUT)]
)
def test_scores_match_reference_model(
    spark, monkeypatch, folder, order, min_count, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    train_texts = zipf_texts(range(1, 200)) | {
        500: "w0 " * 400,
        501: None,
        502: "W1 w0",
        503: "W1 w0",
    }
    texts = train_texts | zipf_texts(range(200, 240)) | edge_case_texts()
    KatzModel.fit(
        encode(awkward(spark, train_texts), 4000),
        order,
        min_count,
        folder,
        tokens_per_partition=1500,
    )
    model = KatzModel.load(folder)
    actual = collect_by_doc_id(
        model.score(encode(awkward(spark, texts), 4000)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    unigrams, probability = build_reference_model(
        train_texts.values(), order, min_count
    )
    total_tokens = unigrams.total()
    assert (model.smoothing.tokens, model.vocabulary_size, set(actual)) == (
        total_tokens,
        len(unigrams),
        set(texts),
    )
    for doc_id, text in texts.items():
        tokens = tokens_of(text)
        base_score = sum(
            math.log10((unigrams[token] + 1) / (total_tokens + len(unigrams) + 1))
            for token in tokens[1:]
        )
        histories = (
            tuple(tokens[max(pos - order + 1, 0) : pos])
            for pos in range(1, len(tokens))
        )
        score = sum(map(math.log10, map(probability, tokens[1:], histories)))
        num_known = sum(token in unigrams for token in tokens[1:])
        assert actual[doc_id] == pytest.approx(
            (len(tokens) - 1, num_known, base_score, score), rel=1e-6
        )


def test_singleton_ngrams_are_not_pruned_by_default(spark):
    chunks = encode(documents(spark, [(1, "a b c")]))
    # Each of the four tokens is the only continuation of a history that occurs once.
    assert collect_by_doc_id(KatzModel.fit(chunks).score(chunks), "score") == {
        1: pytest.approx(4 * math.log10(1 / 2))
    }


def test_query_scores_documents_with_unpruned_model(spark, tmp_path):
    texts = zipf_texts(range(1, 100))
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(
        language_model_scores(spark, str(tmp_path)), "held_out", "score"
    )
    _, probability = build_reference_model(
        [text for doc_id, text in texts.items() if not actual[doc_id][0]], 3, 1
    )
    for doc_id, text in texts.items():
        tokens = tokens_of(text)
        histories = (
            tuple(tokens[max(pos - 2, 0) : pos]) for pos in range(1, len(tokens))
        )
        score = sum(map(math.log10, map(probability, tokens[1:], histories)))
        assert actual[doc_id][1] == pytest.approx(score, rel=1e-6)


def test_single_continuation_is_counted_once_across_chunks(spark):
    train_texts = {1: "a b c d", 2: "a b c d", 3: "a b c d", 4: "x b e"}
    tokens = tokens_of("a b e c x")
    model = KatzModel.fit(encode(documents(spark, train_texts.items()), chunk_bytes=1))
    _, probability = build_reference_model(train_texts.values(), 3, 1)
    histories = (tuple(tokens[max(pos - 2, 0) : pos]) for pos in range(1, len(tokens)))
    score = sum(map(math.log10, map(probability, tokens[1:], histories)))
    assert collect_by_doc_id(
        model.score(encode(documents(spark, [(5, "a b e c x")]))), "score"
    ) == {5: pytest.approx(score)}


def test_peak_disk_usage_stays_close_to_model_and_chunk_size(
    spark, monkeypatch, folder
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    seen_shuffle_files = set()
    disk_usages = []
    # Disable shuffle file cleanup so the files can be measured after each write.
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    monkeypatch.setattr(storage, "shared_folder", lambda spark: folder)

    def measure_new_shuffle_bytes():
        total_bytes = 0
        for file in {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        } - seen_shuffle_files:
            seen_shuffle_files.add(file)
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        return total_bytes

    def write_and_record_disk_usage(*args, **kwargs):
        original_write(*args, **kwargs)
        disk_usages.append(measure_new_shuffle_bytes() + folder.usage()[1])

    chunks = encode(
        documents(
            session, [(seed, random_text(seed, 500, 2000)) for seed in range(1200)]
        ),
        300_000,
    )
    measure_new_shuffle_bytes()
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_disk_usage)
    model = KatzModel.fit(chunks, tokens_per_partition=40_000)
    persisted_bytes = folder.usage()[1]
    assert model.score(chunks).count() == 1200
    assert max(disk_usages) / persisted_bytes < 1.5


def test_conditional_probabilities_sum_to_one():
    unigrams, probability = build_reference_model(
        zipf_texts(range(1, 200)).values(), 3, 2
    )
    for history in [
        (),
        ("begin",),
        (b"w0",),
        (b"w0", b"w1"),
        (b"w599", b"w0"),
        (b"new", b"new"),
    ]:
        assert sum(
            probability(word, history) for word in [*unigrams, "unknown"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_chunks = encode(documents(spark, []))
    model = KatzModel.fit(empty_chunks, order=2)
    assert collect_by_doc_id(
        model.score(encode(documents(spark, [(1, "a b")]))),
        "n_tokens",
        "n_known",
        "score",
    ) == {1: (3, 0, 0)}
    assert model.score(empty_chunks).isEmpty()
