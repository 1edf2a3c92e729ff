"""Test the accuracy of the language, toxicity and quality classifiers on held-out text. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.additive import AdditiveModel
from ordermill.llm.language import LanguageIdentifier, build_codewords
from ordermill.llm.quality import QualityClassifier, extract_features
from ordermill.llm.toxicity import ToxicityClassifier
from ordermill.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    labels,
    edge_case_texts,
    random_text,
)
from tests.support import collect_tuples


def generate_language_text(language, seed, num_words=30):
    """Generate text in a synthetic language. Languages share an alphabet, but each has its own syllables."""
    language_rng = random.Random(f"language {language}")
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst")
        + language_rng.choice("aeiouéñ")
        + language_rng.choice("lnrs")
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def test_sample_respects_limits_and_keeps_all_minority_class_rows(spark):
    docs = documents(spark, ((doc_id, "x" * 10) for doc_id in range(1000)))
    labels_df = labels(
        spark,
        {doc_id: int(doc_id < 20) for doc_id in range(1000)} | {5000: 1, 999: None},
    )
    sample = collect_tuples(
        sample_labelled_texts(docs, labels_df, max_rows=100, max_bytes=10**6),
        "label",
        "weight",
    )
    assert Counter(sample) == {(1, 1.0): 20, (0, 979 / 80): 80}
    assert (
        sample_labelled_texts(docs, labels_df, max_rows=100, max_bytes=505).count()
        == 50
    )


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "short", "long"),
    [
        (200, 2500, 100, 3),
        (200, 2100, 100, 2),
        (200, 1000, 50, 1),
        (200, 400, 40, 1),
        (2, 2500, 1, 1),
        (1, 2500, 1, 1),
    ],
)
def test_sample_includes_every_label_and_long_texts_within_budget(
    spark, max_rows, max_bytes, short, long
):
    docs = documents(
        spark, ((doc_id, "x" * (500 if doc_id < 3 else 10)) for doc_id in range(103))
    )
    labels_df = labels(spark, {doc_id: int(doc_id < 3) for doc_id in range(103)})
    sample = collect_tuples(
        sample_labelled_texts(docs, labels_df, max_rows, max_bytes),
        "label",
        "text",
        "weight",
    )
    assert Counter(sample) == {
        (0, "x" * 10, 100 / short): short,
        (1, "x" * 500, 3 / long): long,
    }


def test_learns_language_with_only_long_training_texts(spark):
    texts = {seed: generate_language_text(seed % 2, seed) for seed in range(100)} | {
        100: generate_language_text(2, 100, 25_000),
        101: generate_language_text(2, 101),
    }
    labels_df = labels(
        spark, {seed: f"l{seed % 2}" for seed in range(100)} | {100: "l2"}, "string"
    )
    docs = documents(spark, texts.items())
    assert collect_by_doc_id(
        LanguageIdentifier.fit(docs, labels_df).predict(docs), "lang_pred", "ambiguous"
    )[101] == ("l2", False)


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (40, 14)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= least_distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


@pytest.mark.parametrize("languages", [3, 9])
def test_identifies_language_of_unseen_texts(spark, languages):
    texts = {
        seed: generate_language_text(seed % languages, seed) for seed in range(600)
    }
    labels_df = labels(
        spark,
        {seed: f"l{seed % languages}" for seed in range(400)} | {-5: None},
        "string",
    )
    texts |= {
        700: generate_language_text(1, 700).upper(),
        701: "жук ѣсть щи",
        702: f"{generate_language_text(0, 1, 120)} {generate_language_text(2, 2, 120)}",
    }
    docs = awkward(spark, texts | edge_case_texts())
    predictions = collect_by_doc_id(
        LanguageIdentifier.fit(docs, labels_df).predict(docs),
        "lang_pred",
        "ambiguous",
        "score",
    )
    assert all(
        predictions[seed][:2] == (f"l{seed % languages}", False)
        for seed in range(400, 600)
    )
    assert predictions[700][:2] == ("l1", False)
    assert predictions[701][1]
    assert predictions[702][1:] == (True, pytest.approx(0.5, abs=0.05))
    assert {doc_id for doc_id, row in predictions.items() if row[0] == "und"} == {
        -(2**63),
        -7,
        -6,
        -2,
    }
    assert predictions[-2] == ("und", True, 0)
    assert all(0 <= row[2] <= 1 for row in predictions.values())


def test_language_prediction_tolerates_one_zeroed_bit_classifier(spark):
    docs = documents(
        spark, ((seed, generate_language_text(seed % 4, seed)) for seed in range(200))
    )
    identifier = LanguageIdentifier.fit(
        docs, labels(spark, {seed: f"l{seed % 4}" for seed in range(120)}, "string")
    )
    identifier.weights[2] = 0
    assert collect_by_doc_id(identifier.predict(docs), "lang_pred") == {
        seed: f"l{seed % 4}" for seed in range(200)
    }


def test_detects_toxicity_in_unseen_texts_with_misspellings(spark):
    # The insults are synthetic. The test set uses spellings that never appear in the training set.
    insults = ["grobwitch", "snarfhead", "muzzfoxy"]
    misspelt = ["GROBWITCHH", "snarfhed", "muzzfoxie"]

    def generate_text(seed, toxic_words):
        return " ".join(
            [
                generate_language_text(0, seed, 60),
                *random.Random(seed).choices(toxic_words, k=4 * (seed % 5 == 0)),
            ]
        )

    texts = {
        seed: generate_text(seed, insults if seed < 600 else misspelt)
        for seed in range(800)
    } | edge_case_texts()
    docs = awkward(spark, texts)
    labels_df = labels(
        spark, {seed: int(seed % 5 == 0) for seed in range(600)} | {-7: 0, -5: None}
    )
    scores = collect_by_doc_id(
        ToxicityClassifier.fit(docs, labels_df).score(docs), "score"
    )
    assert (
        np.mean([(scores[seed] >= 0.5) == (seed % 5 == 0) for seed in range(600, 800)])
        >= 0.97
    )
    assert set(scores) == set(texts)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-(2**63)] == scores[-7] == scores[-6]


def test_classifies_quality_of_unseen_texts(spark):
    transforms = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: f"{text[:30]}\n" * 9,
        *[str] * 5,
    ]
    texts = {
        seed: transforms[seed % 8](generate_language_text(0, seed, 20 + seed % 50))
        for seed in range(800)
    } | edge_case_texts()
    docs = awkward(spark, texts)
    labels_df = labels(
        spark, {seed: int(seed % 8 > 2) for seed in range(600)} | {-7: 0, -5: None}
    )
    scores = collect_by_doc_id(
        QualityClassifier.fit(docs, labels_df).score(docs), "score"
    )
    assert (
        np.mean([(scores[seed] >= 0.7) == (seed % 8 > 2) for seed in range(600, 800)])
        >= 0.98
    )
    assert set(scores) == set(texts)
    assert all(0 <= score <= 1 for score in scores.values())


def test_quality_features_match_hand_computed_values():
    features = extract_features(
        pa.chunked_array([["Go on 7.\nGo on 7.\n##", "", random_text(0, 9)]])
    )
    expected = {
        "words": 7,
        "word_length": 2,
        "line_length": 6,
        "upper_case": 0.1,
        "digits": 0.1,
        "symbols": 0.1,
    }
    expected |= {
        "commonest_word": 2 / 7,
        "repeated_words": 3 / 7,
        "repeated_triples": 1 / 7,
    }
    expected |= {"repeated_lines": 1 / 3, "finished_lines": 2 / 3}
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in features.values())


def test_learning_xor_requires_an_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    targets = (features[:, 1] > 0) != (features[:, 3] > 0)
    baseline_model, interaction_model = (
        AdditiveModel.fit(features[:3000], targets[:3000], np.ones(3000), 40, num_pairs)
        for num_pairs in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        np.mean((baseline_model.probabilities(features[3000:]) > 0.5) == targets[3000:])
        < 0.6
    )
    assert (
        np.mean(
            (interaction_model.probabilities(features[3000:]) > 0.5) == targets[3000:]
        )
        > 0.95
    )


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_scores_with_empty_or_single_class_training_data(spark, classifier):
    docs = documents(spark, [(1, "some text"), (2, None)])
    empty_df = documents(spark, [])
    empty_model = classifier.fit(empty_df, labels(spark, {}))
    assert collect_by_doc_id(empty_model.score(docs), "score") == {1: 0.5, 2: 0.5}
    assert empty_model.score(empty_df).isEmpty()
    assert (
        max(
            collect_by_doc_id(
                classifier.fit(docs, labels(spark, {1: 0, 2: 0})).score(docs), "score"
            ).values()
        )
        < 0.5
    )


def test_predictions_with_zero_or_one_training_language(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    empty_df = documents(spark, [])
    empty_model = LanguageIdentifier.fit(empty_df, labels(spark, {}, "string"))
    assert collect_by_doc_id(empty_model.predict(docs), "lang_pred") == {
        1: "und",
        2: "und",
    }
    assert empty_model.predict(empty_df).isEmpty()
    single_language_model = LanguageIdentifier.fit(
        docs, labels(spark, {1: "xx"}, "string")
    )
    assert collect_by_doc_id(
        single_language_model.predict(docs), "lang_pred", "score"
    ) == {1: ("xx", 1), 2: ("und", 0)}
