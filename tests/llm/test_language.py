"""Tests for the conditional random field (CRF) and CRF-based language identification."""

import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from sunsieve.llm.crf import LinearChainBatch
from sunsieve.llm.language import LanguageModel, fit_language_model, identify_languages
from sunsieve.llm.queries import document_languages, read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_clashing_columns
from tests.support import create_df, collect_sorted_rows, sample_folder

# Syllables for two synthetic languages. Both languages also share the word "no".
SYLLABLES = {"ka": ["ka", "ti", "ro", "mu"], "zh": ["жу", "ле", "ön", "ß"]}


def generate_text(rng, language, n_words):
    words = ("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words))
    return " ".join("no" if i % 4 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (0, generate_text(rng, language, 60), language, None)
        for language in ["ka", "zh"] * 30
    ]
    rows += [
        (1, None, "null", None),
        (2, "12 34", "digits", None),
        (3, "kati", None, None),
    ]
    return fit_language_model(
        with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), steps=60
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    emissions = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(7), np.cumsum(lengths)):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        scores = emissions[positions, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    chains = LinearChainBatch(emissions, transitions, lengths)
    assert chains.marginals() == pytest.approx(marginals)
    assert chains.expected_transitions() == pytest.approx(transition_counts)


def test_hashed_feature_overlap_matches_unhashed_reference():
    words = ["a", "no", "non", "nonono", "kati", "katino", "жуön", ""]
    lexicon = ["no", "kati"]

    def extract_reference_features(word):
        padded = f"<{word}>"
        ngrams = [
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        ]
        affixes = [
            affix
            for n in (4, 5)
            if len(padded) >= n
            for affix in (padded[:n], padded[-n:])
        ]
        return Counter(
            [*ngrams, *affixes, ("entry", word if word in lexicon else None)]
        )

    def count_pairwise_overlaps(features):
        return [(left & right).total() for left, right in product(features, repeat=2)]

    untrained_model = LanguageModel([], pa.array(lexicon), np.zeros(0), np.zeros(0))
    word_indices, feature_ids = untrained_model.features(pa.array(words))
    hashed_features = [
        Counter(feature_ids[word_indices == i]) for i in range(len(words))
    ]
    assert count_pairwise_overlaps(hashed_features) == count_pairwise_overlaps(
        [extract_reference_features(word) for word in words]
    )


def test_training_gradient_matches_finite_differences_of_log_likelihood(monkeypatch):
    words = ["kati", "no", "romu", "жуле", "no", "önß"]
    labels = np.array([0, 0, 0, 1, 1, 1])
    sample = pa.table(
        {"lang": ["ka", "zh"], "text": [" ".join(words[:3]), " ".join(words[3:])]}
    )
    sequences = [[0, 1, 3, 4], [5, 2, 1], [4]]
    gradients = []
    batch = np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )
    monkeypatch.setattr("sunsieve.llm.language._training_sample", lambda *_: sample)
    monkeypatch.setattr("sunsieve.llm.language._spliced_batch", lambda *_: batch)

    def fake_optimizer_step(params, squared_gradients, columns, gradient):
        if len(gradients) < 2:
            params[:, columns] = np.random.default_rng(0).normal(0, 0.3, gradient.shape)
        gradients.append(gradient)

    monkeypatch.setattr("sunsieve.llm.language._ascend", fake_optimizer_step)
    fitted_model = fit_language_model(None, steps=2)
    word_indices, feature_ids = fitted_model.features(pa.array(words))
    active_features, feature_indices = np.unique(feature_ids, return_inverse=True)
    counts = np.zeros((len(words), len(active_features)))
    np.add.at(counts, (word_indices, feature_indices), 1)
    weights = fitted_model.weights[:, active_features].astype(float)
    transitions = fitted_model.transitions

    def score_path(sequence, path):
        emission_score = sum(
            counts[word] @ weights[label] for word, label in zip(sequence, path)
        )
        return emission_score + sum(transitions[step] for step in zip(path, path[1:]))

    def log_likelihood():
        total = 0
        for sequence in sequences:
            path_scores = [
                score_path(sequence, path)
                for path in product((0, 1), repeat=len(sequence))
            ]
            total += score_path(sequence, labels[sequence]) - np.logaddexp.reduce(
                path_scores
            )
        return total

    baseline, epsilon = log_likelihood(), 1e-7
    for params, gradient in zip((weights, transitions), gradients[2:], strict=True):
        for index in np.ndindex(params.shape):
            params[index] += epsilon
            assert gradient[index] == pytest.approx(
                (log_likelihood() - baseline) / epsilon, abs=1e-5
            )
            params[index] -= epsilon


def test_detects_code_switches_and_labels_shared_words_from_context(spark, model):
    rng = Random(1)
    quoted_text = generate_text(rng, "zh", 24).upper()
    mixed_text = (
        f"{generate_text(rng, 'ka', 8)} 42 {quoted_text}, {generate_text(rng, 'ka', 8)}"
    )
    long_text = f"{generate_text(rng, 'ka', 20_000)} {generate_text(rng, 'zh', 60_000)}"
    assert collect_sorted_rows(
        identify_languages(
            documents(spark, {1: mixed_text, 2: long_text}), model
        ).distinct()
    ) == [
        (
            1,
            "zh",
            pytest.approx(0.6, abs=0.02),
            [("ka", 0, 8), ("zh", 8, 32), ("ka", 32, 40)],
        ),
        (
            2,
            "zh",
            pytest.approx(0.75, abs=0.02),
            [("ka", 0, 20_000), ("zh", 20_000, 80_000)],
        ),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, {1: None, 2: "", 3: " 12 ?!\n"})
    assert collect_sorted_rows(identify_languages(docs_df, model)) == [
        (n, "und", 0, []) for n in (1, 1, 2, 3)
    ]


def test_language_ties_are_broken_alphabetically(spark):
    rows = [(1, "word", "b", None), (2, "other", "a", None)]
    untrained_model = fit_language_model(
        create_df(spark, DOCUMENT_SCHEMA, rows), steps=0
    )
    predictions_df = identify_languages(
        create_df(spark, DOCUMENT_SCHEMA, rows), untrained_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_held_out_accuracy(spark):
    docs_df = read_table(spark, sample_folder(), "documents")
    predictions_df = docs_df.join(document_languages(spark, sample_folder()), "doc_id")
    rows = collect_sorted_rows(
        predictions_df.select("doc_id", "held_out", expr("lang = lang_pred"))
    )
    assert [held_out for _, held_out, _ in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2
        for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
    ]
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) > 0.95


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = fit_language_model(documents(spark, {}))
    predictions_df = identify_languages(documents(spark, {1: "kati"}), empty_model)
    assert collect_sorted_rows(predictions_df) == [(1, "und", 0, [])] * 2
    assert identify_languages(documents(spark, {}), model).isEmpty()
