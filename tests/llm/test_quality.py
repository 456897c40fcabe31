"""Tests for gradient-boosted trees and document quality scoring."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, when

from sunsieve.llm.boosting import BoostingParams, fit_forest
from sunsieve.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from sunsieve.llm.queries import in_fold, quality_scores, read_table
from tests.llm.corpus import documents
from tests.support import create_df, collect_sorted_rows, sample_folder

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0) ^ (features[:, 2] > 0.5)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000])
    assert (
        np.mean((forest.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.97
    )


def test_flat_traversal_matches_recursive_traversal():
    features = np.random.default_rng(1).integers(5, size=(200, 3)).astype(float)
    forest = fit_forest(
        features, (features.sum(axis=1) > 6) * 1.0, BoostingParams(n_trees=5, depth=3)
    )

    def predict_tree(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        above_threshold = (
            row[forest.features[tree, node]] > forest.thresholds[tree, node]
        )
        return predict_tree(tree, row, 2 * node + (2 if above_threshold else 1))

    margins = np.array(
        [
            forest.bias + sum(predict_tree(tree, row) for tree in range(5))
            for row in features
        ]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_split_maximizes_gain_and_picks_first_on_ties():
    rng = np.random.default_rng(2)
    features = np.tile(rng.integers(6, size=(300, 3)), 2).astype(float)
    labels = (features[:, 1] + rng.normal(size=300) > 3) * 1.0
    forest = fit_forest(features, labels, BoostingParams(n_trees=1, depth=1))
    prior = 1 / (1 + np.exp(-forest.bias))

    def score_split(split):
        above_threshold = features[:, split[0]] > split[1]
        child_labels = [labels[above_threshold], labels[~above_threshold]]
        return sum(
            sum(prior - y) ** 2 / (len(y) * prior * (1 - prior) + 1)
            for y in child_labels
        )

    best_split = max(
        ((feature, edge + 0.5) for feature in range(6) for edge in range(5)),
        key=score_split,
    )
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == best_split


def test_statistics_for_short_long_and_null_texts(spark):
    texts = {
        1: "Go to it.\nGo to it.\n\nBUY $5",
        2: "calm " * 500_000 + "LOUD " * 500_000,
        3: None,
    }
    rows = collect_sorted_rows(document_statistics(documents(spark, texts)))
    assert [doc_id for doc_id, _ in rows] == [1, 1, 2, 3]
    short_stats, _, long_stats, null_stats = (
        dict(zip(STATISTICS, values)) for _, values in rows
    )
    expected = {
        "words": 8,
        "distinct_words": 5 / 8,
        "distinct_word_triples": 7 / 8,
        "commonest_word": 2 / 8,
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
        "shouted_words": 1 / 8,
        "words_with_symbols": 1 / 8,
    }
    assert {name: short_stats[name] for name in expected} == pytest.approx(expected)
    assert (long_stats["words"], long_stats["shouted_words"]) == (1_000_000, 0.5)
    assert set(null_stats.values()) == {0}


def test_held_out_recall_per_class(spark):
    folder = sample_folder("sf0.01")
    scores = quality_scores(spark, folder)
    folds = collect_sorted_rows(scores, "doc_id", "held_out")
    assert folds == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id, _ in folds
    ]
    assert len(folds) == read_table(spark, folder, "documents").count()
    labeled_scores = scores.filter("held_out").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    recalls = labeled_scores.groupBy("quality").agg(
        avg(expr("int(predicted = quality)"))
    )
    assert [recall > 0.85 for _, recall in collect_sorted_rows(recalls)] == [True, True]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = sample_folder()
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, folder, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, folder))


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([], 0.5, 0.5),
        ([(2, None), (None, 1), (3, 7)], 0.5, 0.5),
        ([(2, 0), (3, 1)], 0.5, 0.5),
        ([(1, 1), (1, 1), (2, 1)], 0.8, 1),
    ],
    ids=["none", "unusable", "tied", "one class"],
)
def test_scores_with_degenerate_labels(spark, labels, low, high):
    statistics = document_statistics(
        documents(spark, {1: "Some text.", 2: "", 3: None})
    )
    forest = fit_quality_model(statistics, create_df(spark, LABEL_SCHEMA, labels))
    scores = collect_sorted_rows(score_quality(statistics, forest))
    assert [low <= score <= high for _, score in scores] == [True] * 4


def test_handles_empty_corpus(spark):
    statistics = document_statistics(documents(spark, {}))
    assert score_quality(
        statistics, fit_quality_model(statistics, create_df(spark, LABEL_SCHEMA, []))
    ).isEmpty()
