"""Tests that the pivot-based Jaccard join finds exactly the same links as an all-pairs comparison."""

from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest

from sunsieve.llm import jaccard
from sunsieve.llm.jaccard import jaccard_join
from sunsieve.llm.queries import near_duplicate_documents, read_table
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    lower_ascii,
    random_words,
    split_words,
)
from tests.support import (
    LARGE_FLEET_SETTINGS,
    collect_sorted_rows,
    sample_folder,
    settings,
)

COLUMNS = ("doc_id", "n_links", "component_id", "n_shingles")


def brute_force(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def is_linked(left, right):
        overlap = len(shingles[left] & shingles[right])
        return (
            0
            < overlap
            >= Fraction(threshold)
            * (len(shingles[left]) + len(shingles[right]) - overlap)
        )

    return [
        (*row, len(shingles[row[0]]))
        for row in brute_force_components(shingles, is_linked)
    ]


def make_edge_case_texts():
    """Build a chain of overlapping texts spanning many regions, clusters of varying similarity, and edge cases."""
    rng = Random(0)
    chain_words = random_words(rng, 900)
    long_words = random_words(rng, 100_000)
    boundary_words = random_words(rng, 23)
    word_lists = [
        chain_words[start : start + 60] for start in rng.sample(range(840), 220)
    ]
    for max_edits in (1, 2, 5):
        base_words = random_words(rng, 120)
        word_lists += [
            replace_random_words(rng, base_words, rng.randint(0, max_edits))
            for _ in range(40)
        ]
    word_lists += [
        random_words(rng, rng.randint(1, 9), vocabulary=2) for _ in range(60)
    ]
    word_lists += [
        boundary_words,
        boundary_words[:20],
        boundary_words[4:],
        long_words,
        long_words[:95_000],
        long_words[:50_000],
    ]
    edge_cases = [None, None, "", " \n", "Ab c", "aB\tC ", "É", "é", "a b", "a b"]
    texts = [" ".join(words) for words in word_lists] + edge_cases
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, plan", [(4, "0.85", LARGE_FLEET_SETTINGS), (2, "0.6", {})]
)
def test_recursive_partitioning_and_tiling_match_brute_force(
    spark, width, threshold, plan
):
    texts = make_edge_case_texts()
    with settings(spark, plan):
        joined_df = jaccard_join(
            documents(spark, texts), width, float(threshold), 8, block_size=16
        )
        assert collect_sorted_rows(joined_df, *COLUMNS) == brute_force(
            texts, width, threshold
        )


def test_links_large_groups_of_exact_and_near_duplicates(spark):
    rng = Random(1)
    duplicate_words, base_words, boilerplate = (
        random_words(rng, length) for length in (30, 200, 20)
    )
    word_lists = [duplicate_words] * 1500 + [
        replace_random_words(rng, base_words, 1) for _ in range(1500)
    ]
    word_lists += [boilerplate + random_words(rng, 20) for _ in range(1500)]
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}
    )
    assert collect_sorted_rows(
        jaccard_join(docs_df), "doc_id", "n_links", "component_id"
    ) == [
        (doc_id, 1499, doc_id // 1500 * 1500) if doc_id < 3000 else (doc_id, 0, doc_id)
        for doc_id in range(4500)
    ]


@pytest.mark.parametrize("n_docs", [8000, 32_000])
def test_long_sparse_chain_is_partitioned_into_small_regions(
    spark, monkeypatch, n_docs
):
    original_join_within = jaccard._join_within
    region_sizes = []

    def spy_join_within(members_df, threshold):
        region_sizes.extend(
            size for _, size in members_df.groupBy("region").count().collect()
        )
        return original_join_within(members_df, threshold)

    monkeypatch.setattr(jaccard, "_join_within", spy_join_within)
    chain_words = random_words(Random(2), 5 * n_docs + 60)
    texts = {
        doc_id: " ".join(chain_words[5 * doc_id : 5 * doc_id + 64])
        for doc_id in range(n_docs)
    }
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts)), "doc_id", "n_links", "component_id"
    ) == [
        (doc_id, 1 if doc_id in (0, n_docs - 1) else 2, 0) for doc_id in range(n_docs)
    ]
    assert max(region_sizes) <= 512
    assert sum(region_sizes) < 4 * n_docs


def test_near_duplicates_differing_by_unique_shingles_share_one_pivot():
    rng = Random(3)
    keys = [sorted(rng.sample(range(1000), 860)) for _ in range(32)]
    shingle_sets = {
        "id": list(range(32)),
        "size": [1000] * 32,
        "keys": keys,
        "weights": [[1] * 860] * 32,
    }
    pivots = jaccard._select_pivots(pa.record_batch(shingle_sets), spacing=0.3)
    assert pivots.to_pylist() == [{"keys": list(range(1000)), "size": 1000}]


def test_sample_documents_match_brute_force(spark):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_folder(), "documents"), "doc_id", "text"
        )
    )
    joined_df = near_duplicate_documents(spark, sample_folder())
    assert collect_sorted_rows(joined_df, *COLUMNS) == brute_force(texts, 4, "0.85")


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, {})).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, {}), threshold=0)
