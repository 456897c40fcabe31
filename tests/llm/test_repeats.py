"""Tests that anchor-and-extend passage deduplication matches a brute-force window comparison."""

from random import Random

import pytest

from sunsieve.llm.queries import read_table, repeated_passages
from sunsieve.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_words,
    sha256,
    split_words,
)
from tests.support import (
    LARGE_FLEET_SETTINGS,
    collect_sorted_rows,
    sample_folder,
    settings,
)


def reference_deduplicated_words(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = tuple(split_words(text)), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(words[start : start + window])
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduplicated


def test_removes_repeated_passages(spark):
    texts = {
        1: " a b c d ",
        2: "x a b\tc d\ny  z ",
        3: "A b c",
        4: "p p p p p",
        5: None,
        6: "",
    }
    cleaned = remove_repeats(documents(spark, texts), window=3)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "removed_spans", "spans") == [
        (1, " a b c d ", [], "extra"),
        (1, " a b c d ", [], "extra"),
        (2, "x\ny  z", [(1, 5)], "extra"),
        (3, "A b c", [], "extra"),
        (4, "p", [(1, 5)], "extra"),
        (5, None, [], "extra"),
        (6, "", [], "extra"),
    ]


@pytest.mark.parametrize("window, plan", [(20, LARGE_FLEET_SETTINGS), (7, {})])
def test_matches_reference_across_offsets_and_lengths(spark, window, plan):
    rng = Random(window)
    base_words = random_words(rng, 400)
    long_doc = random_words(rng, 400_000)
    texts = [
        base_words,
        long_doc,
        long_doc[-50:],
        *(replace_random_words(rng, base_words, 15) for _ in range(10)),
    ]
    for offset in range(window + 1):
        for length in (window - 1, window, window + 1):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage,
                passage + random_words(rng, offset % 3),
            ]
    texts += [random_words(rng, 300, vocabulary=2) for _ in range(20)]
    texts_by_id = dict(
        zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts))
    )
    with settings(spark, plan):
        cleaned = collect_sorted_rows(
            remove_repeats(documents(spark, texts_by_id), window), "doc_id", "text"
        )
    assert {
        doc_id: text.split() for doc_id, text in cleaned
    } == reference_deduplicated_words(texts_by_id, window)


def test_finds_passage_shared_by_all_documents(spark):
    passage = " ".join(random_words(Random(0), 35))
    texts = {
        doc_id: f"{f'own{doc_id} ' * (doc_id % 11)}{passage}" for doc_id in range(3000)
    }
    assert collect_sorted_rows(find_repeats(documents(spark, texts))) == [
        (doc_id, [(doc_id % 11, doc_id % 11 + 35)]) for doc_id in range(1, 3000)
    ]


def test_matches_reference_on_sample_documents(spark):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_folder(), "documents"), "doc_id", "text"
        )
    )
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert collect_sorted_rows(repeated_passages(spark, sample_folder())) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in reference_deduplicated_words(texts, 20).items()
    ]


def test_handles_empty_corpus(spark):
    assert remove_repeats(documents(spark, {})).isEmpty()
