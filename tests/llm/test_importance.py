"""Tests that importance weights and samples computed from deduplicated lines match a full-text reference."""

import math
import re
import zlib
from collections import Counter
from random import Random

import pytest

from sunsieve.llm import importance
from sunsieve.llm.importance import (
    HashedNgramFeatures,
    SegmentedCorpus,
    bucket_log_ratios,
    select_sampled_documents,
    feature_counts,
    importance_weights,
    resample,
)
from sunsieve.llm.queries import benchmark_like_sample, read_table
from sunsieve.llm.words import select_texts
from tests.llm.corpus import documents, lower_ascii, random_words, sha256
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)

WEIGHTS_SCHEMA = "doc_id bigint, n_words bigint, weight bigint"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def hash_ngrams(text, features):
    words = tokenize(text)
    return [
        zlib.crc32(" ".join(words[start : start + width]).encode()) % features.n_buckets
        for width in range(1, features.longest + 1)
        for start in range(len(words) - width + 1)
    ]


def reference_weights(texts, targets, features):
    buckets_by_doc = {
        doc_id: hash_ngrams(text, features) for doc_id, text in texts.items()
    }
    source_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, features)
    )
    source_total, target_total = (
        counts.total() + features.n_buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    return [
        (
            doc_id,
            len(tokenize(texts[doc_id])),
            len(buckets),
            sum(map(log_ratios.get, buckets)) // max(len(buckets), 1),
        )
        for doc_id, buckets in sorted(buckets_by_doc.items())
    ]


def gumbel_noise(seed, doc_id):
    uniform = (int(sha256(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def make_target_df(spark, texts):
    return create_df(spark, "text string", [(text,) for text in texts])


@pytest.mark.parametrize(
    "features, plan",
    [
        (HashedNgramFeatures(1), {}),
        (HashedNgramFeatures(3, 70_000), LARGE_FLEET_SETTINGS),
    ],
)
def test_weights_match_full_text_reference(spark, features, plan):
    rng = Random(0)
    lines = [
        "",
        " - ",
        *(" ".join(random_words(rng, n % 5, vocabulary=30)) for n in range(40)),
    ]
    texts = {
        n: "\n".join(["Home|About", *rng.choices(lines, k=n % 9)]) for n in range(200)
    }
    texts |= {-1: None, -2: "", -3: "\n\n", -4: "ÑANDÚ_x@Y`z é\r\n9\x00a", -5: "one"}
    texts[-6] = " ".join(random_words(rng, 200_000))
    targets = [*lines[:20], "\n".join(lines), None, "Ñandú x"] * 2
    with settings(spark, plan):
        weights_df = importance_weights(
            documents(spark, texts), make_target_df(spark, targets), features
        )
        assert collect_sorted_rows(weights_df) == reference_weights(
            texts, targets, features
        )


def test_duplicate_lines_are_hashed_once(spark):
    texts_df = select_texts(
        documents(spark, {n: f"the footer\n{n}\nthe footer" for n in range(50)})
    )
    segments_df = importance._distinct_segments(
        texts_df.distinct(), HashedNgramFeatures(1)
    )
    assert collect_sorted_rows(segments_df, "occurrences", "n_words") == [
        (1, 1)
    ] * 50 + [(100, 2)]


def test_resample_favours_documents_similar_to_target(spark):
    rng = Random(1)
    texts = {
        n: " ".join(random_words(rng, 50, 20 if n < 30 else 5000)) for n in range(300)
    }
    target_df = make_target_df(spark, [" ".join(random_words(rng, 200_000, 20))])
    sampled_df = resample(
        importance_weights(documents(spark, texts), target_df)
    ).filter("rank > 0")
    assert (
        sum(doc_id < 30 for (doc_id,) in collect_sorted_rows(sampled_df, "doc_id"))
        >= 22
    )


def test_resample_breaks_ties_by_lowest_id_and_excludes_short_documents(spark):
    rows = [(n, 20, -gumbel_noise(7, n)) for n in range(1, 40)] + [(0, 19, 10**6)]
    ranked_df = resample(create_df(spark, WEIGHTS_SCHEMA, rows), seed=7)
    assert collect_sorted_rows(ranked_df, "doc_id", "rank") == [
        (n, n if 0 < n < 4 else None) for n in range(40)
    ]
    assert (
        resample(create_df(spark, WEIGHTS_SCHEMA, rows[:9]))
        .filter("rank > 0")
        .isEmpty()
    )


def test_separately_segmented_batches_match_full_corpus_weights_for_each_target(spark):
    rng = Random(2)
    features = HashedNgramFeatures(2, 500)
    texts = {
        n: "\n".join(" ".join(random_words(rng, 4, 40)) for _ in range(n % 4))
        for n in range(60)
    }
    batches = (
        {n: text for n, text in texts.items() if n % 2 == parity} for parity in range(2)
    )
    even_corpus, odd_corpus = (
        SegmentedCorpus(documents(spark, batch), features) for batch in batches
    )
    for targets in ([texts[3]], [texts[6], texts[6], None]):
        target_counts = feature_counts(make_target_df(spark, targets), features)
        log_ratios = bucket_log_ratios(
            even_corpus.counts + odd_corpus.counts, target_counts
        )
        weights_df = even_corpus.weights(log_ratios).union(
            odd_corpus.weights(log_ratios)
        )
        assert collect_sorted_rows(weights_df) == reference_weights(
            texts, targets, features
        )
    with pytest.raises(ValueError, match="buckets"):
        odd_corpus.weights(log_ratios[1:])


def test_sampled_documents_are_deduplicated_and_keep_input_columns(spark):
    docs_df = documents(spark, {1: "first", 2: None, 3: "left out"}).withColumnRenamed(
        "key", "rank"
    )
    ranked_df = resample(
        create_df(spark, WEIGHTS_SCHEMA, [(n, 20, -(10**6) * n) for n in (1, 2, 3)]),
        percent=67,
    )
    sampled_df = select_sampled_documents(docs_df, ranked_df)
    assert collect_sorted_rows(sampled_df, "doc_id", "text", "row", "rank") == [
        (1, "first", "extra", 1),
        (2, None, "extra", 2),
    ]


def test_sample_documents_match_reference(spark):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_folder(), "documents"), "doc_id", "text"
        )
    )
    targets = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, sample_folder(), "benchmark"), "text"
        )
    ]
    weights = reference_weights(texts, targets, HashedNgramFeatures(1))
    scores = {
        doc_id: weight + gumbel_noise(2024, doc_id) for doc_id, *_, weight in weights
    }
    ranking = sorted(
        (-scores[doc_id], doc_id) for doc_id, n_words, *_ in weights if n_words >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(ranking[: len(ranking) // 10], 1)
    }
    assert collect_sorted_rows(benchmark_like_sample(spark, sample_folder())) == [
        (doc_id, n_features, weight, scores[doc_id], ranks.get(doc_id))
        for doc_id, _, n_features, weight in weights
    ]


def test_handles_empty_corpus_and_empty_target(spark):
    empty_target_df = make_target_df(spark, [])
    texts = {1: "a a b"}
    assert resample(importance_weights(documents(spark, {}), empty_target_df)).isEmpty()
    weights_df = importance_weights(documents(spark, texts), empty_target_df)
    assert collect_sorted_rows(weights_df) == reference_weights(
        texts, [], HashedNgramFeatures()
    )
