"""Tests for source mixing: token targets, shard quotas and block selection."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr

from sunsieve.llm.mixing import (
    MixConfig,
    document_sizes,
    mix_sources,
    extract_mix_texts,
)
from sunsieve.llm.queries import assign_source_weights, source_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)

WEIGHT_SCHEMA = "source string, weight double"


def make_source_documents(spark, lengths_by_source):
    rng = Random(0)
    doc_specs = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    rows = [
        (
            doc_id,
            " ".join(random_words(rng, length)) if length is not None else None,
            None,
            source,
        )
        for doc_id, (source, length) in enumerate(doc_specs)
    ]
    edge_case_rows = [rows[0], (None, *rows[0][1:])]
    return with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows + edge_case_rows)
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_source_documents(
        spark, {"B": [10], "a": [20, 25], "b": [45, None], "é": [0], None: [100]}
    )
    sizes = document_sizes(docs)
    weights = assign_source_weights(sizes)
    assert collect_sorted_rows(weights) == [
        (None, 2),
        ("B", 5),
        ("a", 2),
        ("b", 1),
        ("é", 5),
    ]
    by_source = mix_sources(sizes, weights).documents.groupBy(
        "source", "source_size", "target"
    )
    assert collect_sorted_rows(by_source.agg(F.sum("taken"))) == [
        (None, 100, pytest.approx(380 / 3), 127),
        ("B", 10, 20, 20),
        ("a", 45, 90, 90),
        ("b", 45, pytest.approx(190 / 3), 63),
        ("é", 0, 0, 0),
    ]


def test_shard_quotas_match_sequential_sainte_lague_allocation(spark):
    source_weights = {"a": 53, "b": 24, "c": 24, "d": 19}
    docs = make_source_documents(
        spark, dict.fromkeys([*source_weights, "unweighted"], [96])
    )
    weights = create_df(
        spark, WEIGHT_SCHEMA, [*source_weights.items(), ("absent", 9), ("a", None)]
    )
    config = MixConfig(ratio=0.25, block_tokens=1, shard_blocks=7)
    mix = mix_sources(document_sizes(docs), weights, config)
    allocated, quotas = Counter(), Counter()
    for slot in range(120):
        source = max(
            source_weights,
            key=lambda name: source_weights[name] / (2 * allocated[name] + 1),
        )
        allocated[source] += 1
        quotas[slot // 7, source] += 1
    assert collect_sorted_rows(mix.quotas) == sorted(
        (*key, blocks) for key, blocks in quotas.items()
    )


def test_pieces_fill_fixed_size_blocks_within_repetition_cap(spark):
    docs = make_source_documents(
        spark, {"hot": [60_000, *[70] * 100], "small": [9, 500]}
    )
    sizes = document_sizes(docs)
    weights = create_df(spark, WEIGHT_SCHEMA, [("hot", 1), ("small", 1)])
    config = MixConfig(block_tokens=32)
    mix = mix_sources(sizes, weights, config)
    words = {
        doc_id: text.split()
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    }
    usage_counts, block_sizes = Counter(), Counter()
    for piece in extract_mix_texts(docs, mix).collect():
        assert piece.text.split() == words[piece.doc_id][piece.start : piece.end]
        usage_counts.update(
            (piece.doc_id, position) for position in range(piece.start, piece.end)
        )
        block_sizes[piece.seat] += piece.end - piece.start
    assert (len(usage_counts), max(usage_counts.values())) == (67_509, 2)
    assert sum(tokens != 32 for tokens in block_sizes.values()) <= 4
    tokens_per_doc = Counter(doc_id for doc_id, _ in usage_counts.elements())
    assert collect_sorted_rows(mix.documents, "doc_id", "taken") == sorted(
        tokens_per_doc.items()
    )
    with settings(spark, LARGE_FLEET_SETTINGS):
        repartitioned_mix = mix_sources(sizes.repartition(5), weights, config)
        assert collect_sorted_rows(repartitioned_mix.pieces) == collect_sorted_rows(
            mix.pieces
        )


@pytest.mark.parametrize("n_docs", [4, 40_000])
def test_block_size_is_independent_of_corpus_size(spark, n_docs):
    sizes = spark.range(n_docs).selectExpr(
        "id AS doc_id", "'a' AS source", "1024L AS size"
    )
    pieces = mix_sources(sizes, create_df(spark, WEIGHT_SCHEMA, [("a", 1)])).pieces
    block_sizes = pieces.groupBy("seat").agg(
        F.sum(col("end") - col("start")).alias("tokens")
    )
    assert collect_sorted_rows(block_sizes.groupBy("tokens").count()) == [
        (2048, n_docs * 3 // 4)
    ]


def test_sample_mix_meets_targets_within_cap(spark):
    by_source = source_mix(spark, sample_folder()).groupBy(
        "source", "source_size", "target"
    )
    rows = collect_sorted_rows(
        by_source.agg(F.sum("taken"), every(expr("taken <= 2 * size")))
    )
    _, sizes, targets, selected_tokens, within_cap = zip(*rows)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert selected_tokens == pytest.approx(targets, abs=0.5)
    assert all(within_cap)


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: " "}], ids=["no documents", "no words"]
)
def test_empty_or_blank_corpus_selects_no_tokens(spark, texts):
    sizes = document_sizes(documents(spark, texts))
    mix = mix_sources(sizes, assign_source_weights(sizes))
    assert collect_sorted_rows(mix.documents) == [
        (doc_id, 0, 0, 0, 0, None) for doc_id in texts
    ]
