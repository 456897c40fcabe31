"""Tests that cap filter decoding is exact and embedding links match an all-pairs comparison."""

import math
from functools import reduce

import numpy as np

from sunsieve.llm.cap_filters import (
    SMALL_FILTER_SIZE,
    CapFilters,
    ProductCode,
    filter_ids,
    normalize_rows,
)
from sunsieve.llm.embedding_dedup import _route_postings, link_embeddings
from sunsieve.llm.linking import link_in_tiles
from sunsieve.llm.queries import near_duplicate_embeddings, read_table
from tests.llm.corpus import brute_force_components, with_clashing_columns
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    component_rows = brute_force_components(
        range(len(vectors)), lambda i, j: is_similar[i, j]
    )
    return [(*row, row[0] == row[2]) for row in component_rows]


def build_postings(filters, vectors, first_id=0):
    return filters.postings(
        first_id + np.arange(len(vectors)), vectors, range(filters.n_codes)
    )


def to_posting_pairs(postings):
    return set(zip(postings["id"].tolist(), filter_ids(postings).tolist()))


def test_list_decoding_finds_all_directions_above_threshold():
    code = ProductCode(64, 5, [0])
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(30, 64)))
    dot_products = np.array(
        [reduce(np.add.outer, row @ code.directions).ravel() for row in vectors]
    )
    assert np.array_equal(code.decode(vectors, 0.25), np.nonzero(dot_products >= 0.25))


def test_large_corpus_filters_meet_recall_and_separate_dissimilar_vectors():
    rng = np.random.default_rng(2)
    filters = CapFilters(64, 10**7, 0.95, 0.99, seed=0)
    unit_vectors = normalize_rows(
        rng.exponential(size=(500, 64)) * rng.choice([-1, 1], (500, 64))
    )
    base_pairs, near_pairs, far_pairs = (
        to_posting_pairs(
            build_postings(filters, make_vectors_at_cosine(rng, unit_vectors, cosine))
        )
        for cosine in (1, 0.95, 0.2)
    )
    assert len({vec_id for vec_id, _ in base_pairs & near_pairs}) >= 0.97 * 500
    assert not base_pairs & far_pairs


def test_sign_filter_prunes_chance_collisions_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(5)
    filters = CapFilters(64, 8000, 0.95, 0.999, seed=0)
    unit_vectors = normalize_rows(rng.normal(size=(6000, 64)))
    postings = build_postings(
        filters,
        np.concatenate(
            [unit_vectors, make_vectors_at_cosine(rng, unit_vectors[:2000], 0.95)]
        ),
    )
    candidates = to_posting_pairs(postings[filters.promising(postings)])
    assert (
        len(
            {
                vec_id
                for vec_id, filter_id in candidates
                if (vec_id + 6000, filter_id) in candidates
            }
        )
        >= 0.995 * 2000
    )
    _, filter_indices, filter_sizes = np.unique(
        filter_ids(postings), return_inverse=True, return_counts=True
    )
    is_chance_collision = (
        (filter_sizes[filter_indices] > 1)
        & (postings["id"] >= 2000)
        & (postings["id"] < 6000)
    )
    assert (
        sum(2000 <= vec_id < 6000 for vec_id, _ in candidates)
        < is_chance_collision.sum() / 10
    )


def test_hot_filters_do_not_skew_buckets_and_batching_preserves_candidates():
    rng = np.random.default_rng(6)
    filters = CapFilters(64, 3000, 0.95, 0.999, seed=0)
    vectors = normalize_rows(rng.normal(size=(3000, 64)))
    vectors[::3] = make_vectors_at_cosine(
        rng, np.repeat(vectors[:1], 1000, axis=0), 0.99
    )
    batch_bounds = [(0, 2), (2, 2000), (2000, 3000)]
    batches = [
        build_postings(filters, vectors[start:end], start)
        for start, end in batch_bounds
    ]
    all_postings = np.concatenate(batches)
    routing_keys = np.concatenate([_route_postings(batch) for batch in batches])
    buckets = [
        np.concatenate(batches)[routing_keys % 16 == bucket_id]
        for bucket_id in range(16)
    ]
    assert np.unique(filter_ids(all_postings), return_counts=True)[1].max() > 900
    _, colocated_counts = np.unique(
        routing_keys[routing_keys == filter_ids(all_postings)], return_counts=True
    )
    assert colocated_counts.max() <= len(batch_bounds) * (SMALL_FILTER_SIZE + 1)
    assert max(map(len, buckets)) < 1.25 * len(all_postings) / 16
    candidates = np.concatenate(
        [bucket[filters.promising(bucket)] for bucket in buckets]
    )
    assert to_posting_pairs(candidates) == to_posting_pairs(
        all_postings[filters.promising(all_postings)]
    )


def test_clusters_chains_and_skewed_group_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(120, 64)))
    chain = [centres[:1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    vectors = np.concatenate(
        [
            centres,
            *chain,
            make_vectors_at_cosine(rng, centres[1:40], 0.9499),
            make_vectors_at_cosine(rng, centres[40:80], 0.965) * 1e-3,
            make_vectors_at_cosine(rng, np.repeat(centres[80:81], 100, axis=0), 0.995),
            make_vectors_at_cosine(rng, np.repeat(centres[80:81], 40, axis=0), 0.982),
            np.repeat(centres[80:82], 60, axis=0),
        ]
    )
    rng.shuffle(vectors)
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    with settings(spark, LARGE_FLEET_SETTINGS):
        assert collect_sorted_rows(
            link_embeddings(vectors_df, block_size=32)
        ) == brute_force(vectors)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    valid = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
    ]
    rows = [*enumerate(valid + invalid * 2), (0, valid[0]), (None, valid[0])]
    linked_df = link_embeddings(
        with_clashing_columns(create_df(spark, VECTOR_SCHEMA, rows))
    )
    assert collect_sorted_rows(linked_df) == [
        (vec_id, 2, 0, vec_id == 0) if vec_id < 3 else (vec_id, 0, vec_id, True)
        for vec_id in range(19)
    ]


def test_sample_embeddings_match_brute_force(spark):
    sample_rows = collect_sorted_rows(
        read_table(spark, sample_folder(), "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force(np.array([vector for _, vector in sample_rows]))
    assert (
        collect_sorted_rows(near_duplicate_embeddings(spark, sample_folder()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_large_near_duplicate_group_is_linked_without_tiling(spark, monkeypatch):
    rng, tiled_counts = np.random.default_rng(4), []
    vectors = make_vectors_at_cosine(rng, normalize_rows(np.ones((1500, 64))), 0.999)

    def spy_link_in_tiles(members_df, *args):
        tiled_counts.append(members_df.count())
        return link_in_tiles(members_df, *args)

    monkeypatch.setattr("sunsieve.llm.embedding_dedup.link_in_tiles", spy_link_in_tiles)
    linked_df = link_embeddings(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    )
    assert collect_sorted_rows(linked_df) == [
        (vec_id, 1499, 0, vec_id == 0) for vec_id in range(1500)
    ]
    assert tiled_counts == [0]
