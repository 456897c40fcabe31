"""Tests that product quantization via dictionary lookups matches direct distance computation."""

import math
from random import Random

import pytest

from sunsieve.llm import vector_codes
from sunsieve.llm.queries import compressed_embeddings, read_table
from sunsieve.llm.vector_codes import Codec, Quantizer, compress_vectors
from tests.llm.corpus import sha256, with_clashing_columns
from tests.support import (
    LARGE_FLEET_SETTINGS,
    create_df,
    collect_sorted_rows,
    sample_folder,
    settings,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def nearest(part, codebook):
    distances = [
        sum((x - y) ** 2 for x, y in zip(part, centroid)) for centroid in codebook
    ]
    return distances.index(min(distances)), min(distances)


def reference_quantize(vectors, quantizer):
    """Compute ``(vec_id, code, error)`` rows and codebooks with pure-Python integer arithmetic."""
    scaled = {
        n: [math.floor(quantizer.scale * x) for x in embedding]
        for n, embedding in sorted(vectors.items())
    }
    codebooks, matches_by_part = [], []
    for part_index in range(quantizer.n_parts):
        width = len(next(iter(scaled.values()))) // quantizer.n_parts
        parts = [
            vector[part_index * width : (part_index + 1) * width]
            for vector in scaled.values()
        ]
        codebook = parts[: quantizer.n_entries]
        for _ in range(quantizer.n_passes):
            assignments = [nearest(part, codebook)[0] for part in parts]
            for centroid_id in set(assignments):
                cluster = [
                    part
                    for part, assigned_id in zip(parts, assignments)
                    if assigned_id == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(values) // len(cluster) for values in zip(*cluster)
                ]
        codebooks.append(codebook)
        matches_by_part.append([nearest(part, codebook) for part in parts])
    by_vector = zip(scaled, (list(zip(*matches)) for matches in zip(*matches_by_part)))
    return [
        (n, bytes(centroid_ids), sum(errors)) for n, (centroid_ids, errors) in by_vector
    ], codebooks


def embeddings(spark, rows):
    return with_clashing_columns(
        create_df(spark, EMBEDDING_SCHEMA, [(*row, None)[:3] for row in rows])
    )


def test_compression_matches_hand_computed_values(spark):
    rows = [(1, [0.0, -0.25]), (2, [0.0, 5.0]), (3, [3.0, -2.0])]
    compressed = compress_vectors(
        embeddings(spark, rows), Quantizer(2, 2, n_passes=1, scale=1)
    )
    assert compressed.codebooks.tolist() == [[[1], [0]], [[-2], [5]]]
    assert collect_sorted_rows(compressed.codes) == [
        (1, b"\1\0", 1),
        (2, b"\1\1", 0),
        (3, b"\0\0", 4),
    ]
    assert collect_sorted_rows(compressed.decoded()) == [
        (1, [0, -2]),
        (2, [0, 5]),
        (3, [1, -2]),
    ]


def test_matches_reference_across_blocks_with_ties_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "_BLOCK_VECTORS", 17)
    rng = Random(0)
    quantizer = Quantizer(n_parts=3, n_entries=5, n_passes=3, scale=2)
    vectors = {n: [rng.randint(-6, 6) / 4 for _ in range(6)] for n in range(-100, 200)}
    invalid_vectors = [
        [value, *[0.0] * 5] for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_case_rows = [
        *enumerate([None, [], [1.0] * 3, *invalid_vectors], -200),
        (None, vectors[0]),
        (5, [-9.0] * 6),
    ]
    df = embeddings(
        spark, [*vectors.items(), (7, vectors[7]), *edge_case_rows]
    ).repartition(3)
    with settings(spark, LARGE_FLEET_SETTINGS):
        compressed = compress_vectors(df, quantizer)
        actual = collect_sorted_rows(compressed.codes), compressed.codebooks.tolist()
    assert actual == reference_quantize(vectors, quantizer)


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.5] * 8), (2, [-1000.25] * 8)]
    compressed = compress_vectors(embeddings(spark, rows), Quantizer(n_passes=1))
    assert collect_sorted_rows(compressed.decoded()) == rows


def test_saved_codec_encodes_new_vectors_with_nearest_centroids(spark, tmp_path):
    rng = Random(1)
    quantizer = Quantizer(n_parts=2, n_entries=4, n_passes=1, scale=4)
    rows = [(n, [rng.randint(-9, 9) / 4 for _ in range(4)]) for n in range(60)]
    trained_codec = compress_vectors(embeddings(spark, rows[:30]), quantizer)
    trained_codec.write(spark, f"{tmp_path}/codec")
    codec = Codec.read(spark, f"{tmp_path}/codec")
    codebooks = trained_codec.codebooks.tolist()
    expected_codes, expected_vectors = [], []
    for vec_id, vector in rows:
        scaled = [math.floor(4 * x) for x in vector]
        centroid_ids, errors = zip(*map(nearest, (scaled[:2], scaled[2:]), codebooks))
        expected_codes.append((vec_id, bytes(centroid_ids), sum(errors)))
        expected_vectors.append(
            (
                vec_id,
                [
                    x / 4
                    for codebook, i in zip(codebooks, centroid_ids)
                    for x in codebook[i]
                ],
            )
        )
    edge_case_rows = [(-1, None), (-2, [1.0] * 6), (-3, [math.nan] * 4), rows[40]]
    encoded = codec.encode(embeddings(spark, rows + edge_case_rows))
    assert collect_sorted_rows(encoded) == expected_codes
    null_codes = create_df(
        spark, "vec_id bigint, code binary, error bigint", [(-1, None, None)]
    )
    assert (
        collect_sorted_rows(codec.decode(encoded.union(null_codes))) == expected_vectors
    )


def test_sample_embeddings_with_null_labels(spark, tmp_path):
    sample = read_table(spark, sample_folder(), "embeddings").replace(3, None, "label")
    sample.write.parquet(f"{tmp_path}/embeddings.parquet")
    labels = dict(collect_sorted_rows(sample, "vec_id", "label"))
    codes, codebooks = reference_quantize(
        dict(collect_sorted_rows(sample, "vec_id", "embedding")), Quantizer()
    )
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        )
    )
    errors_by_label = {
        label: sum(row[2] for row in codes if labels[row[0]] == label)
        for label in labels.values()
    }
    assert collect_sorted_rows(compressed_embeddings(spark, str(tmp_path))) == [
        (vec_id, code.hex(), error, errors_by_label[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]


@pytest.mark.parametrize(
    "vector, problem", [([1e9] * 8, "too large"), ([1.0] * 9, "equal parts")]
)
def test_rejects_quantizer_settings_incompatible_with_vectors(spark, vector, problem):
    with pytest.raises(Exception, match=problem):
        compress_vectors(embeddings(spark, [(1, vector)]))


def test_no_valid_vectors_produces_empty_codec(spark):
    compressed = compress_vectors(embeddings(spark, [(1, None)]))
    assert compressed.codes.isEmpty()
    assert compressed.codebooks.size == 0
    with pytest.raises(ValueError, match="no entries"):
        compressed.encode(embeddings(spark, [(1, [1.0] * 8)]))
