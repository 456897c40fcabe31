"""Detect near-duplicate embeddings by verifying candidate pairs that share a spherical cap.

Codes are processed in rounds. Each round shuffles its postings as packed records and only turns
those that may produce a link into rows, so vectors with no likely match are not shuffled again.

Each remaining vector is first compared with its leader, the smallest id it shares a cap with.
Vectors within half the threshold angle of the same leader form a ball, whose members are all linked
without further comparison. A large group of near-duplicates thus costs one comparison per vector.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sunsieve.llm.arrays import positions_within_runs, find_runs, mix64
from sunsieve.llm.cap_filters import (
    SMALL_FILTER_SIZE,
    POSTING_DTYPE,
    CapFilters,
    filter_ids,
    normalize_rows,
)
from sunsieve.llm.exchange import PACKED_SCHEMA, pack_records, apply_per_bucket
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.linking import DuplicateGroups, link_in_tiles, pairwise_overlaps
from sunsieve.operators.skew import Lookup
from sunsieve.session import (
    materialize,
    materialize_with_metric,
    materialize_with_shuffle_cleanup,
    shuffle_partitions,
)

# Shrinks a ball by more than the floating-point error, provided squared norms are in this range.
_EPSILON = 1e-9
_SAFE_SQUARED_NORM_RANGE = (1e-100, 1e100)
# One code's postings take about as much space as this many dimensions of every vector.
_DIMENSIONS_PER_CODE = 4
_MAX_CODES_PER_ROUND = 64
_POSTINGS_PER_BUCKET = 1 << 19


def _is_finite_nonzero(vector: Column) -> Column:
    min_val = array_min(vector)
    max_val = array_max(vector)
    inf = float("inf")
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (
        has_no_nulls
        & (min_val > -inf)
        & (max_val < inf)
        & ((min_val < 0) | (max_val > 0))
    )


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _route_postings(postings: np.ndarray) -> np.ndarray:
    """Return each posting's partition key, flagging overflow postings as ``crowded`` in place.

    Postings are partitioned by filter. ``SMALL_FILTER_SIZE + 1`` postings are enough to signal that
    a filter must be kept in full. Its remaining postings in this batch are partitioned by id, so
    even a filter that contains a third of all vectors does not skew any bucket.
    """
    partition_keys = filter_ids(postings)
    order = np.argsort(partition_keys, kind="stable")
    overflow = order[
        positions_within_runs(find_runs(partition_keys[order])[1]) > SMALL_FILTER_SIZE
    ]
    postings["crowded"][overflow] = True
    partition_keys[overflow] = mix64(postings["id"][overflow])
    return partition_keys


def _build_postings_for_codes(
    vectors: DataFrame, filters: CapFilters, codes: range
) -> DataFrame:
    """Return the (``id``, ``filter``) postings for these codes that may produce a match."""
    n_partitions = shuffle_partitions(vectors.sparkSession)
    n_postings = max(filters.postings_per_code * len(codes), 1)
    n_buckets = n_partitions * math.ceil(
        n_postings / _POSTINGS_PER_BUCKET / n_partitions
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                postings = filters.postings(
                    group["id"].to_numpy(), _to_embedding_matrix(group), codes
                )
                if len(postings):
                    partition_keys = _route_postings(postings)
                    yield pack_records(postings, partition_keys, n_buckets)

    def select_candidates(postings: np.ndarray) -> pa.RecordBatch:
        candidates = postings[filters.promising(postings)]
        return pa.record_batch(
            {
                "id": candidates["id"].copy(),
                "filter": filter_ids(candidates).view(np.int64),
            }
        )

    packed = vectors.select("id", "embedding").mapInArrow(
        generate_postings, PACKED_SCHEMA
    )
    return apply_per_bucket(
        packed, POSTING_DTYPE, select_candidates, "id bigint, filter bigint", n_buckets
    )


def _build_candidate_postings(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Build the candidate postings for all codes.

    Each round shuffles roughly as much data as the vectors themselves.
    """
    codes = range(filters.n_codes)
    codes_per_round = min(
        filters.dimensions // _DIMENSIONS_PER_CODE, _MAX_CODES_PER_ROUND
    )
    round_postings = [
        materialize_with_shuffle_cleanup(
            _build_postings_for_codes(
                vectors, filters, codes[start : start + codes_per_round]
            )
        )
        for start in codes[::codes_per_round]
    ]
    return reduce(DataFrame.union, round_postings).coalesce(
        shuffle_partitions(vectors.sparkSession)
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity of two vector columns, or null if numerically unreliable."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    sq_norms = dot(left_col, left_col), dot(right_col, right_col)
    is_safe = sq_norms[0].between(*_SAFE_SQUARED_NORM_RANGE) & sq_norms[1].between(
        *_SAFE_SQUARED_NORM_RANGE
    )
    return when(
        is_safe, try_divide(dot(left_col, right_col), sqrt(sq_norms[0] * sq_norms[1]))
    )


def _assign_balls(
    vectors: DataFrame, postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the vectors with shared ``filters``, setting ``ball`` to their ball's centre id."""
    filter_stats = postings.groupBy("filter").agg(
        count("*").alias("count"), F.min("id").alias("first")
    )
    shared_filters = (
        Lookup(filter_stats.filter("count > 1"), matches="count")
        .join(postings, ["filter"], spread_by="id")
        .groupBy("id")
        .agg(collect_list("filter").alias("filters"), F.min("first").alias("leader"))
    )
    candidates = materialize_with_shuffle_cleanup(
        vectors.join(shared_filters.hint("merge"), "id")
    )
    centres = candidates.select(
        col("id").alias("leader"), col("embedding").alias("centre")
    )
    leaders = Lookup(
        centres.join(candidates.groupBy("leader").count(), "leader"), matches="count"
    )
    is_in_ball = (
        _cosine_similarity("embedding", "centre")
        >= math.cos(math.acos(min_cosine) / 2) + _EPSILON
    )
    ball = when(is_in_ball, col("leader")).otherwise(col("id")).alias("ball")
    with_leaders = leaders.join(candidates, ["leader"], spread_by="id")
    return materialize(with_leaders.select(*vectors.columns, "filters", ball))


def _links_within_balls(assignments: DataFrame) -> DataFrame:
    size_aggs = count("*").alias("count"), F.sum("copies").alias("total")
    balls = Lookup(
        assignments.groupBy("ball").agg(*size_aggs).filter("count > 1"), matches="count"
    )
    members = balls.join(assignments, ["ball"], spread_by="id")
    return members.select("id", col("total") - col("copies"), "ball")


def _build_filter_members(assignments: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and ``filter``, for filters that contain multiple balls.

    ``earlier`` lists the vector's preceding filters, and ``core`` flags members of the filter's
    largest ball. Filters with identical sets of vectors are deduplicated.
    """
    postings = assignments.select("id", "ball", explode("filters").alias("filter"))
    multi_ball_filters = (
        postings.groupBy("filter", "ball")
        .agg(count("*").alias("size"), bit_xor(xxhash64("id")).alias("holders"))
        .groupBy("filter")
        .agg(
            F.sum("size").alias("count"),
            F.max(struct("size", "ball")).alias("largest"),
            bit_xor("holders").alias("holders"),
        )
        .filter("count > largest.size")
        .groupBy("holders", "count", "largest")
        .agg(F.min("filter").alias("filter"))
    )
    cap = struct(
        "filter",
        (col("ball") == col("largest.ball")).alias("core"),
        ceil(col("largest.size") / block_size).alias("core_blocks"),
        ceil((col("count") - col("largest.size")) / block_size).alias("rim_blocks"),
    )
    caps_by_id = (
        Lookup(multi_ball_filters, matches="count")
        .join(postings, ["filter"], spread_by="id")
        .groupBy("id")
        .agg(sort_array(collect_list(cap)).alias("caps"))
    )
    earlier_filters = F.slice("caps.filter", 1, col("rank")).alias("earlier")
    return (
        assignments.join(caps_by_id.hint("merge"), "id")
        .select("*", posexplode("caps").alias("rank", "cap"))
        .select(
            "id",
            "copies",
            "embedding",
            "ball",
            "cap.*",
            earlier_filters,
            lit(True).alias("home"),
        )
    )


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below the threshold are never linked. Each task compares two
    blocks of about ``block_size`` vectors at a time.

    Returns one row per ``vec_id``, even if the input has duplicate rows, with ``n_links`` (the
    number of other vectors linked to it), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it is that smallest id).

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked. Neither are vectors of different dimensions. Rows with a null id are dropped. If an id
    has multiple vectors, the greatest in sort order is used.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vector = col("embedding")
    is_valid = _is_finite_nonzero(vector)
    df = embeddings.select(col("vec_id").cast("long").alias("id"), vector)
    df = deduplicate_by_id(df, "id", "embedding")
    hashes = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    fingerprints = df.select("id", when(is_valid, hashes).alias("fingerprint"))
    duplicate_groups = DuplicateGroups(materialize(fingerprints))
    vectors, (n_vectors, dimensions) = materialize_with_metric(
        df.filter(is_valid).join(duplicate_groups.representatives, "id"),
        struct(count("*"), zeroifnull(F.max(size(vector)))),
    )
    filters = CapFilters(dimensions, n_vectors, min_cosine, recall, seed)
    assignments = _assign_balls(
        vectors, _build_candidate_postings(vectors, filters), min_cosine
    )

    def verify_pairs(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Flag similar pairs from different balls, each only in its first shared filter."""
        is_match = (
            normalize_rows(_to_embedding_matrix(left))
            @ normalize_rows(_to_embedding_matrix(right)).T
            >= min_cosine
        )
        is_match &= np.not_equal.outer(
            left["ball"].to_numpy(), right["ball"].to_numpy()
        )
        return (
            is_match & (pairwise_overlaps(left["earlier"], right["earlier"]) == 0)
            if is_match.any()
            else is_match
        )

    verified_links = link_in_tiles(
        _build_filter_members(assignments, block_size), "filter", verify_pairs
    )
    return duplicate_groups.resolve(
        verified_links.union(_links_within_balls(assignments))
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )
