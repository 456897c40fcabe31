"""Remove repeated byte strings by ranking the corpus's suffixes with prefix doubling.

A position's rank is the location of the first occurrence of its prefix in the corpus. Each round
sorts positions by their own rank and the rank one prefix length ahead, which ranks prefixes twice
as long. Positions are dropped once their rank is unique. Those still tied when the prefix length
reaches the threshold are the start of a repeat.

One row per byte would be many times the size of the corpus, so two optimizations limit row counts:

- Consecutive positions usually have consecutive ranks and are run-length encoded as one *run*.
- Doubling starts from seed prefixes of a few dozen bytes, after filtering out positions whose
  unique anchor proves that they are not part of a repeat.

Hashes are only used to co-locate runs. Prefixes are compared by their bytes, and pairs by rank.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from sunsieve.llm import exchange
from sunsieve.llm.arrays import (
    to_binary_array,
    columns_to_numpy,
    flatten_bytes,
    occurrence_counts,
    unique_mask,
    is_run_start,
    concat_ranges,
    positions_within_runs,
    run_sums,
    find_runs,
    mix64,
    to_struct_list_array,
)
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.minimizers import iter_anchored_runs
from sunsieve.llm.words import select_texts
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup

# A run is ``count`` consecutive positions from ``start``.
_RUN_SCHEMA = "doc_id bigint, start bigint, count bigint"
_RANK_SCHEMA = f"{_RUN_SCHEMA}, rank_doc bigint, rank_start bigint"
_RANK_DTYPE = np.dtype(
    [(column.split()[0], "i8") for column in _RANK_SCHEMA.split(",")]
)
# Runs can contain equal rank pairs only if they match on these columns: the documents of both
# ranks, the distance between the ranks, and the cell (fixed-size rank range) of the first rank.
_DIAGONAL_COLUMNS = ("rank_doc", "next_doc", "gap", "cell")
_RANKS_PER_CELL = 256
# Groups above this position count are salted. Each run adds a fixed overhead to the count.
_GROUP_POSITIONS, _POSITIONS_PER_RUN = 1 << 17, 32
# Group sizes are estimated from a 1-in-N row sample, with a cap on the positions per row.
_ROWS_PER_SAMPLED_ROW = 16
_STRETCH_POSITIONS = 4096


@dataclass(frozen=True)
class _PrefixShuffleSpec:
    """Defines how prefixes of a given length are encoded and shuffled.

    ``cut`` splits batches into runs, each with a ``content`` and a ``group`` key shared by any runs
    that can tie. Prefixes are identified by ``content`` together with the ``order`` columns, which
    are the sort keys within a group. ``content_at_offset`` is the content of a single position.
    ``names_of`` maps each position in a batch of sorted runs to a small integer id, with equal
    prefixes getting the same id.
    """

    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    order: tuple[str, ...]
    content_type: str
    content_at_offset: Column
    names_of: Callable[[pa.RecordBatch], np.ndarray]

    @property
    def schema(self) -> str:
        keys = (f"{name} bigint" for name in ("group", *self.order))
        return ", ".join([_RUN_SCHEMA, *keys, f"content {self.content_type}"])


def _merge_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the ``length``-byte strings starting in ``runs`` into maximal ``spans`` per document."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, starts, counts = columns_to_numpy(batch, "doc_id", "start", "count")
        ends = starts + counts + length - 1
        first_idx, n_runs = find_runs(doc_ids, np.cumsum(starts > np.roll(ends, 1)))
        doc_offsets, n_spans = find_runs(doc_ids[first_idx])
        spans = to_struct_list_array(
            n_spans, start=starts[first_idx], end=ends[first_idx + n_runs - 1]
        )
        return pa.record_batch(
            {"doc_id": doc_ids[first_idx[doc_offsets]], "spans": spans}
        )

    schema = "doc_id bigint, spans array<struct<start: bigint, end: bigint>>"
    projected = runs.select("doc_id", "start", "count")
    merged = exchange.map_sorted_groups(
        projected, ["doc_id"], ["start"], merge_batch, schema
    )
    return materialize_with_shuffle_cleanup(merged)


def _bytes_between(start: Column, end: Column) -> Column:
    return substr(col("bytes"), (start + 1).cast("int"), (end - start).cast("int"))


def _extract_candidate_segments(
    texts: DataFrame, min_bytes: int, length: int
) -> DataFrame:
    """Return the ``start`` and ``content`` of segments covered by strings with a repeated anchor.

    Consecutive segments overlap so that each ``length``-byte prefix lies in exactly one of them.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := list(
                iter_anchored_runs(batch["text"], min_bytes, (min_bytes + 1) // 2)
            ):
                row_idx, starts, counts, anchors = map(np.concatenate, zip(*chunks))
                columns = {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "count": counts,
                    "anchor": pa.array(anchors, mask=~unique_mask(anchors)),
                    "seen": occurrence_counts(anchors) > 1,
                }
                yield pa.record_batch(columns)

    # Only one run per anchor in each batch is partitioned by anchor; the rest are known duplicates.
    partition_key = coalesce("anchor", xxhash64("doc_id", "start"))
    candidate_runs = (
        texts.mapInArrow(extract_anchors, f"{_RUN_SCHEMA}, anchor bigint, seen boolean")
        .withColumn("anchor", partition_key)
        .withColumn("holders", count("*").over(Window.partitionBy("anchor")))
        .filter("seen OR holders > 1")
    )

    def split_span(span: Column) -> Column:
        def build_segment(start: Column) -> Column:
            end = least(span["end"], start + (_STRETCH_POSITIONS + length - 1))
            return struct(
                start.alias("start"), _bytes_between(start, end).alias("content")
            )

        starts = sequence(span["start"], span["end"] - length, lit(_STRETCH_POSITIONS))
        return transform(starts, build_segment)

    return materialize_with_shuffle_cleanup(
        join_lookup(
            texts,
            _merge_spans(candidate_runs, min_bytes),
            ["doc_id"],
            spread_by="doc_id",
        )
        .select(
            "doc_id", "spans", explode(array(col("text").cast("binary"))).alias("bytes")
        )
        .select("doc_id", inline(flatten(transform("spans", split_span))))
    )


def _rerank(batch: pa.RecordBatch, prefix_ids: np.ndarray) -> np.ndarray:
    """Compute ranks for the positions in a batch of sorted runs whose prefix id is not unique."""
    doc_ids, starts, counts, is_witness = columns_to_numpy(
        batch, "doc_id", "start", "count", "is_witness"
    )
    row_idx = np.repeat(np.arange(len(batch), dtype=np.int32), counts)
    positions = np.arange(len(prefix_ids), dtype=np.int32)
    first_positions = np.full(prefix_ids.max() + 1, len(prefix_ids), np.int32)
    np.minimum.at(first_positions, prefix_ids, positions)
    ranks = first_positions[prefix_ids]
    is_tied = (np.bincount(prefix_ids) > 1)[prefix_ids]
    run_starts, run_lengths = find_runs(
        row_idx, row_idx[ranks], ranks - positions, is_tied
    )
    run_rows = row_idx[run_starts]
    rank_rows = row_idx[ranks[run_starts]]
    shifts = starts + counts - counts.cumsum()
    ranked = exchange.make_records(
        _RANK_DTYPE,
        doc_id=doc_ids[run_rows],
        start=run_starts + shifts[run_rows],
        count=run_lengths,
        rank_doc=doc_ids[rank_rows],
        rank_start=ranks[run_starts] + shifts[rank_rows],
    )
    return ranked.compress(is_tied[run_starts] & ~is_witness[run_rows])


def _merge_rank_runs(ranks: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent runs with consecutive ranks. Expects all runs of each document."""
    doc_codes = (
        pa.array(ranks["doc_id"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    ranks = ranks.take(np.argsort(doc_codes << 32 | ranks["start"]))
    gaps = ranks["start"] + ranks["count"] - ranks["count"].cumsum()
    distances = ranks["rank_start"] - ranks["start"]
    first_idx, n_runs = find_runs(ranks["doc_id"], gaps, ranks["rank_doc"], distances)
    merged = {name: ranks[name][first_idx] for name in _RANK_DTYPE.names}
    return pa.record_batch(merged | {"count": run_sums(ranks["count"], n_runs)})


def _find_cross_salt_representatives(
    skewed_runs: DataFrame, spec: _PrefixShuffleSpec
) -> DataFrame:
    """For each prefix found in multiple salts of a group, replicate its first position to them."""
    get_prefix_ids = spec.names_of
    prefix_cols = ["group", *spec.order, "content"]

    def select_first_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        prefix_ids = get_prefix_ids(batch)
        counts = batch["count"].to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), counts)
        salt_ids = np.cumsum(is_run_start(*columns_to_numpy(batch, "group", "salt")))
        _, first_idx = np.unique(
            salt_ids[row_idx] * (prefix_ids.max() + 1) + prefix_ids, return_index=True
        )
        offsets = pa.array(positions_within_runs(counts)[first_idx], pa.int32())
        return batch.take(row_idx[first_idx]).append_column("offset", offsets)

    first_runs = _map_sorted_prefixes(
        skewed_runs,
        spec,
        select_first_occurrences,
        f"{spec.schema}, salt bigint, offset int",
    )
    first_position = struct("doc_id", (col("start") + col("offset")).alias("start"))
    first_per_salt = materialize_with_shuffle_cleanup(
        first_runs.withColumn("content", spec.content_at_offset).select(
            *prefix_cols, col("salt").alias("holder"), first_position.alias("first")
        )
    )
    first_per_prefix = first_per_salt.groupBy(*prefix_cols).agg(
        F.min("first").alias("first"), count("*").alias("holders")
    )
    return (
        Lookup(first_per_prefix.filter("holders > 1"), matches="holders")
        .join(first_per_salt.drop("first"), prefix_cols, spread_by="holder")
        .select(*prefix_cols, col("holder").alias("salt"), "first.*")
        .withColumns({"count": lit(1), "is_witness": lit(True)})
    )


def _map_sorted_prefixes(
    runs: DataFrame, spec: _PrefixShuffleSpec, func: Callable, schema: str
) -> DataFrame:
    sort_cols = [*spec.order, "doc_id", "start"]
    return exchange.map_sorted_groups(runs, ["group", "salt"], sort_cols, func, schema)


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.filter(pmod(F.hash("doc_id", "start"), lit(_ROWS_PER_SAMPLED_ROW)) == 0)


def _rank_prefixes(
    source: DataFrame, spec: _PrefixShuffleSpec, sample: DataFrame, n_buckets: int
) -> DataFrame:
    """Split ``source`` into runs, sort them, and rank the tied positions.

    Skewed groups are detected from a ``sample`` of the runs and salted. Each salt receives the first
    occurrence of every prefix it shares with other salts. The output is co-located by document.
    """
    split_into_runs = spec.cut
    get_prefix_ids = spec.names_of
    estimated_size = F.sum(col("count") + _POSITIONS_PER_RUN) * _ROWS_PER_SAMPLED_ROW
    group_sizes = sample.groupBy("group").agg(estimated_size).toDF("key", "count")
    hot_keys = exchange.HotKeyCounts(
        group_sizes.filter(col("count") > _GROUP_POSITIONS)
    )

    def build_salted_runs(min_salts: int) -> DataFrame:
        def assign_salts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_into_runs(batches):
                doc_ids, starts, groups = columns_to_numpy(
                    batch, "doc_id", "start", "group"
                )
                n_salts = hot_keys.of(groups.view(np.uint64)) // _GROUP_POSITIONS + 1
                salts = (
                    mix64(mix64(doc_ids).view(np.int64) + starts).view(np.int64)
                    % n_salts
                )
                yield batch.append_column("salt", pa.array(salts)).filter(
                    n_salts >= min_salts
                )

        return source.mapInArrow(assign_salts, f"{spec.schema}, salt bigint")

    def rerank(batch: pa.RecordBatch) -> pa.RecordBatch:
        ranks = _rerank(batch, get_prefix_ids(batch))
        return exchange.pack_records(ranks, mix64(ranks["doc_id"]), n_buckets)

    runs = build_salted_runs(min_salts=1).withColumn("is_witness", lit(False))
    if hot_keys:
        runs = runs.unionByName(
            _find_cross_salt_representatives(build_salted_runs(min_salts=2), spec)
        )
    packed = _map_sorted_prefixes(runs, spec, rerank, exchange.PACKED_SCHEMA)
    return materialize_with_shuffle_cleanup(
        exchange.apply_per_bucket(
            packed, _RANK_DTYPE, _merge_rank_runs, _RANK_SCHEMA, n_buckets
        )
    )


def _compute_seed_ranks(segments: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Rank the positions in ``segments`` by their ``length``-byte prefix."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            doc_ids, starts = columns_to_numpy(batch, "doc_id", "start")
            windows = sliding_window_view(np.pad(data, (0, 2 * length)), 2 * length)
            for runs in iter_anchored_runs(batch["content"], length, (length + 2) // 3):
                sizes = runs.count + length - 1
                content_mask = np.arange(2 * length) < sizes[:, None]
                columns = {
                    "doc_id": doc_ids[runs.row],
                    "start": starts[runs.row] + runs.start,
                    "count": runs.count,
                    "group": mix64(runs.anchor).view(np.int64),
                    "content": to_binary_array(
                        sizes, windows[offsets[runs.row] + runs.start][content_mask]
                    ),
                }
                yield pa.record_batch(columns)

    def get_prefix_ids(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(batch["content"])
        prefixes = sliding_window_view(data, length)[
            concat_ranges(offsets[:-1], batch["count"].to_numpy())
        ]
        strings = to_binary_array(np.full(len(prefixes), length), prefixes.ravel())
        return strings.dictionary_encode().indices.to_numpy()

    prefix_at_offset = substr(col("content"), col("offset") + 1, lit(length))
    spec = _PrefixShuffleSpec(
        split_into_runs, (), "binary", prefix_at_offset, get_prefix_ids
    )
    return _rank_prefixes(
        segments,
        spec,
        _sample_rows(segments).mapInArrow(split_into_runs, spec.schema),
        n_buckets,
    )


def _pair_ranks(batch: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    """Pair each rank with the one ``offset`` bytes ahead if both are tied. Expects whole documents."""
    doc_ids, starts, counts, rank_docs, rank_starts = columns_to_numpy(
        batch, *batch.column_names
    )
    # Give documents widely spaced global offsets so that no pair crosses a document boundary.
    global_starts = np.cumsum(is_run_start(doc_ids)) * (1 << 33) + starts
    global_ends = global_starts + counts
    bounds = np.sort(
        np.concatenate(
            [global_starts, global_ends, global_starts - offset, global_ends - offset]
        )
    )
    bounds = bounds[is_run_start(bounds) & (bounds >= global_starts[0])]
    left_idx, right_idx = (
        np.searchsorted(global_starts, bounds + step, side="right") - 1
        for step in (0, offset)
    )
    valid_idx = np.flatnonzero(
        (bounds < global_ends[left_idx]) & (bounds + offset < global_ends[right_idx])
    )
    left_idx = left_idx[valid_idx]
    right_idx = right_idx[valid_idx]
    lengths = np.diff(bounds)[valid_idx]
    left_ranks = rank_starts[left_idx] + bounds[valid_idx] - global_starts[left_idx]
    right_ranks = (
        rank_starts[right_idx] + bounds[valid_idx] + offset - global_starts[right_idx]
    )

    n_cells = (
        (left_ranks + lengths - 1) // _RANKS_PER_CELL
        - left_ranks // _RANKS_PER_CELL
        + 1
    )
    pair_idx = np.repeat(np.arange(len(left_ranks)), n_cells)
    cells = concat_ranges(left_ranks // _RANKS_PER_CELL, n_cells)
    min_ranks = np.maximum(left_ranks[pair_idx], cells * _RANKS_PER_CELL)
    diagonal_keys = (
        rank_docs[left_idx][pair_idx],
        rank_docs[right_idx][pair_idx],
        (right_ranks - left_ranks)[pair_idx],
        cells,
    )
    groups = reduce(lambda acc, key: mix64(acc + key).view(np.int64), diagonal_keys, 0)
    pairs = {
        "doc_id": doc_ids[left_idx][pair_idx],
        "start": (starts - rank_starts)[left_idx][pair_idx] + min_ranks,
        "count": np.minimum(
            (left_ranks + lengths)[pair_idx], (cells + 1) * _RANKS_PER_CELL
        )
        - min_ranks,
        "group": groups,
        **dict(zip(_DIAGONAL_COLUMNS, diagonal_keys)),
        "content": min_ranks % _RANKS_PER_CELL,
    }
    return pa.record_batch(pairs)


def _extend_prefix_ranks(ranks: DataFrame, offset: int, n_buckets: int) -> DataFrame:
    """Compute the ranks of prefixes extended by ``offset`` bytes."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pair_ranks(batch, offset)
            for batch in exchange.align_batches_to_groups(batches, "doc_id")
        )

    def get_prefix_ids(batch: pa.RecordBatch) -> np.ndarray:
        diagonal_ids = (
            np.cumsum(is_run_start(*columns_to_numpy(batch, *_DIAGONAL_COLUMNS))) - 1
        )
        cell_offsets, counts = columns_to_numpy(batch, "content", "count")
        return concat_ranges(diagonal_ids * _RANKS_PER_CELL + cell_offsets, counts)

    spec = _PrefixShuffleSpec(
        split_into_runs,
        _DIAGONAL_COLUMNS,
        "bigint",
        col("content") + col("offset"),
        get_prefix_ids,
    )
    return _rank_prefixes(
        ranks,
        spec,
        _sample_rows(ranks.mapInArrow(split_into_runs, spec.schema)),
        n_buckets,
    )


def _rank_tied_suffixes(texts: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("Prefixes must have at least one byte")
    length = min(seed_bytes, min_bytes)
    segments = _extract_candidate_segments(texts, min_bytes, length)
    n_buckets = exchange.estimate_bucket_count(segments, "content")
    ranks = _compute_seed_ranks(segments, length, n_buckets)
    while length < min_bytes and not ranks.isEmpty():
        offset = min(length, min_bytes - length)
        ranks = _extend_prefix_ranks(ranks, offset, n_buckets)
        length = length + offset
    return ranks


def suffix_ranks(
    docs: DataFrame, min_bytes: int = 400, seed_bytes: int = 50
) -> DataFrame:
    """Return the start positions and ranks of all repeated substrings of ``min_bytes`` bytes.

    Each row represents ``count`` consecutive positions from byte ``start`` of ``doc_id``. Their
    substrings first occur at the corresponding positions from ``rank_start`` in ``rank_doc``, which
    may be the same location. ``seed_bytes`` sets the initial prefix length for doubling and does
    not affect the ranks.
    """
    return _rank_tied_suffixes(
        deduplicate_by_id(select_texts(docs)), min_bytes, seed_bytes
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    seed_bytes: int = 50,
    keep_first: bool = False,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8. All occurrences are removed, including the first and overlapping
    ones, and no match crosses a document boundary. All columns are preserved, and two are added or
    overwritten: ``removed_spans`` holds the maximal removed byte ranges as ``[start, end)``, and
    ``kept_bytes`` holds the remaining bytes. In ``text``, partially removed characters become U+FFFD.

    With ``keep_first``, a substring is removed only if it also occurs earlier, ordered by id and
    then position. The first copy is retained, except for bytes that a later occurrence overlaps.

    Null texts and texts shorter than ``min_bytes`` are unchanged. Texts of any length are hashed in
    chunks. Rows with a null id are dropped and the rest are deduplicated (see
    ``deduplicate_by_id``), so duplicate rows do not count as repeats of each other.
    """
    docs = deduplicate_by_id(docs.drop("removed_spans", "kept_bytes"))
    repeated_runs = _rank_tied_suffixes(select_texts(docs), min_bytes, seed_bytes)
    if keep_first:
        repeated_runs = repeated_runs.filter(
            "doc_id != rank_doc OR start != rank_start"
        )
    spans = _merge_spans(repeated_runs, min_bytes)
    rows = docs.select("doc_id", struct("*").alias("row"))
    parts = zip_with(
        array_prepend(col("spans.end"), lit(0).cast("long")),
        array_append(col("spans.start"), F.length("bytes").cast("long")),
        lambda start, end: _bytes_between(start, end).cast("string"),
    )
    cleaned_text = array_join(transform("parts", make_valid_utf8), "")
    return (
        join_lookup(rows, spans, ["doc_id"], "left", spread_by="doc_id")
        # The explode makes Spark copy each text's bytes once rather than once per span.
        .select(
            "row",
            "spans",
            explode(array(col("row.text").cast("binary"))).alias("bytes"),
        )
        .withColumn("parts", parts)
        .select(
            col("row")
            .withField("text", coalesce(cleaned_text, "row.text"))
            .alias("row"),
            coalesce("spans", array()).alias("removed_spans"),
            coalesce(array_join("parts", "").cast("binary"), "bytes").alias(
                "kept_bytes"
            ),
        )
        .select("row.*", "removed_spans", "kept_bytes")
    )
