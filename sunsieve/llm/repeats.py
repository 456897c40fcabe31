"""Remove passages that repeat earlier text word for word, using fixed-size blocks as anchors.

Each text is split into anchor blocks of half a window. A repeated window always contains a full
anchor from its earlier occurrence, so probing the anchors with the block at every word offset finds
all repeats. Both sides of each hit are then extended to all surrounding windows. These are matched
by hash rather than pairwise, so the cost is linear in the number of copies of a passage.
Overlapping or adjacent matching windows are merged into maximal spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    zip_with,
)

from sunsieve.llm import exchange
from sunsieve.llm.arrays import (
    occurrence_counts,
    is_run_start,
    positions_within_runs,
    rolling_hashes,
    find_runs,
    mix64,
    to_struct_list_array,
)
from sunsieve.llm.identity import resolve_text_conflicts
from sunsieve.llm.words import (
    SPACE_PATTERN,
    WORD_PATTERN,
    TokenizedTexts,
    map_texts,
    select_texts,
)
from sunsieve.operators.skew import join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup

# ``settled`` marks records known to match before the shuffle. Probe keys are only 32 bits, since a
# false positive just costs an extension. Window keys are supplemented by a second, partitioning hash.
_PROBE_DTYPE = np.dtype(
    [("key", "u4"), ("start", "i4"), ("doc_id", "i8"), ("settled", "?")]
)
_WINDOW_DTYPE = np.dtype(
    [("key", "u8"), ("start", "i4"), ("doc_id", "i8"), ("settled", "?")]
)
_POSITION_DTYPE = np.dtype([("start", "i4"), ("doc_id", "i8")])
_SPANS_SCHEMA = "doc_id bigint, spans array<struct<start: int, end: int>>"


def _sort_duplicate_records(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the non-``settled`` records that have duplicate keys by key, ``doc_id`` and ``start``.

    Return the sorted record indices, plus the start and length of each run of equal keys.
    """
    pending_idx = np.flatnonzero(~records["settled"])
    duplicate_idx = pending_idx[occurrence_counts(records["key"][pending_idx]) > 1]
    order = duplicate_idx[
        np.lexsort(
            [records[name][duplicate_idx] for name in ("start", "doc_id", "key")]
        )
    ]
    return order, *find_runs(records["key"][order])


def _is_probe_hit(probes: np.ndarray, block_size: int) -> np.ndarray:
    """Flag probes that match an earlier anchor, and anchors that match a later probe."""
    order, run_starts, run_lengths = _sort_duplicate_records(probes)
    is_anchor = probes["start"][order] % block_size == 0
    anchors_before = np.cumsum(is_anchor) - is_anchor
    has_earlier_anchor = anchors_before > np.repeat(
        anchors_before[run_starts], run_lengths
    )
    has_later_probe = positions_within_runs(run_lengths) < np.repeat(
        run_lengths - 1, run_lengths
    )
    is_hit = probes["settled"].copy()
    is_hit[order] = has_earlier_anchor | (is_anchor & has_later_probe)
    return is_hit


def _is_repeated_window(windows: np.ndarray) -> np.ndarray:
    """Flag windows that duplicate a window at an earlier position."""
    order, run_starts, run_lengths = _sort_duplicate_records(windows)
    position_ids = np.cumsum(
        is_run_start(windows["doc_id"][order], windows["start"][order])
    )
    is_repeat = windows["settled"].copy()
    is_repeat[order] = position_ids > np.repeat(position_ids[run_starts], run_lengths)
    return is_repeat


def _pack_for_matching(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack records for the shuffle. Known matches need no co-location and are bucketed by document."""
    is_known_match = records["settled"]
    partition_keys[is_known_match] = mix64(records["doc_id"][is_known_match])
    return exchange.pack_records(records, partition_keys, n_buckets)


def _places(records: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return exchange.make_records(
        _POSITION_DTYPE, **{name: records[name][mask] for name in _POSITION_DTYPE.names}
    )


def _expand_to_spans(
    positions: DataFrame, before: int, length: int, n_buckets: int
) -> DataFrame:
    """Expand each position to ``length`` words from ``start - before`` and merge per document."""

    def merge_spans(records: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((records["start"], records["doc_id"]))
        doc_ids = records["doc_id"][order]
        starts = records["start"][order] - before
        run_starts, run_lengths = find_runs(
            doc_ids, np.cumsum(np.diff(starts, prepend=0) > length)
        )
        doc_offsets, spans_per_doc = find_runs(doc_ids[run_starts])
        spans = to_struct_list_array(
            spans_per_doc,
            start=np.maximum(starts[run_starts], 0),
            end=starts[run_starts + run_lengths - 1] + length,
        )
        return pa.record_batch(
            {"doc_id": doc_ids[run_starts[doc_offsets]], "spans": spans}
        )

    return materialize_with_shuffle_cleanup(
        exchange.apply_per_bucket(
            positions, _POSITION_DTYPE, merge_spans, _SPANS_SCHEMA, n_buckets
        )
    )


def _probe_anchors(texts: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Return each document's ``spans`` of candidate window start positions around its anchor hits."""
    block_size = (window + 1) // 2

    def hash_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts(batch["text"])
        positions = words.positions()
        last_starts = np.where(words.counts >= window, words.counts - block_size, -1)
        is_valid = positions <= last_starts[words.owners]
        return (
            rolling_hashes(words.hashes(), block_size)[is_valid],
            words.owners[is_valid],
            positions[is_valid],
        )

    hot_keys = exchange.estimate_hot_keys(texts, lambda batch: hash_blocks(batch)[0])

    def pack_probes(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, row_idx, starts = hash_blocks(batch)
        probes = exchange.make_records(
            _PROBE_DTYPE,
            key=hashes.astype(np.uint32),
            start=starts,
            doc_id=batch["doc_id"].to_numpy()[row_idx],
            settled=hot_keys.of(hashes) > 0,
        )
        return _pack_for_matching(probes, hashes >> np.uint64(32), n_buckets)

    hits = exchange.apply_and_pack_by_doc(
        map_texts(texts, pack_probes, exchange.PACKED_SCHEMA),
        _PROBE_DTYPE,
        lambda probes: _places(probes, _is_probe_hit(probes, block_size)),
        n_buckets,
    )
    return _expand_to_spans(
        hits, before=block_size - 1, length=block_size, n_buckets=n_buckets
    )


def _extend_hits(batch: pa.RecordBatch, window: int, n_buckets: int) -> pa.RecordBatch:
    """Hash and pack the full windows starting in ``spans``, marking in-batch repeats ``settled``."""
    words = TokenizedTexts(batch["text"])
    span_row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["spans"])
    )
    span_starts, span_ends = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    n_windows = np.maximum(
        np.minimum(span_ends, words.counts[span_row_idx] - window + 1) - span_starts, 0
    )
    row_idx = np.repeat(span_row_idx, n_windows)
    starts = np.repeat(span_starts, n_windows) + positions_within_runs(n_windows)
    word_idx = (np.cumsum(words.counts) - words.counts)[row_idx] + starts
    hashes = words.hashes()
    windows = exchange.make_records(
        _WINDOW_DTYPE,
        key=rolling_hashes(hashes, window)[word_idx],
        start=starts,
        doc_id=batch["doc_id"].to_numpy()[row_idx],
    )
    windows["settled"] = _is_repeated_window(windows)
    return _pack_for_matching(
        windows, rolling_hashes(mix64(hashes), window)[word_idx], n_buckets
    )


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``doc_id`` and the maximal repeated ``spans`` for each document that has repeats.

    A word is repeated if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a lower id or at a lower offset in the same document. Spans are zero-based
    word offsets with an exclusive ``end``. Null texts and texts shorter than a window have no
    spans, and duplicate rows do not count as repeats of each other.
    """
    texts = select_texts(docs)
    n_buckets = exchange.estimate_bucket_count(texts)
    hits = _probe_anchors(texts, window, n_buckets)
    candidate_texts = join_lookup(texts, hits, ["doc_id"], spread_by="doc_id")
    repeat_positions = exchange.apply_and_pack_by_doc(
        map_texts(
            candidate_texts,
            lambda batch: _extend_hits(batch, window, n_buckets),
            exchange.PACKED_SCHEMA,
        ),
        _WINDOW_DTYPE,
        lambda windows: _places(windows, _is_repeated_window(windows)),
        n_buckets,
    )
    return _expand_to_spans(
        repeat_positions, before=0, length=window, n_buckets=n_buckets
    )


def _remove_spans(text_col: str, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(parts), "")

    # The single-element array makes Spark tokenize each text once rather than once per span.
    words = array(
        regexp_extract_all(text_col, lit(rf"\G{SPACE_PATTERN}*+{WORD_PATTERN}"), 0)
    )
    return regexp_replace(
        transform(words, concat_remaining_words)[0], rf"\A{SPACE_PATTERN}+", ""
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document.

    All columns are preserved, and ``removed_spans`` is added or overwritten. Modified texts are
    trimmed; otherwise each remaining word keeps its leading whitespace. Texts without repeats,
    including nulls, are unchanged. Duplicate rows are cleaned identically. Rows with a null id are
    dropped, and rows that share an id get the same text (see ``resolve_text_conflicts``).
    """
    docs = resolve_text_conflicts(docs.drop("removed_spans"))
    spans = col("removed_spans")
    repeats = find_repeats(docs, window).withColumnRenamed("spans", "removed_spans")
    cleaned_text = when(spans.isNotNull(), _remove_spans("text", spans)).otherwise(
        col("text")
    )
    return join_lookup(
        docs, repeats, ["doc_id"], "left", spread_by="doc_id"
    ).withColumns({"text": cleaned_text, "removed_spans": coalesce(spans, array())})
