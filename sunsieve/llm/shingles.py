"""A compact representation of word shingle sets that preserves exact intersection sizes.

A shingle unique to one document counts toward its set size but not toward any intersection.
Shingles with identical posting lists (the documents that contain them) always occur together. Each
set is therefore stored as a ``size`` and a ``profile``: one ``key`` per distinct posting list the
document appears in, with the number of shingles sharing that list as its ``weight``. Shingles and
posting lists are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    sort_array,
    struct,
)

from sunsieve.llm import exchange
from sunsieve.llm.arrays import (
    occurrence_counts,
    unique_mask,
    rolling_hashes,
    run_sums,
    find_runs,
    mix64,
    to_struct_list_array,
)
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.words import TokenizedTexts, map_texts, select_texts
from sunsieve.session import materialize_with_shuffle_cleanup

_POSTING_DTYPE = np.dtype([("shingle", "u8"), ("id", "i8")])
_ENTRY_SCHEMA = "frequency bigint, key bigint, weight bigint"
_SETS_SCHEMA = f"id bigint, size bigint, fingerprint binary, frequent array<struct<{_ENTRY_SCHEMA}>>"


def _hash_shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the row index of each hash."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    # Zero-pad between texts so that a text shorter than ``width`` still produces one shingle.
    padded_idx = np.arange(len(words.owners)) + words.owners * (width - 1)
    padded_hashes = np.zeros(len(padded_idx) + len(batch) * (width - 1), np.uint64)
    padded_hashes[padded_idx] = words.hashes()
    is_start = words.positions() <= np.maximum(words.counts - width, 0)[words.owners]
    hashes = rolling_hashes(padded_hashes, width)[padded_idx[is_start]]
    row_idx = words.owners[is_start]
    distinct_mask = unique_mask(hashes ^ mix64(row_idx))
    return hashes[distinct_mask], row_idx[distinct_mask]


def _shared_entries(postings: np.ndarray) -> pa.RecordBatch:
    """Build profile entries for a bucket's shingles that occur in multiple documents."""
    postings = postings.compress(occurrence_counts(postings["shingle"]) > 1)
    postings = postings.compress(
        unique_mask(postings["shingle"] ^ mix64(postings["id"]))
    )
    postings = postings.take(np.argsort(postings["shingle"]))
    doc_ids, (_, doc_freqs) = postings["id"], find_runs(postings["shingle"])
    keys = np.repeat(mix64(run_sums(mix64(doc_ids), doc_freqs)), doc_freqs)
    _, first_idx, weights = np.unique(
        keys ^ mix64(doc_ids), return_index=True, return_counts=True
    )
    entries = {
        "id": doc_ids[first_idx],
        "frequency": np.repeat(doc_freqs, doc_freqs)[first_idx],
        "key": keys[first_idx].view(np.int64),
        "weight": weights,
    }
    return pa.record_batch(entries).take(np.argsort(entries["id"]))


class ShingleSets:
    """The distinct ``width``-word shingles of each document, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    ``sizes`` has one row per ``id``, with the set's ``size`` and ``fingerprint`` (null if empty).
    """

    def __init__(self, docs: DataFrame, width: int):
        self._texts = deduplicate_by_id(select_texts(docs))
        self._width = width
        hot_keys = exchange.estimate_hot_keys(
            self._texts, lambda batch: _hash_shingles(batch, width)[0]
        )

        def summarize_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes, row_idx = _hash_shingles(batch, width)
            sizes = np.bincount(row_idx, minlength=len(batch))
            hot_counts = hot_keys.of(hashes)
            hash_sums = np.column_stack(
                [run_sums(values, sizes) for values in (hashes, mix64(hashes))]
            )
            hot_idx = np.flatnonzero(hot_counts)
            columns = {
                "id": batch["doc_id"],
                "size": sizes,
                "fingerprint": pa.array(
                    list(map(bytes, hash_sums)), pa.binary(), mask=sizes == 0
                ),
                "frequent": to_struct_list_array(
                    np.bincount(row_idx[hot_idx], minlength=len(batch)),
                    frequency=hot_counts[hot_idx],
                    key=hashes[hot_idx].view(np.int64),
                    weight=np.ones_like(hot_idx),
                ),
            }
            return pa.record_batch(columns)

        summaries = map_texts(self._texts, summarize_sets, _SETS_SCHEMA)
        self._frequent = hot_keys
        self._sets = materialize_with_shuffle_cleanup(summaries)
        self.sizes = self._sets.drop("frequent")

    def profiles(self, selected_docs: DataFrame) -> DataFrame:
        """Join ``size`` and ``profile`` (sorted rarest key first) to ``selected_docs`` on ``id``.

        Postings for frequent shingles are never shuffled; each such shingle gets its own key.
        """
        width = self._width
        hot_keys = self._frequent
        n_buckets = exchange.estimate_bucket_count(self._texts)

        def pack_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes, row_idx = _hash_shingles(batch, width)
            is_rare = hot_keys.of(hashes) == 0
            doc_ids = batch["doc_id"].to_numpy()[row_idx[is_rare]]
            postings = exchange.make_records(
                _POSTING_DTYPE, shingle=hashes[is_rare], id=doc_ids
            )
            return exchange.pack_records(postings, postings["shingle"], n_buckets)

        postings = map_texts(self._texts, pack_postings, exchange.PACKED_SCHEMA)
        schema = f"id bigint, {_ENTRY_SCHEMA}"
        rare_entries = (
            exchange.apply_per_bucket(
                postings, _POSTING_DTYPE, _shared_entries, schema, n_buckets
            )
            .repartition("id")
            .groupBy("id", "frequency", "key")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("id")
            .agg(collect_list(struct("frequency", "key", "weight")).alias("rare"))
        )
        profile = sort_array(concat(coalesce("rare", array()), "frequent"))
        return (
            selected_docs.join(self._sets.hint("merge"), "id")
            .join(rare_entries.hint("merge"), "id", "left")
            .select(*selected_docs.columns, "size", profile.alias("profile"))
        )
