"""Helpers for shuffling per-word records and processing large numbers of small groups.

One Spark row per word would be several times larger than the text itself. Instead, each task packs
the records for a bucket into a single row, Spark shuffles those rows, and NumPy processes one
bucket at a time. The bucket count scales with the corpus, so bucket size stays constant. Hot keys
that would skew a bucket are detected up front, and operators partition them by document instead.

With millions of buckets, packing would degrade to one row per record. Tasks therefore pack into a
bounded number of *spans* (bucket ranges), which later shuffles split down to single buckets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, xxhash64

from sunsieve.llm.arrays import (
    to_binary_array,
    columns_to_numpy,
    flatten_bytes,
    find_runs,
    mix64,
)
from sunsieve.llm.words import map_texts
from sunsieve.session import shuffle_partitions

PACKED_SCHEMA = "bucket bigint, planes binary, records binary, offsets binary"

_TEXT_BYTES_PER_BUCKET = 4 << 20
_DOC_SAMPLING_INTERVAL = 100
_MIN_SAMPLED_OCCURRENCES = 8
_FAN_OUT = 1024
# Hot keys excluded from the buckets: the top N by frequency, plus any others over the record limit.
_COMMONEST_KEYS = 1 << 16
_MAX_KEY_RECORDS = 1 << 22
_LEADING_BITS = 20
_RESULTS_PER_BATCH = 64
_RESULT_BYTES_PER_BATCH = 4 << 20
_RECORDS_PER_PACK_BATCH = 1 << 19


def estimate_bucket_count(texts: DataFrame, column: str = "text") -> int:
    """Estimate the buckets needed for one record per word, as a multiple of the partition count."""
    total_bytes = texts.agg(F.sum(octet_length(column))).first()[0] or 1
    n_partitions = shuffle_partitions(texts.sparkSession)
    return n_partitions * math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET / n_partitions)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _shuffle_spans(n_buckets: int) -> list[int]:
    """Return the span size, in buckets, for each shuffle stage."""
    spans = [1]
    while spans[0] * _FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * _FAN_OUT)
    return spans


def _pack_spans(records: np.ndarray, buckets: np.ndarray, span: int) -> pa.RecordBatch:
    """Pack records into one row per span.

    ``bucket`` is the span's first bucket, and ``offsets`` holds each record's offset from it.
    Records are stored as byte planes (all first bytes, then all second bytes, and so on), which
    compress well. All-zero planes are omitted, except for the first plane.
    """
    span_ids = buckets // span
    order = np.argsort(
        span_ids.astype(np.min_scalar_type(span_ids.max(initial=0))), kind="stable"
    )
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    planes = np.ascontiguousarray(record_bytes.T)
    plane_mask = planes.any(axis=1)
    plane_mask[0] = True
    planes = planes[plane_mask]
    starts, lengths = find_runs(span_ids[order])
    rows = [
        planes[:, start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    offsets = pa.nulls(len(rows), pa.binary())
    if span > 1:
        offsets = to_binary_array(
            lengths, (buckets[order] % span).astype(np.min_scalar_type(span))
        )
    return pa.record_batch(
        {
            "bucket": span_ids[order[starts]] * span,
            "planes": pa.repeat(plane_mask.tobytes(), len(rows)),
            "records": pa.array(rows, pa.binary()),
            "offsets": offsets,
        }
    )


def pack_records(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack records into ``PACKED_SCHEMA`` rows, bucketed by the hashes in ``partition_keys``."""
    buckets = (partition_keys % np.uint64(n_buckets)).view(np.int64)
    return _pack_spans(records, buckets, _shuffle_spans(n_buckets)[0])


def _unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    parts = []
    for mask_bytes, payload in zip(
        batch["planes"].to_pylist(), batch["records"].to_pylist()
    ):
        plane_mask = np.frombuffer(mask_bytes, bool)
        planes = np.frombuffer(payload, np.uint8).reshape(plane_mask.sum(), -1)
        parts.append(np.zeros((planes.shape[1], dtype.itemsize), np.uint8))
        parts[-1].T[plane_mask] = planes
    return np.concatenate(parts).view(dtype).ravel()


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each run of rows with equal keys, merging runs that cross batch boundaries."""

    def iter_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, length in zip(*find_runs(*columns)):
                yield [column[start] for column in columns], batch.slice(start, length)

    for _, group in groupby(iter_chunks(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])


def _split_spans(
    packed: DataFrame, dtype: np.dtype, n_buckets: int, span: int, next_span: int
) -> DataFrame:
    """Repack records into smaller spans. A large span can be spread over any number of tasks."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base_buckets = batch["bucket"].to_numpy()
            for start, length in zip(*find_runs(base_buckets)):
                rows = batch.slice(start, length)
                offsets = flatten_bytes(rows["offsets"])[0].view(
                    np.min_scalar_type(span)
                )
                yield _pack_spans(
                    _unpack_records(rows, dtype),
                    base_buckets[start] + offsets,
                    next_span,
                )

    n_partitions = shuffle_partitions(packed.sparkSession)
    salted_bucket = col("bucket") + pmod(xxhash64("records"), lit(span))
    partition_id = (salted_bucket / n_buckets * n_partitions % n_partitions).cast("int")
    partitioned = packed.repartitionById(n_partitions, partition_id)
    return partitioned.sortWithinPartitions("bucket").mapInArrow(repack, PACKED_SCHEMA)


def _map_buckets(
    packed: DataFrame,
    dtype: np.dtype,
    func: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
    schema: str,
    n_buckets: int,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            _unpack_records(rows, dtype) for rows in _iter_groups(batches, ["bucket"])
        )

    for span, next_span in pairwise(_shuffle_spans(n_buckets)):
        packed = _split_spans(packed, dtype, n_buckets, span, next_span)
    n_partitions = shuffle_partitions(packed.sparkSession)
    partitioned = packed.repartitionById(
        n_partitions, (col("bucket") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(map_partition, schema)


def apply_per_bucket(
    packed: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    n_buckets: int,
) -> DataFrame:
    """Shuffle ``PACKED_SCHEMA`` rows and apply ``func`` to the records of each bucket."""
    return _map_buckets(
        packed, dtype, lambda buckets: map(func, buckets), schema, n_buckets
    )


def apply_and_pack_by_doc(
    packed: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """Shuffle ``PACKED_SCHEMA`` rows, apply ``func`` per bucket and pack the results by ``doc_id``.

    Results from several buckets are packed together to avoid emitting one row for every pair of
    source and target buckets.
    """

    def pack_by_doc(results: list[np.ndarray]) -> pa.RecordBatch:
        records = np.concatenate(results)
        return pack_records(records, mix64(records["doc_id"]), n_buckets)

    def process_buckets(buckets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        results = []
        for records in buckets:
            results.append(func(records))
            if sum(map(len, results)) >= _RECORDS_PER_PACK_BATCH:
                yield pack_by_doc(results)
                results = []
        if results:
            yield pack_by_doc(results)

    return _map_buckets(packed, dtype, process_buckets, PACKED_SCHEMA, n_buckets)


def _rebatch(results: Iterator[pa.RecordBatch | None]) -> Iterator[pa.RecordBatch]:
    """Resize batches to a few megabytes each by merging small ones and splitting large ones."""
    buffer, buffered_bytes = [], 0
    for result in filter(None, results):
        row_bytes = max(1, result.nbytes // len(result))
        chunk_size = max(1, _RESULT_BYTES_PER_BATCH // row_bytes)
        for start in range(0, len(result), chunk_size):
            chunk = result.slice(start, chunk_size)
            is_full = buffered_bytes + row_bytes * len(chunk) > _RESULT_BYTES_PER_BATCH
            if buffer and (is_full or len(buffer) == _RESULTS_PER_BATCH):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += row_bytes * len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Group by non-null integer ``keys`` and apply ``func`` to each group.

    Groups must be bounded in size. Unlike ``applyInArrow``, this sends many groups to Python at
    once.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rebatch(map(func, _iter_groups(batches, keys)))
        pa.default_memory_pool().release_unused()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal, non-null keys is split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = find_runs(*columns_to_numpy(batch, *keys))[0][-1]
        if last_group_start and pending:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending, batch = [], batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, each sorted by ``order_by``.

    Like ``apply_per_group``, except that ``func`` receives many groups per call.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, align_batches_to_groups(batches, *keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )


class HotKeyCounts:
    """Counts of the key hashes that would skew a bucket, small enough to send with every task.

    Beyond a fixed number of keys, each entry represents millions of records, so the table stays
    under 100 MB for 100 TB of text.
    """

    def __init__(self, key_counts: DataFrame):
        table = (
            key_counts.orderBy(desc("count"), "key").limit(_COMMONEST_KEYS).toArrow()
        )
        if (
            len(table) == _COMMONEST_KEYS
            and table["count"][-1].as_py() > _MAX_KEY_RECORDS
        ):
            table = key_counts.filter(col("count") > _MAX_KEY_RECORDS).toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        self._keys = np.sort(keys)
        self._counts = table["count"].to_numpy()[np.argsort(keys)]

    def __len__(self) -> int:
        return len(self._keys)

    @cached_property
    def _occupied(self) -> np.ndarray:
        """Bitmap of the hot keys' leading bits, which lets most lookups skip the binary search."""
        bitmap = np.zeros(1 << _LEADING_BITS, bool)
        bitmap[self._keys >> np.uint64(64 - _LEADING_BITS)] = True
        return bitmap

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 if it is not a hot key."""
        prefixes = (keys >> np.uint64(64 - _LEADING_BITS)).view(np.int64)
        candidates = np.flatnonzero(self._occupied[prefixes])
        counts = np.zeros(len(keys), np.int64)
        indices = np.searchsorted(self._keys, keys[candidates]).clip(max=len(self) - 1)
        counts[candidates] = self._counts[indices] * (
            self._keys[indices] == keys[candidates]
        )
        return counts


def count_keys(
    texts: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return each ``key`` that ``key_func`` extracts from the texts, with its ``count``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(key_func(batch), return_counts=True)
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = map_texts(texts, count_batch, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def estimate_hot_keys(
    texts: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> HotKeyCounts:
    """Estimate hot key counts from a sample. They only affect partitioning, never results."""
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_DOC_SAMPLING_INTERVAL)) == 0)
    key_counts = count_keys(sample, key_func).filter(
        col("count") >= _MIN_SAMPLED_OCCURRENCES
    )
    return HotKeyCounts(
        key_counts.withColumn("count", col("count") * _DOC_SAMPLING_INTERVAL)
    )
