"""Importance resampling: sample documents whose hashed word n-grams resemble a target corpus.

Duplicate lines are far more common than duplicate documents, so texts are split on newlines into
segments and each distinct line is tokenised and hashed once. Its feature counts are weighted by its
number of occurrences, and their summed log ratio (``gain``) is joined back to every document that
contains it. N-grams that span a newline belong to no line and form one extra segment per document.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    conv,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sha2,
    split,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from sunsieve.functions.numbers import integer_divide
from sunsieve.llm.arrays import to_binary_array, flatten_bytes, run_sums
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.words import TokenizedTexts, split_lines, map_texts, select_texts
from sunsieve.operators.ordering import with_running_aggregates_by_slice, sum_before
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup

# Fixed-point scale for log ratios, weights and scores. Integer values keep their sums exact.
PRECISION = 1000

# Words are runs of ASCII letters, digits and non-ASCII bytes. This lookup table lowercases A to Z
# and maps every separator byte to a space.
_WORD_BYTES = np.array(
    [
        ord(bytes([n]).lower() if n > 127 or chr(n).isalnum() else " ")
        for n in range(256)
    ],
    np.uint8,
)
_SEGMENT_COUNTS_SCHEMA = "segment binary, occurrences bigint, n_words bigint"
_SEGMENT_SCHEMA = f"{_SEGMENT_COUNTS_SCHEMA}, buckets binary"
_WEIGHTED_SEGMENT_SCHEMA = f"{_SEGMENT_COUNTS_SCHEMA}, n_features bigint, gain bigint"


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into buckets with CRC-32."""

    longest: int = 2
    n_buckets: int = 10_000

    def of_lines(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each line's ``text`` with its word count and feature buckets."""
        words = _tokenize(batch["text"])
        starts_by_width = [
            _ngram_starts(words.owners, width) for width in range(1, self.longest + 1)
        ]
        return self._segments(batch, words.counts, words, words.owners, starts_by_width)

    def across_lines(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each ``text`` with the buckets of the n-grams that span multiple lines."""
        lines, lines_per_text = split_lines(batch["text"])
        words = _tokenize(lines)
        text_indices = np.repeat(np.arange(len(batch)), lines_per_text)[words.owners]
        starts_by_width = []
        for width in range(1, self.longest + 1):
            starts = _ngram_starts(text_indices, width)
            starts_by_width.append(
                starts[words.owners[starts] != words.owners[starts + width - 1]]
            )
        return self._segments(
            batch, np.zeros(len(batch), np.int64), words, text_indices, starts_by_width
        )

    def unpacked(self, segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature buckets and the number of features in each segment."""
        data, offsets = flatten_bytes(segments["buckets"])
        dtype = np.min_scalar_type(self.n_buckets)
        return data.view(dtype), np.diff(offsets) // dtype.itemsize

    def _buckets(
        self, words: TokenizedTexts, starts: np.ndarray, width: int
    ) -> np.ndarray:
        features, codes = words.vocabulary, words.codes[starts]
        if width > 1:
            parts = [
                features.take(words.codes[starts + offset]) for offset in range(width)
            ]
            ngrams = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
            features, codes = ngrams.dictionary, ngrams.indices.to_numpy()
        encoded = features.cast(pa.binary()).to_numpy(zero_copy_only=False)
        checksums = np.fromiter(map(zlib.crc32, encoded), np.int64, len(encoded))
        return (checksums % self.n_buckets).astype(np.min_scalar_type(self.n_buckets))[
            codes
        ]

    def _segments(
        self,
        batch: pa.RecordBatch,
        n_words: np.ndarray,
        words: TokenizedTexts,
        text_indices: np.ndarray,
        starts_by_width: list[np.ndarray],
    ) -> pa.RecordBatch:
        buckets_by_width = [
            self._buckets(words, starts, width)
            for width, starts in enumerate(starts_by_width, 1)
        ]
        row_indices = text_indices[np.concatenate(starts_by_width)]
        buckets = np.concatenate(buckets_by_width)[
            np.argsort(row_indices, kind="stable")
        ]
        packed = to_binary_array(
            np.bincount(row_indices, minlength=len(batch)), buckets
        )
        keys = batch.select(["segment", "occurrences"])
        return keys.append_column("n_words", pa.array(n_words)).append_column(
            "buckets", packed
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_bytes(texts)
    return TokenizedTexts(
        to_binary_array(np.diff(offsets), _WORD_BYTES[data]).view(pa.string())
    )


def _ngram_starts(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every n-gram of ``width`` words that fits within one text."""
    end_text_indices = text_indices[width - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def _explode_lines(text: Column) -> Column:
    """Explode a text into its non-empty lines, or a single empty line if it has none."""
    lines = array_remove(split(text, "\n"), "")
    return explode(when(text.rlike("[^\n]"), lines).otherwise(array(lit(""))))


def _digest(text_col: str) -> Column:
    return unhex(substring(sha2(text_col, 256), 1, 32))


def _cross_line_segment_id(text_col: str) -> Column:
    """Return the id of a text's cross-line segment, which cannot collide with a line's id."""
    return concat(_digest(text_col), lit(b"\n"))


def _distinct_segments(texts: DataFrame, features: HashedNgramFeatures) -> DataFrame:
    """Return each ``segment`` with its ``occurrences``, ``n_words`` and feature ``buckets``."""

    def count_occurrences(df: DataFrame, segment_id: Column) -> DataFrame:
        text_counts = df.groupBy("text").agg(F.count("*").alias("occurrences"))
        return text_counts.select(segment_id.alias("segment"), "occurrences", "text")

    lines = count_occurrences(
        texts.select(_explode_lines(col("text")).alias("text")), _digest("text")
    )
    segments = map_texts(lines, features.of_lines, _SEGMENT_SCHEMA)
    if features.longest == 1:
        return segments
    multiline_texts = count_occurrences(
        texts.filter(col("text").contains("\n")), _cross_line_segment_id("text")
    )
    return segments.union(
        map_texts(multiline_texts, features.across_lines, _SEGMENT_SCHEMA)
    )


def _segment_occurrences(texts: DataFrame, features: HashedNgramFeatures) -> DataFrame:
    """Return one (``doc_id``, ``segment``) row per occurrence of a segment in a document."""
    lines = texts.select("doc_id", _explode_lines(col("text")).alias("line"))
    line_segments = lines.select("doc_id", _digest("line").alias("segment"))
    if features.longest == 1:
        return line_segments
    return line_segments.union(
        texts.filter(col("text").contains("\n")).select(
            "doc_id", _cross_line_segment_id("text")
        )
    )


def _bucket_counts(segments: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features in each bucket, weighting each segment by its occurrences."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            buckets, lengths = features.unpacked(batch)
            np.add.at(
                counts, buckets, np.repeat(batch["occurrences"].to_numpy(), lengths)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = segments.select("occurrences", "buckets").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return np.array(
        [totals.get(bucket, 0) for bucket in range(features.n_buckets)], np.int64
    )


def feature_counts(
    texts: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the features in each bucket over the ``text`` column, including duplicate rows."""
    return _bucket_counts(
        _distinct_segments(texts.select("text").dropna(), features), features
    )


def bucket_log_ratios(source: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, with add-one smoothing.

    Values are scaled by ``PRECISION`` and floored.
    """
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target)
    )
    return np.array([math.floor(PRECISION * math.log(ratio)) for ratio in ratios])


class SegmentedCorpus:
    """A corpus whose distinct lines are hashed once, for reuse with different log ratios.

    ``counts`` holds the feature count per bucket. Counts are additive across parts of a corpus, so
    a crawl can be segmented incrementally, batch by batch, and still be weighted as a whole.
    """

    def __init__(
        self, docs: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
    ):
        self._texts = deduplicate_by_id(select_texts(docs))
        self._features = features
        self._segments = materialize_with_shuffle_cleanup(
            _distinct_segments(self._texts, features)
        )
        self.counts = _bucket_counts(self._segments, features)

    def weights(self, log_ratios: np.ndarray) -> DataFrame:
        """Compute the documents' ``importance_weights`` from the given ``bucket_log_ratios``."""
        features = self._features
        sum_columns = ("n_words", "n_features", "gain")
        if len(log_ratios) != features.n_buckets:
            raise ValueError(
                f"{len(log_ratios)} gains do not fit {features.n_buckets} buckets"
            )

        def sum_log_ratios(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets, lengths = features.unpacked(batch)
                passthrough = {
                    name: batch[name] for name in ("segment", "occurrences", "n_words")
                }
                sums = {
                    "n_features": lengths,
                    "gain": run_sums(log_ratios[buckets], lengths),
                }
                yield pa.record_batch(passthrough | sums)

        log_ratio_sum = col("gain")
        n_features = greatest("n_features", lit(1))
        weight = integer_divide(
            log_ratio_sum - pmod(log_ratio_sum, n_features), n_features
        )
        return (
            Lookup(
                self._segments.mapInArrow(sum_log_ratios, _WEIGHTED_SEGMENT_SCHEMA),
                matches="occurrences",
            )
            .join(
                _segment_occurrences(self._texts, features),
                ["segment"],
                spread_by="doc_id",
            )
            .groupBy("doc_id")
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .select("doc_id", "n_words", "n_features", weight.alias("weight"))
        )


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per ``doc_id``.

    The log ratios compare all of ``docs`` with every ``text`` in ``target``; an empty target
    favours rare features. A text that is null or has no words gets no features and weight 0. Long
    texts are shuffled line by line. Rows with a null id are dropped and the rest are deduplicated
    by id (see ``deduplicate_by_id``).
    """
    corpus = SegmentedCorpus(docs, features)
    return corpus.weights(
        bucket_log_ratios(corpus.counts, feature_counts(target, features))
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return floor(-PRECISION * log(-log(uniform)))


def resample(
    weights: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Sample without replacement by adding seeded Gumbel noise to the ``importance_weights``.

    Every row gets its noisy weight as ``score``. Among documents with at least ``min_words`` words,
    the top ``percent`` (rounded down) get a 1-based ``rank``, with ties broken by lowest id. All
    other rows get a null rank.
    """
    score = col("weight") + _gumbel_noise(seed)
    is_eligible = col("n_words") >= min_words
    scored = materialize_with_shuffle_cleanup(weights.withColumn("score", score))
    # Safe to collect: scores are logarithms of 64-bit counts, so under 200,000 values are distinct.
    histogram = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    sample_size = (
        int(cumulative_counts[-1]) * min(percent, 100) // 100 if histogram else 0
    )
    if sample_size <= 0:
        return scored.withColumn("rank", lit(None).cast("long"))
    is_candidate = is_eligible & (
        col("score") >= histogram[np.searchsorted(cumulative_counts, sample_size)].score
    )
    ranked = with_running_aggregates_by_slice(
        scored.filter(is_candidate),
        [],
        [desc("score"), "doc_id"],
        {"rank": sum_before(lit(1))},
    )
    rank = zeroifnull("rank") + 1
    candidates = ranked.withColumn("rank", when(rank <= sample_size, rank))
    return candidates.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def select_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the documents selected by ``resample``, deduplicated by id, with all their columns.

    The sample's ``weight`` and ``rank`` replace any existing columns with those names.
    """
    packed_docs = deduplicate_by_id(docs.drop("weight", "rank")).select(
        "doc_id", struct("*").alias("row")
    )
    selected = resampled.dropna(subset="rank").select("doc_id", "weight", "rank")
    joined = join_lookup(packed_docs, selected, ["doc_id"], spread_by="doc_id")
    return joined.select("row.*", "weight", "rank")
