"""Document quality scoring using gradient-boosted trees over document-level statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from sunsieve.llm.arrays import occurrence_counts, unique_mask, rolling_hashes, mix64
from sunsieve.llm.boosting import BoostingParams, Forest, fit_forest
from sunsieve.llm.words import (
    TokenizedTexts,
    split_lines,
    map_texts,
    matches,
    hash_strings,
    select_texts,
)

# Each pattern defines one feature: the fraction of a document's words that match it.
_WORD_PATTERNS = {
    "plain_words": r"^\p{L}\p{Ll}*[.,]?$",
    "short_words": r"^\p{L}{1,3}$",
    "capitalized_words": r"^\p{Lu}",
    "shouted_words": r"\p{Lu}{3}",
    "words_with_digits": r"\p{N}",
    "words_without_letters": r"^\P{L}+$",
    "words_with_symbols": r"[^\p{L}\p{M}\p{N}.,'-]",
    "sentence_ends": r"[\p{L}\p{N}][.?!]$",
    "clause_ends": r"[,;:]$",
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_words",
    "distinct_word_triples",
    "commonest_word",
    "distinct_lines",
    "words_in_distinct_lines",
    "finished_lines",
    *_WORD_PATTERNS,
)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: word count, then per-word and per-line means."""
    lines, lines_per_text = split_lines(texts)
    words = TokenizedTexts(lines)
    line_doc_idx = np.repeat(np.arange(len(texts)), lines_per_text)
    word_doc_idx = line_doc_idx[words.owners]
    is_nonblank = words.counts > 0
    n_words = np.bincount(word_doc_idx, minlength=len(texts))
    n_lines = np.bincount(line_doc_idx, is_nonblank)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_doc_idx, values, len(texts)) / np.maximum(n_words, 1)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_doc_idx, values * is_nonblank) / np.maximum(n_lines, 1)

    doc_word_hashes = words.hashes() ^ mix64(word_doc_idx)
    word_freqs = occurrence_counts(doc_word_hashes)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, word_doc_idx, word_freqs)
    distinct_lines = unique_mask(hash_strings(lines) ^ mix64(line_doc_idx))
    # The last two words of a text do not start a full trigram, so they count as distinct.
    at_end = np.cumsum(n_words)[word_doc_idx] - np.arange(len(word_doc_idx)) < 3
    features = {
        "words": n_words,
        "word_length": mean_per_word(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "words_per_line": mean_per_line(words.counts),
        "distinct_words": mean_per_word(1 / word_freqs),
        "distinct_word_triples": mean_per_word(
            unique_mask(rolling_hashes(doc_word_hashes, 3)) | at_end
        ),
        "commonest_word": max_word_freq / np.maximum(n_words, 1),
        "distinct_lines": mean_per_line(distinct_lines),
        "words_in_distinct_lines": mean_per_word(distinct_lines[words.owners]),
        "finished_lines": mean_per_line(matches(lines, r"[.?!]\s*$")),
    }
    for feature_name, pattern in _WORD_PATTERNS.items():
        features[feature_name] = mean_per_word(
            matches(words.vocabulary, pattern)[words.codes]
        )
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _to_feature_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(statistics)
        .to_numpy()
        .reshape(-1, len(STATISTICS))
        .astype(np.float64)
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics`` feature vector, in ``STATISTICS`` order.

    Null or blank text yields all zeros, and long texts are not truncated. Duplicate rows are kept,
    and rows with a null ID are dropped.
    """

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = pa.FixedSizeListArray.from_arrays(
            _compute_statistics(batch["text"]).ravel(), len(STATISTICS)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": features.cast(pa.list_(pa.float32())),
            }
        )

    return map_texts(
        select_texts(docs), extract_features, "doc_id bigint, statistics array<float>"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a ``labels.quality`` classifier on a deterministic sample of up to ``max_rows`` rows.

    Labels other than 0 and 1 are ignored, and duplicate labels count separately. With only one
    class, all scores are biased towards it; with no labels, all scores are 0.5. Ties between splits
    are broken by feature order, then by lowest threshold.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    n_labelled = valid_labels.join(statistics.select("doc_id"), "doc_id").count()
    # Sample by hash so that tasks emit only about max_rows rows, however many are labelled.
    sample_key = pmod(xxhash64("doc_id"), lit(max(n_labelled, 1)))
    sample = (
        statistics.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .filter(sample_key < max_rows)
        .orderBy(sample_key, "doc_id", "quality", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    return fit_forest(
        _to_feature_matrix(sample["statistics"]),
        sample["quality"].to_numpy(),
        boosting_params,
    )


def score_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that quality is 1."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_to_feature_matrix(features)))

    return statistics.select("doc_id", score("statistics").alias("score"))
