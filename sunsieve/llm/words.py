"""Text tokenisation helpers: Spark column expressions and flat arrays for use inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, size

from sunsieve.llm.arrays import positions_within_runs, find_runs

# Words are delimited by ASCII whitespace, the only kind that Java's regex whitespace class matches.
WORD_PATTERN = r"\S+"
SPACE_PATTERN = r"\s"
# Tasks process text in batches of about this size to bound memory usage.
TEXT_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(split_words(text)).cast("long")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole rows with about ``TEXT_BATCH_BYTES`` of ``text`` each.

    Both the JVM and Python hold several copies of each Arrow batch, so the Arrow batch size is set
    to a small multiple of ``TEXT_BATCH_BYTES`` unless the session already configures it.
    """
    if texts.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        texts.sparkSession.conf.set(_BATCH_BYTES_SETTING, 3 * TEXT_BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy())
                // TEXT_BATCH_BYTES
            )
            for start, length in zip(*find_runs(chunk_ids)):
                yield batch_fn(batch.slice(start, length))
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_partition, schema)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regex."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    If ``containing`` is given, only words containing a match for that regex are kept. Word ``i`` is
    ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]`` words.
    Anything that depends only on the word itself is computed once per vocabulary entry.
    """

    def __init__(self, texts: pa.Array, containing: str | None = None):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        if containing is None:
            vocabulary_mask = pc.binary_length(self.vocabulary).to_numpy() > 0
        else:
            vocabulary_mask = matches(self.vocabulary, containing)
        codes = encoded.indices.to_numpy()
        word_mask = vocabulary_mask[codes]
        self.codes = codes[word_mask]
        self.owners = pc.list_parent_indices(word_lists).to_numpy()[word_mask]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return positions_within_runs(self.counts)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on newlines, returning the flattened lines and the line count per text."""
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), pc.list_value_length(line_lists).to_numpy()
