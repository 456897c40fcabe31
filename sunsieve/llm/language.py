"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and lexicon entry. Learned transition scores
allow a language switch where the words provide enough evidence. Training needs only monolingual
documents: runs of their words are spliced into synthetic code-switched sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)

from sunsieve.llm.arrays import (
    positions_within_runs,
    find_runs,
    mix64,
    to_struct_list_array,
)
from sunsieve.llm.crf import LinearChainBatch
from sunsieve.llm.words import TokenizedTexts, map_texts, select_texts
from sunsieve.operators.skew import Lookup

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HASHED_FEATURES = 1 << 18
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_MIN_LEXICON_COUNT = 3
# Training batch shape: sequences per batch, runs per sequence and maximum words per run.
_BATCH_SEQUENCES = 48
_RUNS_PER_SEQUENCE = 3
_LONGEST_RUN = 24
_LEARNING_RATE = 0.2
_SCHEMA = (
    "doc_id bigint, lang_pred string, score double,"
    " spans array<struct<lang: string, start: bigint, end: bigint>>"
)


def _normalize_vocabulary(words: TokenizedTexts) -> pa.Array:
    return pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{M}]+", "")
    )


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters for language identification.

    ``weights`` has one row per language and one column per hashed feature or lexicon entry.
    """

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and ``weights`` columns."""
        lengths = pc.utf8_length(tokens).to_numpy().astype(np.int64) + 2
        delimited = f"<{'><'.join(tokens.to_numpy(zero_copy_only=False))}>"
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)[
            : lengths.sum()
        ]
        word_indices = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        char_to_word = np.repeat(word_indices, lengths)
        remaining = lengths[char_to_word] - positions_within_runs(lengths)
        lexicon_indices = (
            pc.index_in(tokens, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        index_pairs = [(word_indices, _HASHED_FEATURES + lexicon_indices)]
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, _LONGEST_AFFIX + 2):
            ngram_hashes = mix64(ngram_hashes[:-1] ^ code_points[size - 1 :])
            if size <= _LONGEST_NGRAM:
                offsets = np.flatnonzero(remaining >= size)
            else:
                is_long_enough = lengths >= size
                offsets = np.concatenate(
                    [starts[is_long_enough], (starts + lengths - size)[is_long_enough]]
                )
            index_pairs.append(
                (
                    char_to_word[offsets],
                    ngram_hashes[offsets].view(np.int64) & (_HASHED_FEATURES - 1),
                )
            )
        return tuple(map(np.concatenate, zip(*index_pairs)))

    def emissions(
        self, word_indices: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        """Compute each word's emission score per language from the output of ``features``."""
        return np.column_stack(
            [
                np.bincount(word_indices, row.take(feature_indices))
                for row in self.weights
            ]
        )


def _training_sample(
    docs: DataFrame, max_docs: int, max_chars: int, seed: int
) -> pa.Table:
    """Sample excerpts of at most ``max_docs`` distinct texts, roughly balanced by language."""
    language_counts = Lookup(
        docs.select("lang").dropna().groupBy("lang").count(), matches="count"
    )
    docs_per_language = max_docs / max(language_counts.rows.count(), 1)
    uniform = pmod(xxhash64("text", lit(seed)), lit(1 << 40)) / (1 << 40)
    start = pmod(F.hash("text"), greatest(length("text") - max_chars + 1, lit(1))) + 1
    excerpt = substring(make_valid_utf8("text"), start, max_chars)
    return (
        language_counts.join(
            docs.select("lang", "text").dropna(), ["lang"], spread_by="text"
        )
        .withColumn("turn", uniform * col("count"))
        .filter(col("turn") < docs_per_language)
        .select("turn", "lang", excerpt.alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_docs)
        .toArrow()
    )


def _spliced_batch(
    word_counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Splice random runs of words into sequences and return their word indices and lengths."""
    text_indices = rng.choice(
        np.flatnonzero(word_counts), _BATCH_SEQUENCES * _RUNS_PER_SEQUENCE
    )
    lengths = np.minimum(
        rng.integers(1, _LONGEST_RUN + 1, len(text_indices)), word_counts[text_indices]
    )
    starts = (
        np.cumsum(word_counts)[text_indices]
        - lengths
        - rng.integers(word_counts[text_indices] - lengths + 1)
    )
    word_indices = np.repeat(starts, lengths) + positions_within_runs(lengths)
    return word_indices, lengths.reshape(_BATCH_SEQUENCES, -1).sum(axis=1)


def _ascend(
    params: np.ndarray,
    accumulator: np.ndarray,
    columns: np.ndarray,
    gradient: np.ndarray,
):
    """Apply one AdaGrad ascent step to the given columns, in place."""
    accumulator[:, columns] += gradient**2
    params[:, columns] += _LEARNING_RATE * gradient / np.sqrt(accumulator[:, columns])


def fit_language_model(
    docs: DataFrame,
    max_docs: int = 4000,
    max_chars: int = 2000,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` with ``steps`` iterations of gradient ascent.

    The sample is bounded: one excerpt of up to ``max_chars``, at a deterministic offset, from each
    of at most ``max_docs`` documents. Rows with a null language or no letters are ignored.
    """
    sample = _training_sample(docs, max_docs, max_chars, seed)
    words = TokenizedTexts(sample["text"].combine_chunks(), containing=_LETTER)
    tokens = _normalize_vocabulary(words).take(words.codes)
    languages = sorted(pc.unique(sample["lang"].filter(words.counts > 0)).to_pylist())
    labels = pc.index_in(
        sample["lang"].take(words.owners), pa.array(languages, pa.string())
    )
    one_hot = np.eye(len(languages), dtype=np.float32)
    unique_tokens, counts = pc.value_counts(tokens).flatten()
    lexicon = unique_tokens.filter(pc.greater_equal(counts, _MIN_LEXICON_COUNT))
    model = LanguageModel(
        languages,
        lexicon,
        weights=np.zeros(
            (len(languages), _HASHED_FEATURES + len(lexicon) + 1), np.float32
        ),
        transitions=np.zeros((len(languages), len(languages))),
    )
    weight_accumulator, transition_accumulator = map(
        np.ones_like, (model.weights, model.transitions)
    )
    rng = np.random.default_rng(seed)
    for _ in range(steps if languages else 0):
        batch_indices, lengths = _spliced_batch(words.counts, rng)
        word_indices, feature_indices = model.features(tokens.take(batch_indices))
        chains = LinearChainBatch(
            model.emissions(word_indices, feature_indices), model.transitions, lengths
        )
        targets = one_hot[labels.take(batch_indices).to_numpy()]
        active_features, inverse_indices = np.unique(
            feature_indices, return_inverse=True
        )
        weight_gradient = [
            np.bincount(inverse_indices, error[word_indices])
            for error in (targets - chains.marginals()).T
        ]
        _ascend(
            model.weights,
            weight_accumulator,
            active_features,
            np.array(weight_gradient),
        )
        next_indices = np.flatnonzero(positions_within_runs(lengths))
        transition_gradient = (
            targets[next_indices - 1].T @ targets[next_indices]
            - chains.expected_transitions()
        )
        _ascend(
            model.transitions,
            transition_accumulator,
            np.arange(len(languages)),
            transition_gradient,
        )
    return model


def _identify_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"], containing=_LETTER)
    emissions = model.emissions(*model.features(_normalize_vocabulary(words))).take(
        words.codes, axis=0
    )
    marginals = LinearChainBatch(emissions, model.transitions, words.counts).marginals()
    totals = np.array(
        [np.bincount(words.owners, column, len(batch)) for column in marginals.T]
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=1)
    first_indices, lengths = find_runs(words.owners, labels)
    starts = words.positions()[first_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": label_names.take(
                np.where(words.counts, totals.argmax(axis=0), len(totals))
            ),
            "score": np.minimum(
                totals.max(axis=0) / np.maximum(words.counts, 1), 1
            ).round(9),
            "spans": to_struct_list_array(
                np.bincount(words.owners[first_indices], minlength=len(batch)),
                lang=label_names.take(labels[first_indices]),
                start=starts,
                end=starts + lengths,
            ),
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word and the dominant language of each document.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` (the expected fraction
    of words in that language) and single-language ``spans``. Span offsets are 0-based with an
    exclusive ``end``, and count only words that contain a letter. Ties are broken alphabetically by
    language. A text that is null or has no letters is ``UNDETERMINED`` with score 0, as is every
    text if the model has no languages. Rows with a null id are dropped.
    """
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    if not model.languages:
        undetermined_row = struct("doc_id", lit(UNDETERMINED), lit(0.0), array())
        return texts.select(inline(array(undetermined_row.cast(f"struct<{_SCHEMA}>"))))
    return map_texts(texts, lambda batch: _identify_batch(batch, model), _SCHEMA)
