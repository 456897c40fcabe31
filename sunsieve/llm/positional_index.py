"""A positional inverted index in Parquet, with phrase and proximity search, in plain Spark SQL."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.llm.words import select_texts
from sunsieve.operators.skew import join_lookup
from sunsieve.session import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel appended to every text, as real terms are never empty. Its position is the term count.
_END_OF_TEXT = ""
# Small row groups let predicate pushdown skip data when looking up at most _MAX_LOOKUP_TERMS terms.
_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 1 << 17}
_MAX_LOOKUP_TERMS = 256


def extract_raw_terms(text: Column | str) -> Column:
    """Tokenize text into terms, preserving case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TERM_PATTERN), 0)


def _lower_ascii(text: Column) -> Column:
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(lower(text) == text, text).otherwise(translated)


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms, lowercasing ASCII letters. Null text yields an empty array."""
    return extract_raw_terms(_lower_ascii(text))


def _filter_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    distinct_terms = terms.toDF("term").distinct()
    return join_lookup(
        postings, distinct_terms, ["term"], "left_semi", spread_by="doc_id"
    )


def _verify_candidates(text: Column, candidates: Column, slop: int) -> Column:
    """Keep candidates whose ``terms`` all occur within ``slop`` of their offsets from ``start``.

    Candidates are checked within their document's row to avoid copying its words to each one.
    """

    def matches_phrase(candidate: Column, words: Column) -> Column:
        def is_within_slop(term: Column, offset: Column) -> Column:
            expected_position = candidate["start"] + offset
            positions = sequence(expected_position - slop, expected_position + slop)
            return exists(
                positions, lambda position: get(words, position).eqNullSafe(term)
            )

        return array_min(transform(candidate["terms"], is_within_slop))

    # Wrap in a single-element array so Spark splits each text once instead of once per candidate.
    return transform(
        array(extract_terms(text)),
        lambda words: F.filter(
            candidates, lambda candidate: matches_phrase(candidate, words)
        ),
    )[0]


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one ``postings`` row per hashed ``term``, ``doc_id`` and ``position``.

    Each file is sorted by term, so a search reads only the pages of the posting lists it needs.
    ``lengths`` holds each posting list's ``count``. Matches are verified against ``texts``.
    """

    postings: DataFrame
    lengths: DataFrame
    texts: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, only: DataFrame | None = None
    ) -> "PositionalIndex":
        """Deduplicate the documents by ID and write their index to a new directory.

        If the query phrases are known in advance, pass their terms as the single-column DataFrame
        ``only`` to index just those terms.
        """
        spark = docs.sparkSession
        texts = deduplicate_by_id(select_texts(docs))
        terms_with_sentinel = array_append(extract_raw_terms("text"), _END_OF_TEXT)
        exploded_terms = posexplode(terms_with_sentinel).alias("position", "written")
        term_hash = xxhash64(_lower_ascii(col("written"))).alias("term")
        postings = texts.select("doc_id", exploded_terms).select(
            term_hash, "doc_id", "position"
        )
        if only is not None:
            allowed_terms = only.toDF("written").union(
                spark.range(1).select(lit(_END_OF_TEXT))
            )
            postings = _filter_by_terms(postings, allowed_terms.select(term_hash))
        postings.sortWithinPartitions("term").write.options(**_PARQUET_OPTIONS).parquet(
            f"{path}/postings"
        )
        postings = spark.read.parquet(f"{path}/postings")
        postings.groupBy("term").count().write.parquet(f"{path}/lengths")
        return cls(postings, spark.read.parquet(f"{path}/lengths"), texts)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Load the index previously built from ``docs`` at ``path``."""
        tables = (
            docs.sparkSession.read.parquet(f"{path}/{name}")
            for name in ("postings", "lengths")
        )
        return cls(*tables, deduplicate_by_id(select_texts(docs)))

    def word_counts(self) -> DataFrame:
        """Return each ``doc_id`` with its term count, ``n_words``."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_OF_TEXT)))
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the hashed terms, using predicate pushdown for small sets."""
        lookup_terms = [
            term for (term,) in terms.distinct().limit(_MAX_LOOKUP_TERMS + 1).collect()
        ]
        if len(lookup_terms) > _MAX_LOOKUP_TERMS:
            return _filter_by_terms(self.postings, terms)
        return self.postings.filter(col("term").isin(lookup_terms))

    def search(self, phrases: DataFrame, slop: int = 0, n_lists: int = 2) -> DataFrame:
        """Return the ``doc_id``, ``start`` position and ``terms`` of each phrase match.

        Each term may be up to ``slop`` positions from its expected position relative to the
        phrase's rarest term. The ``n_lists`` shortest posting lists of each phrase are aligned by
        offset and intersected, so common terms are never shuffled. The resulting candidates are
        verified against the text. Duplicate rows and phrases count once, and null or empty phrases
        never match.
        """
        distinct_phrases = phrases.select("terms").filter(size("terms") > 0).distinct()
        phrases = materialize(distinct_phrases.withColumn("phrase", xxhash64("terms")))
        candidates = materialize(
            self._intersect(self._rarest(phrases, n_lists), slop, n_lists)
        )
        candidates_by_doc = (
            join_lookup(candidates, phrases, ["phrase"], spread_by="doc_id")
            .groupBy("doc_id")
            .agg(collect_set(struct("start", "terms")).alias("candidates"))
        )
        candidate_ids = candidates.select("doc_id").distinct()
        texts = join_lookup(
            self.texts, candidate_ids, ["doc_id"], "left_semi", spread_by="doc_id"
        )
        return (
            join_lookup(texts, candidates_by_doc, ["doc_id"], spread_by="doc_id")
            .select(
                "doc_id",
                inline(_verify_candidates(col("text"), col("candidates"), slop)),
            )
            .distinct()
        )

    def _rarest(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Return each phrase's ``rarest`` terms and offsets, repeating terms for short phrases."""
        terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        terms = terms.withColumn("term", xxhash64("term"))
        lengths = _filter_by_terms(self.lengths, terms.select("term"))
        ranked_terms = sort_array(collect_list(struct("count", "offset", "term")))
        return materialize(
            join_lookup(terms, lengths, ["term"], "left", spread_by="phrase")
            .groupBy("phrase")
            .agg(
                F.slice(flatten(array_repeat(ranked_terms, n_lists)), 1, n_lists).alias(
                    "rarest"
                )
            )
            .filter(col("rarest")[0]["count"].isNotNull())
        )

    def _intersect(self, rarest_terms: DataFrame, slop: int, n_lists: int) -> DataFrame:
        """Intersect each phrase's rarest posting lists into ``doc_id`` and ``start`` candidates."""
        ranked_terms = [col("rarest")[rank] for rank in range(n_lists)]
        first_postings, *other_postings = (
            self.lists(rarest_terms.select(entry["term"])) for entry in ranked_terms
        )
        candidates = join_lookup(
            first_postings,
            rarest_terms.withColumn("term", ranked_terms[0]["term"]),
            ["term"],
            spread_by="doc_id",
        ).withColumn("start", col("position") - ranked_terms[0]["offset"])
        for entry, postings in zip(ranked_terms[1:], other_postings):
            positions = sequence(col("position") - slop, col("position") + slop)
            expected = {
                "term": entry["term"],
                "position": col("start") + entry["offset"],
            }
            candidates = candidates.withColumns(expected).join(
                postings.withColumn("position", explode(positions)).hint("merge"),
                ["doc_id", "position", "term"],
                "left_semi",
            )
        return candidates.select("phrase", "doc_id", "start")
