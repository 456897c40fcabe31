"""Rule-based licence detection in plain Spark SQL, without a shuffle.

Each text is split into sentences. Sentences containing legal keywords are normalised and mapped to
the IDs of known licence sentences. The ID sequence is then matched against ordered rules.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    transform,
    trim,
    when,
)

from sunsieve.llm.license_rules import (
    CATEGORIES,
    CONTEXT_PATTERNS,
    VERSION_QUALIFIER,
    LEGAL_WORDS,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)
from sunsieve.llm.words import select_texts

UNKNOWN = "unknown"

# Notices are line-wrapped, so only punctuation or a blank line ends a sentence. "v." is excluded.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"
_LICENSE_STATEMENT = (
    r"\blicensed (?:\w+ ){0,2}under\b|\bunder the [\w. ]{1,60} license\b|\bspdx\b"
)
# Patterns over sentence ID sequences. They match licence names with no introducing context,
# version qualifiers with no preceding name, and negated grants.
_NAMES = rf" \w+_named(?: (?:{VERSION_QUALIFIER}|also \w+_named)\b)*+"
_INCIDENTAL_MENTION = rf"(?<! grant| title| also){_NAMES}|(?<!_named|_[123]|_later)(?: (?:{VERSION_QUALIFIER})\b)++"
_NEGATED_GRANT = rf" denied (?:public_domain|grant{_NAMES})"
# Regex replacements that normalise a lowercased sentence.
_NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))v(?=\d)", " v "),
    (r"[^a-z0-9.]+", " "),
)


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs of the patterns found in a sentence, in order, or null if there are none.

    One sentence can match several patterns because clauses often lack a full stop.
    """
    tagged = concat(lit(" "), sentence)
    padded_patterns = {
        name: f" (?:{pattern})" for name, pattern in sentence_patterns.items()
    }
    for name, pattern in (padded_patterns | CONTEXT_PATTERNS).items():
        tagged = regexp_replace(tagged, rf"(?:{pattern})(?= |$)", f" {name.upper()}")
    matched_ids = lower(regexp_replace(tagged, r" [^A-Z ]\S*", ""))
    return regexp_substr(
        regexp_replace(matched_ids, _INCIDENTAL_MENTION, ""), lit(r"\S.*")
    )


def _step_pattern(step: str) -> str:
    if step == "...":
        return r"(?:(?! title\b)[\w ])*?"
    return rf"(?: {step.rstrip('?')}\b){'?' * step.endswith('?')}"


def _apply_rules(sentence_ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Extract licences from a sentence ID sequence by rewriting rule matches to ``[licence]``."""
    sequence = concat(lit(" "), array_join(sentence_ids, " "))
    sequence = regexp_replace(sequence, _NEGATED_GRANT, " denied")
    for name, steps in rules:
        pattern = "".join(map(_step_pattern, steps.split()))
        sequence = regexp_replace(sequence, pattern, f" [{name}]")
    # A rights-reserved statement directly before a licence grant is part of that licence's notice.
    sequence = regexp_replace(
        sequence, r" reserved\b(?! reserved\b| \[)", f" [{RESERVED}]"
    )
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each text. See ``license_rules`` for the rules.

    Returns one row per input row with a non-null ``doc_id``, containing the matched
    ``sentence_ids``, the distinct ``licenses`` in order of appearance, and their most restrictive
    ``category``, even if the text offers a choice of licences. If no licence is detected, the
    category is ``unknown`` when licence sentences are present but are negated or match no rule,
    and ``none`` otherwise, including for null or empty text.
    """
    legal_pattern = "|".join(map(re.escape, legal_words))

    def classify_sentence(sentence: Column) -> Column:
        fallback = when(sentence.rlike(_LICENSE_STATEMENT), UNKNOWN)
        return coalesce(_match_sentence_ids(sentence, sentence_patterns), fallback)

    candidates = F.filter(
        split(lower("text"), _SENTENCE_END), lambda s: s.rlike(legal_pattern)
    )
    id_sequence = array_join(
        transform(transform(candidates, _normalize_sentence), classify_sentence), " "
    )
    license_names = array_join("licenses", " ")
    category = coalesce(
        *(
            when(license_names.rlike(pattern), label)
            for label, pattern in CATEGORIES.items()
        ),
        when(size("sentence_ids") > 0, UNKNOWN),
        lit("none"),
    )
    licenses = when(size("sentence_ids") > 0, _apply_rules(col("sentence_ids"), rules))
    return (
        select_texts(docs)
        .select(
            "doc_id",
            regexp_extract_all(id_sequence, lit(r"\w+"), 0).alias("sentence_ids"),
        )
        .withColumn("licenses", coalesce(licenses, array()))
        .withColumn("category", category)
    )
