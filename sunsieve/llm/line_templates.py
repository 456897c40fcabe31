"""Boilerplate line removal using log-parser-style template mining.

A fixed-depth parse tree groups lines by token count and then by leading tokens, after masking
tokens that contain digits, email addresses or URLs. Lines in the same leaf are compared field by
field: tokens that are frequent at their position are kept as constants, and the rest become
wildcards. Templates that occur in many documents are treated as boilerplate.

Leaves are heavily skewed (one may hold a third of all lines), so lines are never partitioned by
leaf. Instead, fields are bucketed by their own hash and counted, which also makes the result
independent of line order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from sunsieve.llm import exchange
from sunsieve.llm.arrays import (
    occurrence_counts,
    unique_mask,
    positions_within_runs,
    run_sums,
    find_runs,
    mix64,
)
from sunsieve.llm.identity import resolve_text_conflicts
from sunsieve.llm.words import (
    TokenizedTexts,
    split_lines,
    map_texts,
    matches,
    select_texts,
)
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup

_VARIABLE_TOKEN = r"[0-9]|.@.|://"
# The low bits of a field's hash are stored as its key; the high bits select its shuffle bucket.
_KEY_BITS = 40
_FIELD_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("support", "i8"),
        ("line_no", "i4"),
        ("width", "i4"),
    ]
)


@dataclass(frozen=True)
class TemplateTree:
    """A parse tree that routes each line to a leaf by its first ``depth`` tokens.

    At least a ``similarity`` fraction of a template's tokens must be constant, and these cannot
    all be masked. A template is boilerplate if it occurs in at least ``min_docs`` documents.
    """

    depth: int = 2
    similarity: float = 0.7
    min_docs: int = 10

    def _needed(self, token_counts: np.ndarray) -> np.ndarray:
        return np.ceil((self.similarity * token_counts).round(9)).astype(np.int64)

    def field_hashes(self, tokens: TokenizedTexts) -> np.ndarray:
        """Hash each token together with its position and its line's leaf."""
        is_variable = matches(tokens.vocabulary, _VARIABLE_TOKEN)[tokens.codes]
        n_variable = np.bincount(
            tokens.owners[is_variable], minlength=len(tokens.counts)
        )
        hashes = tokens.hashes()
        # Leave mostly variable lines unmasked, or any row of numbers would match a template.
        hashes[
            is_variable & (n_variable < self._needed(tokens.counts))[tokens.owners]
        ] = 0
        leaves = mix64(tokens.counts)
        starts = np.cumsum(tokens.counts) - tokens.counts
        for level in range(self.depth):
            has_token = tokens.counts > level
            leaves[has_token] = mix64(
                leaves[has_token] ^ hashes[starts[has_token] + level]
            )
        return (
            mix64(leaves[tokens.owners] + tokens.positions().view(np.uint64)) ^ hashes
        )

    def templates(self, fields: np.ndarray) -> pa.RecordBatch:
        """Build each line's template from its fields that occur in at least ``min_docs`` lines.

        The top fields by support, as many as ``similarity`` requires, are treated as constants,
        as is any other field with at least half the lowest support among them.
        """
        line_keys = mix64(fields["doc_id"]) + fields["line_no"].astype(np.uint64)
        unique_idx = np.flatnonzero(unique_mask(mix64(line_keys) ^ fields["key"]))
        fields = fields.take(
            unique_idx[
                np.lexsort((-fields["support"][unique_idx], line_keys[unique_idx]))
            ]
        )
        starts, lengths = find_runs(fields["doc_id"], fields["line_no"])
        n_required = self._needed(fields["width"][starts])
        cutoff_support = fields["support"][starts + np.clip(n_required, 1, lengths) - 1]
        is_constant = 2 * fields["support"] >= np.repeat(cutoff_support, lengths)
        templates = {
            "doc_id": fields["doc_id"][starts],
            "line_no": fields["line_no"][starts],
            "template": run_sums(mix64(fields["key"]) * is_constant, lengths).view(
                np.int64
            ),
        }
        return pa.record_batch(templates).filter(lengths >= n_required)


def _count_hot_field_support(
    texts: DataFrame, tree: TemplateTree
) -> exchange.HotKeyCounts:
    """Count the exact support of hot fields, which are too frequent to shuffle to one bucket."""

    def hash_fields(batch: pa.RecordBatch) -> np.ndarray:
        return tree.field_hashes(TokenizedTexts(split_lines(batch["text"])[0]))

    hot_keys = exchange.estimate_hot_keys(texts, hash_fields)

    def hash_hot_fields(batch: pa.RecordBatch) -> np.ndarray:
        hashes = hash_fields(batch)
        return hashes[hot_keys.of(hashes) > 0]

    return (
        exchange.HotKeyCounts(exchange.count_keys(texts, hash_hot_fields))
        if hot_keys
        else hot_keys
    )


def extract_line_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the ``doc_id``, zero-based ``line_no`` and ``template`` hash of each templated line.

    A line is omitted if it is blank or too few of its fields occur in at least ``min_docs`` lines.
    """
    texts = select_texts(docs)
    n_buckets = exchange.estimate_bucket_count(texts)
    hot_keys = _count_hot_field_support(texts, tree)

    def partition_fields(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, lines_per_text = split_lines(batch["text"])
        tokens = TokenizedTexts(lines)
        hashes = tree.field_hashes(tokens)
        fields = exchange.make_records(
            _FIELD_DTYPE,
            key=hashes & np.uint64(2**_KEY_BITS - 1),
            doc_id=np.repeat(batch["doc_id"].to_numpy(), lines_per_text)[tokens.owners],
            support=hot_keys.of(hashes),
            line_no=positions_within_runs(lines_per_text)[tokens.owners],
            width=tokens.counts[tokens.owners],
        )
        partition_keys = hashes >> np.uint64(_KEY_BITS)
        is_hot = fields["support"] > 0
        partition_keys[is_hot] = mix64(fields["doc_id"][is_hot])
        return exchange.pack_records(fields, partition_keys, n_buckets)

    def filter_by_support(fields: np.ndarray) -> np.ndarray:
        needs_count = fields["support"] == 0
        fields["support"][needs_count] = occurrence_counts(fields["key"][needs_count])
        return fields.compress(fields["support"] >= tree.min_docs)

    by_field = map_texts(texts, partition_fields, exchange.PACKED_SCHEMA)
    by_doc = exchange.apply_and_pack_by_doc(
        by_field, _FIELD_DTYPE, filter_by_support, n_buckets
    )
    schema = "doc_id bigint, line_no int, template bigint"
    return exchange.apply_per_bucket(
        by_doc, _FIELD_DTYPE, tree.templates, schema, n_buckets
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines whose template occurs in at least ``tree.min_docs`` documents.

    Preserves all input columns and adds or overwrites ``dropped_lines`` with the removed line
    numbers. With ``keep_first``, each template's lines are kept in the document with the lowest
    ID, so heavily duplicated text is not lost entirely. Null texts and blank lines are unchanged.
    Duplicate rows count as one document and are cleaned identically. Rows with a null ID are
    dropped, and rows that share an ID get the same text (see ``resolve_text_conflicts``).
    """
    docs = resolve_text_conflicts(docs.drop("dropped_lines"))
    lines = materialize_with_shuffle_cleanup(extract_line_templates(docs, tree))
    template_stats = lines.groupBy("template").agg(
        count_distinct("doc_id").alias("n_docs"),
        count("*").alias("n_lines"),
        F.min("doc_id").alias("first_doc"),
    )
    frequent_templates = Lookup(
        template_stats.filter(col("n_docs") >= tree.min_docs), matches="n_lines"
    )
    boilerplate = frequent_templates.join(lines, ["template"], spread_by="doc_id")
    if keep_first:
        boilerplate = boilerplate.filter("doc_id > first_doc")
    dropped_by_doc = boilerplate.groupBy("doc_id").agg(
        sort_array(collect_set("line_no")).alias("dropped_lines")
    )
    # Wrap in a single-element array so Spark splits each text once instead of once per line.
    kept_lines = transform(
        array(split("text", "\n")),
        lambda doc_lines: transform(
            array_except(sequence(lit(0), size(doc_lines) - 1), "dropped_lines"),
            lambda line_no: doc_lines[line_no],
        ),
    )[0]
    has_boilerplate = col("dropped_lines").isNotNull()
    return join_lookup(
        docs, dropped_by_doc, ["doc_id"], "left", spread_by="doc_id"
    ).withColumns(
        {
            "text": when(has_boilerplate, array_join(kept_lines, "\n")).otherwise(
                col("text")
            ),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )
