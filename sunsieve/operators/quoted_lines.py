"""Parallel, block-based reading of CSV files with multiline quoted fields.

A line-aligned block may start inside or outside a quoted field, which cannot be determined from
its content alone. Each block is therefore evaluated for both start states, and a prefix scan over
the resulting flags resolves the actual state. Lines that complete a record from an earlier block
are then moved to that block.

A quote opens a quoted field only at the start of a field: at the start of a line, or after a comma
or semicolon. Any other quote is literal text, as in Python's ``csv`` module.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    flatten,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from sunsieve.functions.fields import count_char
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize
from sunsieve.sources.landing import LATIN_1, Landing

_FIELD = r'(?:(?:"[^"]*+")++(?!")|(?!"))[^,;\n]*+'
_ENDS_OUTSIDE_QUOTES = rf"\A{_FIELD}(?:[,;\n]{_FIELD})*+\z"
_RECORD = rf"{_FIELD}(?:[,;]{_FIELD})*+\n"
_BLOCK = ["file_id", "block_no"]


def record_lines(text: Column) -> Column:
    """Return one element per line: the full record for its first line, blank for continuations."""

    def pad_with_blanks(record: Column) -> Column:
        return array_prepend(array_repeat(lit(""), count_char(record, "\n")), record)

    records = regexp_extract_all(text, lit(rf"(?s){_RECORD}|.++"), 0)
    trimmed = transform(records, lambda record: regexp_replace(record, r"\r?\n\z", ""))
    return flatten(transform(trimmed, pad_with_blanks))


def _compute_quote_states(blocks: DataFrame, text: Column) -> DataFrame:
    """Compute each block's ``head`` and ``owner``.

    ``head`` is the number of leading bytes that continue an earlier record, and ``owner`` is the
    block where that record starts.
    """
    file_window = Window.partitionBy("file_id").orderBy("block_no")
    quoted_text = concat(lit('"'), text)
    # A block whose end state is independent of its start state resets the open-quote count.
    segment_id = count_if(col("opens") == col("stays_open")).over(file_window)
    open_count = count_if("opens").over(
        Window.partitionBy("file_id", "settled").orderBy("block_no")
    )
    starts_in_quotes = lag(col("opened") % 2 == 1, 1, False).over(file_window)
    has_record_boundary = ~col("begins_inside") | col("until_record_end").isNotNull()
    head_length = when(
        col("begins_inside"), coalesce("until_record_end", "length")
    ).otherwise(0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumns(
            {
                "opens": ~text.rlike(_ENDS_OUTSIDE_QUOTES),
                "stays_open": ~quoted_text.rlike(_ENDS_OUTSIDE_QUOTES),
                "until_record_end": length(
                    regexp_substr(quoted_text, lit(rf"\A{_RECORD}"))
                )
                - 1,
                "length": length(text),
            }
        )
        .withColumn("settled", segment_id)
        .withColumn("opened", open_count)
        .withColumn("begins_inside", starts_in_quotes)
        .select(
            *blocks.drop("content").columns,
            head_length.alias("head"),
            F.max(when(has_record_boundary, col("block_no")))
            .over(preceding_window)
            .alias("owner"),
        )
    )


def find_record_boundaries(
    landing: Landing, files: DataFrame, text_bytes: Column, num_tasks: int
) -> Lookup:
    """Return a lookup of blocks, each with a ``head`` length to drop and a ``tail`` to append.

    Only blocks that start inside quotes are reread, and only their heads are shuffled.
    """
    states = materialize(
        _compute_quote_states(
            landing.blocks(files, num_tasks), decode(text_bytes, LATIN_1)
        )
    )
    head_text = decode(substr("content", lit(1), "head"), LATIN_1).alias("text")
    sorted_heads = sort_array(collect_list(struct("block_no", head_text)))["text"]
    tails = (
        landing.reread(Lookup(states.filter("head > 0")), num_tasks)
        .groupBy("file_id", "owner")
        .agg(encode(array_join(sorted_heads, ""), LATIN_1))
        .toDF(*_BLOCK, "tail")
    )
    return Lookup(states.drop("owner").join(tails, _BLOCK, "left"))


def align_to_records(blocks: DataFrame) -> DataFrame:
    """Align each block's ``content`` to the boundaries from ``find_record_boundaries``."""
    body = substr("content", col("head") + 1)
    return blocks.withColumn("content", concat(body, coalesce("tail", lit(b""))))
