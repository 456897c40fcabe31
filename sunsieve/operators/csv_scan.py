"""Read CSV files with mixed encodings and separators in a single job."""

import codecs
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    decode,
    encode,
    every,
    explode,
    first,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_extract,
    replace,
    some,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from sunsieve.functions.fields import count_char, split_fields
from sunsieve.operators.quoted_lines import (
    find_record_boundaries,
    record_lines,
    align_to_records,
)
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize_with_metric
from sunsieve.sources.landing import LATIN_1, Landing

UTF_8 = "UTF-8"
_TASK_BYTES = 64 << 20
# Missing-value markers written by spreadsheets and DataFrame libraries.
_NULL_TOKENS = [
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
]


def filter_csv_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to files with a ``.csv`` extension (case-insensitive)."""
    return listing.filter(col("file_path").rlike(r"(?i)\.csv\z"))


def _starts_with_bom() -> Column:
    prefix = substring("content", 1, len(codecs.BOM_UTF8))
    return (col("block_no") == 0) & (prefix == lit(codecs.BOM_UTF8))


def _strip_bom() -> Column:
    after_bom = substr("content", lit(len(codecs.BOM_UTF8) + 1))
    return when(_starts_with_bom(), after_bom).otherwise(col("content"))


def _decode_content(content: Column) -> Column:
    return when(col("encoding") == UTF_8, content.cast("string")).otherwise(
        decode(content, LATIN_1)
    )


def _split_lines(text: Column, multiline: bool, limit: Column | int = -1) -> Column:
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n", limit)
    return (
        when(text.contains('"'), record_lines(text)).otherwise(lines)
        if multiline
        else lines
    )


def _select_occupied_fields(fields: Column) -> Column:
    """Select the fields at the ``occupied`` positions, padding short lines with empty strings."""
    # The one-element array makes Spark split each line once instead of once per field.
    return transform(
        array(fields),
        lambda row_fields: when(
            row_fields.isNotNull(),
            transform("occupied", lambda pos: coalesce(get(row_fields, pos), lit(""))),
        ),
    )[0]


def _summarize_blocks(blocks: DataFrame, multiline: bool) -> DataFrame:
    """Replace each block's content with the metadata needed to detect its file's dialect."""
    text = col("text")
    leading_blanks = col("leading_blanks")
    first_line = get(_split_lines(text, multiline, leading_blanks + 2), leading_blanks)
    return (
        blocks.withColumn("text", decode(_strip_bom(), LATIN_1))
        .withColumn(
            "leading_blanks", count_char(regexp_extract(text, r"\A\s*+", 0), "\n")
        )
        .withColumns(
            {
                "readable": col("content").isNotNull(),
                "checksum": xxhash64("content"),
                "is_utf8": is_valid_utf8(col("content").cast("string")),
                "has_bom": _starts_with_bom(),
                "line_ends": count_char(text, "\n"),
                "first_line": when(text.rlike(r"\S"), encode(first_line, LATIN_1)),
            }
        )
        .drop("content", "text")
    )


def _build_block_contexts(blocks: DataFrame, multiline: bool) -> DataFrame:
    """Compute each block's context: its file's dialect and header, and its line offset.

    The windows run over one small summary row per block, not over individual lines.
    """
    running_window = Window.partitionBy("file_id").orderBy("block_no")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_line_no = col("lines_before") + col("leading_blanks") + 1
    header = _decode_content(col("header_bytes"))
    return (
        _summarize_blocks(blocks, multiline)
        .withColumn(
            "lines_before", F.sum("line_ends").over(running_window) - col("line_ends")
        )
        .withColumn("first_line_no", when(col("first_line").isNotNull(), first_line_no))
        .withColumns(
            {
                "readable": every("readable").over(file_window),
                "encoding": when(every("is_utf8").over(file_window), UTF_8).otherwise(
                    LATIN_1
                ),
                "has_bom": some("has_bom").over(file_window),
                "last_line_no": F.sum("line_ends").over(file_window) + 1,
                "header_line_no": F.min("first_line_no").over(file_window),
                "header_bytes": first("first_line", ignorenulls=True).over(file_window),
            }
        )
        .withColumn(
            "separator",
            when(count_char(header, ",") > count_char(header, ";"), ",").otherwise(";"),
        )
        .withColumn(
            "header", when(col("block_no") == 0, split_fields(header, col("separator")))
        )
        .drop("leading_blanks", "is_utf8", "line_ends")
        .drop("first_line", "first_line_no", "header_bytes")
    )


class CsvScan:
    """Scan the given ``files`` in a landing zone, detecting the CSV dialect of each.

    A file is decoded as UTF-8 if it is entirely valid UTF-8, otherwise as Latin-1. Its header is
    the first non-blank line, and its separator is a comma only if the header has more commas than
    semicolons. Only block metadata is retained. Lines are reread from the source on demand, and
    a checksum detects changed content. In a ``multiline`` landing zone, each record is numbered
    by its starting line.
    """

    def __init__(self, landing: Landing, files: DataFrame):
        files, total_bytes = materialize_with_metric(files, F.sum("size_bytes"))
        cores = files.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(cores, math.ceil((total_bytes or 0) / _TASK_BYTES))
        self._landing = landing
        self._listed = files.columns
        if landing.style.multiline:
            blocks = self._reread(
                find_record_boundaries(landing, files, _strip_bom(), self._tasks)
            )
        else:
            blocks = landing.blocks(files, self._tasks)
        self._contexts = Lookup(_build_block_contexts(blocks, landing.style.multiline))
        if landing.style.drop_empty_columns:
            self._contexts = Lookup(self._without_empty_columns())

    def _reread(self, blocks: Lookup) -> DataFrame:
        raw_blocks = self._landing.reread(blocks, self._tasks)
        return (
            align_to_records(raw_blocks)
            if self._landing.style.multiline
            else raw_blocks
        )

    def _without_empty_columns(self) -> DataFrame:
        """Prune empty columns from the headers and record the remaining ``occupied`` positions."""
        non_null_positions = transform(
            "cells", lambda cell, pos: when(~cell.isin(_NULL_TOKENS), pos)
        )
        file_positions = (
            self.rows()
            .select("file_id", explode(non_null_positions).alias("place"))
            .groupBy("file_id")
            .agg(sort_array(collect_set("place")).alias("places"))
        )
        header_positions = F.filter("places", lambda pos: pos < array_size("header"))
        masks = self.files().join(file_positions, "file_id", "left")
        masks = masks.select(
            "file_id", coalesce(header_positions, array()).alias("occupied")
        )
        contexts = self._contexts.rows.join(masks, "file_id")
        return contexts.withColumn("header", _select_occupied_fields(col("header")))

    def files(self) -> DataFrame:
        """Return the listing with each file's dialect and ``header`` fields (null if absent)."""
        metadata_cols = [
            "readable",
            "encoding",
            "has_bom",
            "separator",
            "header",
            "last_line_no",
        ]
        return self._contexts.rows.filter(col("block_no") == 0).select(
            *self._listed, *metadata_cols
        )

    def dialects(self) -> DataFrame:
        """Return each file's encoding, BOM flag, separator and header field count."""
        field_count = coalesce(array_size("header"), lit(0)).alias("header_fields")
        return self.files().select(
            "file_id", "plant_id", "encoding", "has_bom", "separator", field_count
        )

    def rows(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return the listing columns, ``line_no`` and ``cells`` for each non-blank data line.

        ``selected_files`` filters by ``file_id`` and adds its other columns to the output. A block
        that has changed since the initial scan yields a single row with null cells.
        """
        contexts, extra_cols = self._contexts, []
        if selected_files is not None:
            contexts = Lookup(
                contexts.rows.drop("header").join(selected_files, "file_id")
            )
            extra_cols = selected_files.drop("file_id").columns
        checksum_matches = xxhash64("content") == col("checksum")
        lines = _split_lines(
            _decode_content(_strip_bom()), self._landing.style.multiline
        )
        lines = when(checksum_matches, lines).otherwise(array(lit(None)))
        line = col("line")
        is_data = (col("line_no") > col("header_line_no")) & line.rlike(r"\S")
        cells = split_fields(line, col("separator"))
        if "occupied" in contexts.rows.columns:
            cells = _select_occupied_fields(cells)
        return (
            self._reread(contexts)
            .select("*", posexplode(lines).alias("offset", "line"))
            .withColumn("line_no", col("lines_before") + col("offset") + 1)
            .filter(line.isNull() | is_data)
            .select(*self._listed, *extra_cols, "line_no", cells.alias("cells"))
        )
