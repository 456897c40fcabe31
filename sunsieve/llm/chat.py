"""Split conversations into token-limited training windows using native Spark SQL.

Each turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. If a role or
text contains one of these markers, it is escaped with a backslash after the ``<``. Markers that
already have backslashes there get one more. This keeps markers unambiguous and leaves all other
text unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from sunsieve.llm.words import word_count
from sunsieve.operators.ordering import (
    with_running_aggregates,
    max_before,
    min_before,
    sum_before,
)

TURN_OPEN = "<turn>"
TEXT_OPEN = "<text>"
TURN_CLOSE = "</turn>\n"
# Per-turn overhead: three markers plus the role.
TOKENS_PER_TURN = 4

_BEFORE_MARKER_NAME = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape all turn markers in ``text``."""
    return regexp_replace(text, f"<{_BEFORE_MARKER_NAME}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, rf"<\\{_BEFORE_MARKER_NAME}", "<")


def _is_system_turn() -> Column:
    return (zeroifnull("index") == 0) & (col("role") == "system")


def _span_id(budget: int, history_tokens: int) -> Column:
    """Compute an increasing window id for each turn using only the token prefix sums.

    The tokens are covered by sliding frames that are as wide as the budget allows and overlap by
    the space reserved for history. A turn is assigned to the first frame that contains its end.
    If it starts before that frame, it gets its own window.
    """
    system_tokens = zeroifnull(col("system.tokens"))
    frame_size = greatest(budget - system_tokens, lit(1))
    stride = greatest(frame_size - history_tokens, ceil(frame_size / 2))
    start = zeroifnull("start") - system_tokens
    frame_index = greatest(ceil((start + col("tokens") - frame_size) / stride), lit(0))
    span = 2 * frame_index - (start < frame_index * stride).cast("long")
    return when(_is_system_turn(), 0).otherwise(span)


def _assign_turn_spans(turns: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    """Add each turn's ``index``, ``start``, ``span`` and the bounds of the ``next`` span.

    The first turn of a span (flagged by ``opens``) also carries the conversation's ``system`` turn.
    """
    tokens = col("tokens")
    conv_ids = turns.select("conv_id")
    span = _span_id(budget, history_tokens)
    indexed_turns = with_running_aggregates(
        turns,
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        {"index": sum_before(lit(1)), "start": sum_before(tokens)},
        {"system": max_before(when(_is_system_turn(), struct(tokens, "text")))},
        {"span_before": max_before(span)},
        sized_like=conv_ids,
    )
    is_span_start = ~span.eqNullSafe(col("span_before"))
    indexed_turns = indexed_turns.withColumns(
        {
            "span": span,
            "opens": is_span_start,
            "system": when(is_span_start, col("system")),
            "index": zeroifnull("index"),
            "start": zeroifnull("start"),
        }
    )
    bounds = struct(
        "span",
        "start",
        coalesce("next_start", "last_end", col("start") + tokens).alias("end"),
        zeroifnull(col("system.tokens")).alias("system_tokens"),
    )
    return with_running_aggregates(
        indexed_turns,
        ["conv_id"],
        [desc("index")],
        {
            "next_start": min_before(when(col("opens"), col("start"))),
            "last_end": max_before(col("start") + tokens),
        },
        {"next": min_before(when(col("opens"), bounds))},
        sized_like=conv_ids,
    )


def _assign_turns_to_windows(
    turns: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Assign each turn to its own window and, if it fits, to the next window as history.

    The system turn is repeated in every later window.
    """
    start, system = col("start"), col("system")
    new_turn = struct(
        "span", "index", "role", "text", "tokens", lit(False).alias("repeated")
    )
    repeated_turn = new_turn.withField("repeated", lit(True))
    fits_next = (col("next.start") - start <= history_tokens) & (
        col("next.end") - start + col("next.system_tokens") <= budget
    )
    system_turn = (
        repeated_turn.withField("index", lit(0).cast("long"))
        .withField("role", lit("system"))
        .withField("text", system["text"])
        .withField("tokens", system["tokens"])
    )
    window_turns = array(
        new_turn,
        when(
            fits_next & ~_is_system_turn(),
            repeated_turn.withField("span", col("next.span")),
        ),
        when(system.isNotNull(), system_turn),
    )
    return turns.select("conv_id", inline(array_compact(window_turns)))


def _loss_spans(turns: Column) -> Column:
    """Return the character range of each target turn's text within the window text."""

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["length"] + length(turn["written"])
        text_end = end - len(TURN_CLOSE)
        span = struct(
            (text_end - turn["target_chars"]).alias("start"), text_end.alias("end")
        )
        spans = when(turn["target_chars"].isNull(), acc["spans"])
        spans = spans.otherwise(array_append(acc["spans"], span))
        return struct(end.alias("length"), spans.alias("spans"))

    empty = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns, struct(lit(0).alias("length"), empty.alias("spans")), add_turn
    )["spans"]


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Split conversations (rows of ``conv_id``, ``turn``, ``role`` and ``text``) into windows.

    A window contains whole turns and at most ``budget`` tokens. It starts with the conversation's
    leading system turn, if any, followed by as many turns of the previous window as fit within
    both the budget and ``history_tokens``. These first ``n_repeated`` turns are context only, so
    every assistant text is a training target exactly once.

    Returns ``conv_id``, ``first_turn`` (the zero-based index of the first non-repeated turn),
    ``n_repeated``, ``n_tokens``, ``text`` and ``loss_spans`` (zero-based code point offsets with
    an exclusive ``end``).

    Text is never truncated: an oversized turn gets its own window, whose ``n_tokens`` exceeds the
    budget. Null roles and texts are treated as empty. Duplicate rows are kept. Null turn numbers
    sort last, and ties are broken by role and text. Rows with a null ``conv_id`` are dropped.
    """
    role, text = col("role"), col("text")
    turns = (
        conversations.select("conv_id", "turn", role, text)
        .dropna(subset="conv_id")
        .fillna("", ["role", "text"])
        .withColumn("tokens", count_tokens(text).cast("long") + TOKENS_PER_TURN)
    )
    window_turns = _assign_turns_to_windows(
        _assign_turn_spans(turns, budget, history_tokens), budget, history_tokens
    )
    serialized = concat(
        lit(TURN_OPEN), escape(role), lit(TEXT_OPEN), escape(text), lit(TURN_CLOSE)
    )
    target_chars = when((role == "assistant") & ~col("repeated"), length(escape(text)))
    turn = struct(
        "index", serialized.alias("written"), target_chars.alias("target_chars")
    )
    return (
        window_turns.groupBy("conv_id", "span")
        .agg(
            F.min(when(~col("repeated"), col("index"))).alias("first_turn"),
            count_if("repeated").cast("int").alias("n_repeated"),
            F.sum("tokens").alias("n_tokens"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .withColumn("text", array_join("turns.written", ""))
        .withColumn("loss_spans", _loss_spans(col("turns")))
        .drop("span", "turns")
    )


def parse_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of each non-repeated turn from the window text."""
    serialized = split("text", TURN_CLOSE)
    new_turns = F.slice(
        serialized, col("n_repeated") + 1, size(serialized) - col("n_repeated") - 1
    )

    def parse(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_OPEN) + 1)), TEXT_OPEN)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(new_turns, parse)


def extract_loss_texts() -> Column:
    """Extract the unescaped texts covered by a window's loss mask."""
    return transform(
        "loss_spans",
        lambda span: unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
