"""Name normalization and pattern matching for text from operators and data loggers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    try_reflect,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_NAME_LENGTH = 63
# Unit symbols are transliterated to preserve their meaning in column names.
SYMBOL_REPLACEMENTS = {"°": "deg", "º": "deg", "²": "2", "³": "3"}


def _build_base_letter_map() -> dict[str, str]:
    """Map accented lowercase letters to the ASCII base letter of their NFD decomposition."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0xC0, 0x1F00)
    }
    return {letter: base for letter, base in bases.items() if "a" <= base <= "z"}


_BASE_LETTERS = _build_base_letter_map()


def trim(text: Column) -> Column:
    """Strip surrounding ASCII whitespace. Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_accents(lowercase_text: Column) -> Column:
    """Remove both precomposed and combining accents from lowercase text."""
    bases = translate(
        lowercase_text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(bases, r"\p{M}", "")


def sanitize_name(label: Column) -> Column:
    """Convert a label to a column name.

    For example, ``4 Temp. de célula [°C]`` becomes ``col_4_temp_de_celula``.
    """
    name = strip_accents(regexp_replace(lower(label), r"\[[^\]]*\]", ""))
    for symbol, replacement in SYMBOL_REPLACEMENTS.items():
        name = replace(name, lit(symbol), lit(replacement))
    name = btrim(regexp_replace(name, "[^a-z0-9]+", "_"), lit("_"))
    fallback = concat(lit("col_raw_"), replace(substring(label, 1, 10), lit(" ")))
    name = substring(regexp_replace(name, r"^(?=\d)", "col_"), 1, MAX_NAME_LENGTH)
    return coalesce(nullif(btrim(name, lit("_")), lit("")), fallback)


def plant_slug(name: Column) -> Column:
    """Derive a lowercase alphanumeric plant code from a plant name."""
    return regexp_replace(strip_accents(lower(name)), "[^a-z0-9]", "")


def split_labels(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items."""
    return array_remove(transform(split(text, ","), trim), "")


def sensor_key(name: Column) -> Column:
    """Return the key that matches a sensor across renames: its ``col_<number>`` prefix or name."""
    return regexp_replace(lower(trim(name)), r"(?s)^(col_\d+).*", "$1")


def extract_sensor_number(name: Column) -> Column:
    """Extract the number from the first ``col_<number>_``, or -1. Charts sort sensors by it."""
    return coalesce(regexp_extract(name, r"col_(\d+)_", 1).try_cast("bigint"), lit(-1))


def matches(text: Column, pattern: Column) -> Column:
    """Search ``text`` for a user-supplied regex. An invalid pattern matches nothing."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(compiled.isNotNull(), regexp_like(text, pattern)).otherwise(False)
