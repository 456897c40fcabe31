"""Split and join CSV fields when the column count, which ``from_csv`` requires, is unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _split_on_separator(line: Column, separator: str) -> Column:
    field_pattern = f'((?:"[^"]*+")++|[^{separator}]*+){separator}'
    raw_fields = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, separator)
    )


def split_fields(line: Column, separator: Column) -> Column:
    """Split a comma- or semicolon-separated line into unquoted fields."""
    return when(separator == ",", _split_on_separator(line, ",")).otherwise(
        _split_on_separator(line, ";")
    )


def join_fields(*fields: Column) -> Column:
    """Join fields with semicolons, quoting where needed and writing nulls as empty strings."""
    escaped_fields = []
    for field in fields:
        text = coalesce(field.cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        escaped_fields.append(when(text.rlike('[;"\r\n]'), quoted).otherwise(text))
    return concat_ws(";", *escaped_fields)


def count_char(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
