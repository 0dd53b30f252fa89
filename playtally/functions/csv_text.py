"""Parse CSV records from a string column when the schema varies from row to row.

All regexes use possessive quantifiers, so they run in linear time and cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from playtally.functions.names import normalize_name_col

_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIRST_RECORD = r'\A\x{FEFF}?+(?:\r?\n)*+((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++)'

# from_csv returns null for both empty and absent fields, so a sentinel field marks the record end.
_END_SENTINEL = "\ufffe"
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def parse_fields(record: Column, max_fields: int) -> Column:
    """Split a record into unquoted, untrimmed fields.

    If the record has more than ``max_fields`` fields, at least one extra field is kept.
    """
    names = [f"_{index}" for index in range(max_fields + 1)]

    def take_until_sentinel(row: Column) -> Column:
        fields = array(*(row[name] for name in names), lit(_END_SENTINEL))
        return F.slice(fields, 1, array_position(fields, _END_SENTINEL).cast("int") - 1)

    terminated = concat(record, lit(f",{_END_SENTINEL}"))
    parsed = from_csv(
        terminated, ", ".join(f"{name} string" for name in names), _QUOTE_OPTIONS
    )
    unquoted = transform(array(parsed), take_until_sentinel)[0]
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def has_broken_quoting(record: Column) -> Column:
    """Return whether a record has an unclosed quote or quotes that do not enclose a whole field."""
    return record.contains('"') & ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_unpaired_quote(line: Column) -> Column:
    """Return whether a line has an odd number of quotes."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def opens_quoted_field(line: Column) -> Column:
    """Return whether a line could start a record and end inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z')


def closes_quoted_field(line: Column) -> Column:
    """Return whether a line could start inside a quoted field and end a record."""
    return line.rlike(rf'\A{_INSIDE_QUOTES}"(?:,{_FIELD})*+\r?\z')


def first_record(content: Column) -> Column:
    """Extract a file's first record after any byte-order mark, or an empty string if none."""
    return regexp_extract(content, _FIRST_RECORD, 1)


def header_names(record: Column) -> Column:
    """Parse a header of any width into normalised column names; empty input gives no names."""

    def parse_name(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return normalize_name_col(
            when(field.startswith('"'), unquoted).otherwise(field)
        )

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record != "", transform(raw_fields, parse_name)).otherwise(array())


def has_duplicates(names: Column) -> Column:
    """Return whether the ``names`` array contains duplicates."""
    return size(array_distinct(names)) < size(names)
