"""Parsing of delimited lines. Lines never contain a line feed, so it is safe as a sentinel."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    from_csv,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from changewright.functions.cleansing import TRIM_CHARACTERS, cleanse
from changewright.functions.columns import ColumnOrName, column

# Spark's CSV parser fails on lines with more fields than this, so they are truncated first.
MAX_CSV_FIELDS = 1 << 20
# RFC 4180 quoting. By default the parser consumes NUL inside quotes as a second escape character,
# so that option is set to the line feed, which never appears in the input.
CSV_PARSING = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\n",
    "maxColumns": str(MAX_CSV_FIELDS),
}


@dataclass(frozen=True)
class Dialect:
    """A feed's delimiter and quoting rules. Separators in quotes are literal only if `quoted`.

    Inside quotes, `escape` makes the following quote or escape character literal.
    """

    separator: str
    quoted: bool
    escape: str = '"'

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape == self.separator:
            raise ValueError(f"{self.escape!r} cannot be the escape character")

    @property
    def field_pattern(self) -> str:
        """Regex for one field: either fully quoted or everything up to the next separator."""
        separator = re.escape(self.separator)
        escape = re.escape(self.escape)
        escaped = '""' if self.escape == '"' else f"{escape}(?s:.)"
        return (
            rf'(?>"(?:[^"{escape}]++|{escaped})*+"(?={separator}|\z)|[^{separator}]*+)'
        )


PIPE = Dialect("|", quoted=False)
COMMA = Dialect(",", quoted=True)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line has no characters above U+0020."""
    return ltrim(column(line), lit(TRIM_CHARACTERS)) == ""


def field_count(line: ColumnOrName, separator: str = PIPE.separator) -> Column:
    """Count the fields without splitting the line. Quoting is ignored."""
    without_separators = replace(column(line), lit(separator))
    separator_bytes = octet_length(column(line)) - octet_length(without_separators)
    return (separator_bytes / len(separator.encode())).cast("int") + 1


def field_at(
    line: ColumnOrName, position: int, separator: str = PIPE.separator
) -> Column:
    """Extract the raw field at `position`, which must exist. Cheap enough to filter wide lines."""
    prefix = substring_index(column(line), separator, position + 1)
    return substring_index(prefix, separator, -1)


def split_fields(line: ColumnOrName, separator: str = PIPE.separator) -> Column:
    """Split a line into raw fields at every separator, including those inside quotes."""
    return split(column(line), re.escape(separator))


def split_outside_quotes(line: ColumnOrName, separator: str = PIPE.separator) -> Column:
    """Split at separators preceded by an even number of double quotes. Quotes are preserved."""

    def mark_separators(segment: Column, index: Column) -> Column:
        marked = replace(segment, lit(separator), lit("\n"))
        return when(index % 2 == 0, marked).otherwise(segment)

    segments = transform(split(column(line), '"'), mark_separators)
    # Fast path: most lines have balanced quotes and no quoted separators, so a plain split works.
    is_simple = column(line).rlike(
        rf'\A(?:[^"]*+"[^"{re.escape(separator)}]*+")*+[^"]*+\z'
    )
    return when(is_simple, split_fields(line, separator)).otherwise(
        split(array_join(segments, '"'), "\n")
    )


def quoted_fields(line: ColumnOrName, dialect: Dialect = COMMA) -> Column:
    """Extract the raw fields, preserving quotes. Fully quoted fields may contain separators."""
    prefixed_line = concat(lit(dialect.separator), column(line))
    pattern = f"{re.escape(dialect.separator)}({dialect.field_pattern})"
    return regexp_extract_all(prefixed_line, lit(pattern), 1)


def parse_csv(
    line: ColumnOrName, width: int, separator: str = COMMA.separator
) -> Column:
    """Parse into a struct of exactly `width` fields `_c0`, `_c1`, ... Backslashes are literal."""
    line = column(line)
    field_pattern = Dialect(separator, quoted=True).field_pattern
    prefix_pattern = (
        rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern}){{0,{width - 1}}}+"
    )
    exceeds_limit = (octet_length(line) >= MAX_CSV_FIELDS) & (
        field_count(line, separator) >= MAX_CSV_FIELDS
    )
    truncated = when(exceeds_limit, regexp_extract(line, prefix_pattern, 0)).otherwise(
        line
    )
    schema = ", ".join(f"{name} string" for name in positional_names(width))
    return from_csv(truncated, schema, {"sep": separator, **CSV_PARSING})


def parse_escaped_fields(line: ColumnOrName, dialect: Dialect) -> Column:
    """Parse a line into unquoted values, with any escape character. Empty fields become ''."""
    escape = re.escape(dialect.escape)

    def unquote(raw: Column) -> Column:
        inner = substr(raw, lit(2), length(raw) - 2)
        value = regexp_replace(inner, f'{escape}(["{escape}])', "$1")
        return when(
            raw.startswith('"') & raw.endswith('"') & (raw != '"'), value
        ).otherwise(raw)

    return transform(quoted_fields(line, dialect), unquote)


def positional_names(width: int) -> list[str]:
    return [f"_c{position}" for position in range(width)]


def slice_and_cleanse(fields: ColumnOrName, start: int, count: int) -> Column:
    """Cleanse `count` fields from `start`. Missing or empty fields become null, blank ones ''."""
    cleansed = transform(
        F.slice(column(fields), start + 1, count),
        lambda raw: when(raw != "", cleanse(raw)),
    )
    missing_count = least(lit(count), lit(start + count) - size(column(fields)))
    return concat(cleansed, array_repeat(lit(None).cast("string"), missing_count))


def cleanse_all_to_null(fields: ColumnOrName) -> Column:
    """Apply `cleanse_to_null` to each element, in two passes as one lambda would cleanse twice."""
    cleansed = transform(column(fields), lambda raw: cleanse(raw))
    return transform(cleansed, lambda value: when(value != "", value))
