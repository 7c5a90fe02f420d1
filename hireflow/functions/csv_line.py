"""CSV line parsing with built-in expressions.

Uploaded files are kept one line per row.  A line is split into fields by
position: commas inside double quotes do not split, a doubled quote inside
quotes is one quote, and a trailing carriage return is dropped.  An unquoted
empty field is NULL and a quoted empty field is the empty string.  A line
whose quotes are unbalanced, or that has a quote inside an unquoted field,
is malformed.

The regular expressions use possessive quantifiers so that long quoted
fields neither backtrack nor recurse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN_FIELD = r'[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
WELL_FORMED_LINE = f"^{FIELD}(?:,{FIELD})*+\\z"
FIELD_AFTER_COMMA = f",({QUOTED_FIELD}|{PLAIN_FIELD})"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF line ends)."""
    return F.regexp_replace(line, r"\r\z", "")


def well_formed(line: Column) -> Column:
    return line.rlike(WELL_FORMED_LINE)


def raw_fields(line: Column) -> Column:
    """Array of the raw field texts of a well-formed line, quotes still on.

    A comma is put in front of the line so that every field is matched as
    ``,field``: no match is empty, so a leading empty field is not skipped
    (after an empty match the regex search moves on by one character).
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field value: quoted text without its quotes, NULL for an unquoted empty field."""
    quoted = F.startswith(field, F.lit('"'))
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).when(field != "", field)


def parsed_fields(line: Column) -> Column:
    """Array of field values (NULL for unquoted empty fields), or NULL for a malformed line."""
    clean = strip_cr(line)
    return F.when(well_formed(clean), F.transform(raw_fields(clean), unquote))


def integer_value(value: Column) -> Column:
    """The 64-bit integer in a field value; NULL for NULL or bad text."""
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast("bigint"))


def integer_ok(value: Column) -> Column:
    """True when a field is NULL or a base-10 integer that fits in 64 bits; a quoted empty field is neither."""
    return value.isNull() | (value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull())
