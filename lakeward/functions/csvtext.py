"""Tokenize CSV text held in a string column, entirely on the JVM.

A landed object is one row whose ``body`` column holds the file's bytes.
Instead of writing bodies back out as files for Spark's file-based CSV
reader, the records and fields are cut out with Java regular expressions
(``regexp_extract_all``), so parsing runs inside Spark tasks, in parallel
over objects, with no Python in the hot path.

Dialect: a field that starts with a double quote runs to the matching
closing quote and may hold separators and line breaks; ``""`` inside it is
one quote; text after the closing quote, up to the next separator, is kept
as is. A quote inside an unquoted field is an ordinary character. Records
end at CRLF, LF or a lone CR outside quotes; blank lines are skipped; empty
fields become null.

All patterns use possessive quantifiers and an unrolled quoted-field loop,
so matching is linear and never recurses per character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading UTF-8 byte-order mark.
BOM = bytes([0xEF, 0xBB, 0xBF])

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'


def field_pattern(sep: str, breaks: str = r"\r\n") -> str:
    """Regex for one raw field: quoted (with optional tail) or unquoted, maybe empty."""
    s = re.escape(sep)
    return (
        "(?:" + _QUOTED + '(?:"[^' + s + breaks + "]*+)?"
        "|[^\"" + s + breaks + "][^" + s + breaks + "]*+)?"
    )


def record_pattern(sep: str, breaks: str = r"\r\n") -> str:
    """Regex for one raw record: fields joined by the separator."""
    f = field_pattern(sep, breaks)
    return f + "(?:" + re.escape(sep) + f + ")*+"


def strip_bom(body: Column) -> Column:
    """Drop a leading byte-order mark from a binary column."""
    has_bom = F.substring(body, 1, 3) == F.lit(BOM)
    return F.when(has_bom, F.substring(body, 4, 2147483647)).otherwise(body)


def is_utf8(body: Column) -> Column:
    """True when a binary column holds valid UTF-8 (an empty body is valid)."""
    return F.is_valid_utf8(body.cast("string"))


def split_records(text: Column, sep: str) -> Column:
    """Array of raw records of a text, blank lines dropped."""
    recs = F.regexp_extract_all(text, F.lit(record_pattern(sep)), 0)
    return F.filter(recs, lambda r: r != F.lit(""))


def split_lines(text: Column, sep: str) -> Column:
    """Array of raw records, each with the line break that ends it, and blank lines; joined they are the text."""
    return F.regexp_extract_all(text, F.lit(record_pattern(sep) + r"(?:\r\n|[\r\n])?+"), 0)


def unquote(raw: Column) -> Column:
    """Value of one raw field: quotes removed, ``""`` made one quote, empty as null."""
    inner = F.regexp_extract(raw, '^"([^"]*+(?:""[^"]*+)*+)', 1)
    tail = F.regexp_extract(raw, "^" + _QUOTED + '"(.*+)$', 1)
    value = F.when(
        raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    ).otherwise(raw)
    return F.nullif(value, F.lit(""))


def raw_fields(record: Column, sep: str) -> Column:
    """Array of raw (still quoted) fields of one record."""
    s = re.escape(sep)
    return F.regexp_extract_all(
        F.concat(F.lit(sep), record), F.lit(s + "(" + field_pattern(sep) + ")"), 1
    )


def split_fields(record: Column, sep: str) -> Column:
    """Array of field values of one record, unquoted, empty fields null."""
    return F.transform(raw_fields(record, sep), unquote)


def by_separator(is_semicolon: Column, fn) -> Column:
    """Apply ``fn(sep)`` with ';' where ``is_semicolon`` holds, else ','.

    Both branches keep a literal pattern, so each regex compiles once per task.
    """
    return F.when(is_semicolon, fn(";")).otherwise(fn(","))
