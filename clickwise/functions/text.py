"""Column expressions for the strict text rules of the log and command formats.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the log format trims from text fields.
# U+3000 and other Unicode spaces are data and stay.
ASCII_CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign and ASCII digits only, anchored at both ends of the text.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"

# JSON text whose outermost value is an object, allowing JSON whitespace around it.
JSON_OBJECT_SHAPE = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"


def strip_ascii(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends, as the log format's trim does."""
    return F.btrim(col, F.lit(ASCII_CONTROL_AND_SPACE))


def strict_long(col: Column) -> Column:
    """The 64-bit integer written strictly in ``col``, else null."""
    return F.when(col.rlike(STRICT_INTEGER), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """The 32-bit integer written strictly in ``col``, else null."""
    return F.when(col.rlike(STRICT_INTEGER), col.try_cast("int"))


def is_json_object_text(col: Column) -> Column:
    """True when the text has a JSON object as its only top-level value shape."""
    return F.coalesce(col.rlike(JSON_OBJECT_SHAPE), F.lit(False))


def json_string_literal(col: Column) -> Column:
    """Quote ``col`` as a JSON string literal.

    Quote and backslash are escaped by a backslash, characters below U+0020 as
    ``\\u00xx`` with lower-case hex, and every other character is written as
    itself. A null input gives a null output.
    """
    escaped = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return F.concat(F.lit('"'), escaped, F.lit('"'))
