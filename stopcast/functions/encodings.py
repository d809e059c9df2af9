"""Text encoding detection based on a file's full contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    length,
    octet_length,
    substring,
    when,
)

CODE_PAGES = ("cp1255", "cp1252")
# Detection results in ascending precedence. If chunks of a file disagree, the highest applies.
ENCODINGS = ("empty", "ascii", "utf-8", "cp1252", "cp1255", "utf-16")

_UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")
# Code page 1255 encodes Hebrew letters as E0-FA, so Hebrew words are runs of these bytes. In code
# page 1252 the same bytes are accented letters, which rarely occur three in a row.
_HEBREW_WORD_PATTERN = r"[\xE0-\xFA]{3}"


def _decode_latin1(data: Column) -> Column:
    return decode(data, "ISO-8859-1")


def count_high_bytes(data: Column) -> Column:
    """Count bytes >= 0x80, which are exactly the Latin-1 characters that take two UTF-8 bytes."""
    return octet_length(_decode_latin1(data)) - length(data)


def detect_encoding(data: Column) -> Column:
    """Detect the encoding of a binary column, returning one of ``ENCODINGS``."""
    as_utf8 = data.cast("string")
    ascii_or_utf8 = when(length(as_utf8) == length(data), "ascii").otherwise("utf-8")
    return (
        when(data.isNull() | (length(data) == 0), "empty")
        .when(substring(data, 1, 2).isin(*_UTF16_BOMS), "utf-16")
        .when(is_valid_utf8(as_utf8), ascii_or_utf8)
        .when(_decode_latin1(data).rlike(_HEBREW_WORD_PATTERN), "cp1255")
        .otherwise("cp1252")
    )
