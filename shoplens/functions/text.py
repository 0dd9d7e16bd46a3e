"""Text expressions: control-character trimming, width folding, blank checks, digests, id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width ASCII forms U+FF01..U+FF5E and the ASCII characters U+0021..U+007E they stand for.
FULLWIDTH_FORMS = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
ASCII_FORMS = "".join(chr(c) for c in range(0x21, 0x7F))

# Leading and trailing characters U+0000 to U+0020: what the service strips from every string.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_SPACE_EDGES = r"(?U)^\s+|\s+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_control(col: Column) -> Column:
    """Strip leading and trailing U+0000..U+0020 (spaces, tabs, line breaks); null stays null."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def trim_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, _SPACE_EDGES, "")


def is_blank(col: Column) -> Column:
    """Null, or nothing left after ``trim_control``."""
    return col.isNull() | (F.length(trim_control(col)) == 0)


def fold_width(col: Column) -> Column:
    """Full-width ASCII forms as ASCII, then lower case."""
    return F.lower(F.translate(col, FULLWIDTH_FORMS, ASCII_FORMS))


def fold(col: Column) -> Column:
    """Analysis folding: trim all white space, map full-width ASCII forms to ASCII, then lower case."""
    return fold_width(trim_space(trim_control(col)))


def legacy_digest(col: Column) -> Column:
    """Base64 (standard, padded) of the MD5 of the UTF-8 bytes: the stored password format.

    Kept only to import and match existing accounts; unsalted MD5 does not protect passwords.
    """
    return F.base64(F.unhex(F.md5(col)))


def parse_integer(text: Column, to: str = "bigint") -> Column:
    """A trimmed decimal integer, or null when it is not one."""
    t = trim_space(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(to))


def parse_decimal(text: Column, to: str) -> Column:
    """A trimmed decimal number cast to ``to``, or null when it is not one or overflows."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(to))


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp from ``yyyy-MM-dd HH:mm:ss``, or null when the text is none.

    No session time zone takes part, so hours that daylight saving skips are kept.
    """
    t = trim_space(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def unpack_ids(text: Column) -> Column:
    """Comma-joined ids to an ordered array: items trimmed, non-integers dropped, first place kept."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: trim_space(s))
    ids = F.transform(F.filter(items, lambda s: s.rlike(INTEGER_TEXT)), lambda s: s.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def pack_ids(ids: Column) -> Column:
    """Ordered id array to comma-joined text without spaces."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
