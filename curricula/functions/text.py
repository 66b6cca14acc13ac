"""String cleaning shared by the feeds, the store rules and the public view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed by "trim" in the feeds and the store: ASCII tab, line
#: feed, vertical tab, form feed, carriage return and space, the Unicode space
#: separators, the line and paragraph separators, and the byte-order mark.
UNICODE_WS = ("\t\n\u000b\f\r   "
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "    　﻿")

#: ASCII white space as the similarity text collapses it.
ASCII_WS_RUN = r"[ \t\n\u000b\f\r]+"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (including U+FEFF) from both ends."""
    return F.trim(col(c), F.lit(UNICODE_WS))


def blank_to_null(c: Column | str) -> Column:
    """Null when the value is null or empty after a Unicode trim."""
    c = col(c)
    return F.when(utrim(c) != "", c)


def clean_feed(c: Column | str) -> Column:
    """Headered-feed cleaning: null to '', drop every U+FEFF, trim, then strip
    leading and trailing runs of double quotes without trimming again."""
    s = F.regexp_replace(F.coalesce(col(c), F.lit("")), "﻿", "")
    return F.trim(utrim(s), F.lit('"'))


def or_fallback(c: Column, fallback: str) -> Column:
    """``c`` unless it is empty, else ``fallback``."""
    return F.when(c == "", F.lit(fallback)).otherwise(c)


def clean_field(c: Column | str, fallback: str) -> Column:
    """Positional-feed cleaning: trim; empty, null or '-' give ``fallback``."""
    s = utrim(col(c))
    return F.when(s.isNull() | (s == "") | (s == "-"), F.lit(fallback)).otherwise(s)


def unknown_if_blank(c: Column | str) -> Column:
    """Public-view sentinel: 'unknown' when null or blank, else unchanged."""
    c = col(c)
    return F.when(c.isNull() | (utrim(c) == ""), F.lit("unknown")).otherwise(c)
