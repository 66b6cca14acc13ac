"""Level and language vocabularies of the two feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curricula.functions.text import clean_feed, utrim

#: Official language spellings of the positional feed (exact, case-sensitive).
COURSERA_LANGUAGES = [
    "English", "Spanish", "French", "German", "Italian", "Portuguese", "Portuguese (Brazilian)",
    "Chinese", "Japanese", "Korean", "Arabic", "Russian", "Hindi", "Turkish", "Dutch", "Ukrainian",
    "Polish", "Swedish", "Norwegian", "Danish", "Greek", "Hebrew", "Thai", "Vietnamese", "Indonesian",
]

#: Official level spellings of the positional feed.
COURSERA_LEVELS = ["Beginner Level", "Intermediate Level", "Advanced Level", "Mixed", "All Levels"]

#: Level keywords of the headered feed, in priority order.
UDEMY_LEVEL_WORDS = ["beginner", "intermediate", "advanced"]


def classify_udemy_level(c: Column | str) -> Column:
    """First case-insensitive hit of beginner, intermediate, advanced; else unknown."""
    s = F.lower(clean_feed(c))
    out = F.lit("unknown")
    for word in reversed(UDEMY_LEVEL_WORDS):
        out = F.when(s.contains(word), F.lit(word)).otherwise(out)
    return out


def whitelist_value(fields: Column, primary: int, first: int, last: int,
                    allowed: list[str]) -> Column:
    """Field ``primary`` (0-based) if it is an allowed spelling, else the first
    allowed value among fields ``first``..``last`` that exist, else 'unknown'.
    Fields are trimmed before the exact, case-sensitive comparison."""
    main = utrim(F.get(fields, primary))
    window = F.slice(fields, first + 1, last - first + 1)
    shifted = F.get(F.filter(window, lambda x: utrim(x).isin(allowed)), 0)
    return F.coalesce(F.when(main.isin(allowed), main), utrim(shifted), F.lit("unknown"))
