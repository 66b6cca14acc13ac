"""Splitting of raw positional-feed lines into ragged field lists.

Rules: the line is trimmed of Unicode white space; a stray leading quote is
dropped when the line starts with '"', has a second '"', and its first ','
comes before that second quote.  Then, scanning left to right, '""' inside
quotes is one literal quote, any other quote toggles quoting and is dropped,
a comma outside quotes ends a field, and an unclosed quote runs to the end.

The scan is expressed with two regular expressions so that it runs in the
JVM: one finds the unquoted commas (a field is a run of plain characters and
quoted sections; an unclosed quote reaches the end of the line), and one
unwraps each quoted section of a field before '""' pairs collapse to '"'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curricula.functions.text import utrim

# A field followed by its terminating comma; the line gets one extra ',' so
# that the last field is terminated too.
FIELD_RE = r'((?:[^",]++|"[^"]*+"|"[^"]*(?=,\z))*+),'
# One quoted section inside a field, closing quote optional at the end.
QUOTED_RE = r'"((?:[^"]++|"")*+)"?'


def repair_leading_quote(s: Column) -> Column:
    second_quote = F.locate('"', s, 2)
    first_comma = F.locate(",", s)
    stray = (s.startswith('"') & (second_quote > 0) & (first_comma > 0)
             & (first_comma < second_quote))
    return F.when(stray, s.substr(F.lit(2), F.length(s))).otherwise(s)


def split_fields(line: Column | str) -> Column:
    """Field list of one positional-feed line (null when the line is blank)."""
    s = utrim(F.col(line) if isinstance(line, str) else line)
    fixed = repair_leading_quote(s)
    raw = F.regexp_extract_all(F.concat(fixed, F.lit(",")), F.lit(FIELD_RE), 1)
    fields = F.transform(raw, lambda f: F.regexp_replace(
        F.regexp_replace(f, QUOTED_RE, "$1"), '""', '"'))
    return F.when(s != "", fields)
