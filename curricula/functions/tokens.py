"""Tokenisation for similarity features.

Similarity tokens follow the feature pipeline of the similarity job: the text
is lower-cased and split at every run of characters other than ASCII letters,
ASCII digits and '_'; pieces shorter than two characters are dropped and then
Spark MLlib's default English stop words are removed, ignoring case.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of similarity tokens: anything but ASCII letters, digits and '_'.
SIMILARITY_SPLIT = r"[^A-Za-z0-9_]+"


@functools.lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """MLlib's default English stop-word list (181 words), lower-cased."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(w.lower() for w in StopWordsRemover.loadDefaultStopWords("english"))


def similarity_tokens(text: Column | str, min_len: int = 2) -> Column:
    """Lower-case word tokens without English stop words; order and repeats kept."""
    t = F.col(text) if isinstance(text, str) else text
    stop = list(english_stop_words())
    pieces = F.split(F.lower(t), SIMILARITY_SPLIT)
    return F.filter(pieces, lambda x: (F.length(x) >= min_len) & ~x.isin(stop))
