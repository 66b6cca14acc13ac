"""Fill-in-the-middle training texts: a text is cut twice and its middle moves to the end.

Cuts fall between tokens or between characters.  Texts stay UTF-8 bytes all the
way.  Only characters of more than one byte are recorded, by position and by
the bytes they take beyond one, so a cut is converted between bytes and
characters by a binary search among those few; everything between them is
plain arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from curricula.llm.columns import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@dataclass(frozen=True)
class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte."""

    #: Position of each one's first byte, its excess bytes, and the excess up to and including it.
    starts: np.ndarray
    excess: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> WideCharacters:
        starts = np.flatnonzero(text >= 0xC0)
        first = text[starts]
        excess = 1 + (first >= 0xE0) + (first >= 0xF0).astype(np.int64)
        return cls(starts, excess, np.cumsum(excess))

    def _before(self, places: np.ndarray, cut: int) -> int:
        found = int(np.searchsorted(places, cut))
        return int(self.total[found - 1]) if found else 0

    def characters(self, byte: int) -> int:
        """How many characters lie before ``byte``, the first byte of a character or the text's end."""
        return byte - self._before(self.starts, byte)

    def bytes(self, character: int) -> int:
        """How many bytes the first ``character`` characters take."""
        return character + self._before(self.starts - self.total + self.excess, character)


def token_ends(text: np.ndarray) -> np.ndarray:
    """Where tokens end: words with the white space before them, and white space at the end of the text."""
    if not len(text):
        return np.empty(0, np.int64)
    space = IS_SPACE[text]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text))


@dataclass(frozen=True)
class Cutter:
    """What is cut and how; the same key and seed always give the same cuts."""

    unit: str
    percent: int
    suffix_first: int
    seed: int

    def cut(self, key: str | None, text: bytes | None) -> tuple[bytes, int, str, int | None, int | None]:
        """Output, number of units, form, and the characters in prefix and middle."""
        text = text or b""
        raw = np.frombuffer(text, np.uint8)
        wide = WideCharacters.of(raw)
        ends = token_ends(raw) if self.unit == "token" else None
        n = wide.characters(len(text)) if ends is None else len(ends)
        digest = sha256(f"{self.seed}:{key or ''}".encode()).hexdigest()
        a, b, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or chance % 100 >= self.percent or any(mark in text for mark in MARKS):
            return text, n, "plain", None, None
        units = sorted((a % (n + 1), b % (n + 1)))
        first, last = (wide.bytes(u) if ends is None else int(ends[u - 1]) if u else 0 for u in units)
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        p, s, m = MARKS
        spm = order % 100 < self.suffix_first
        output = b"".join([s, suffix, p, prefix, m, middle] if spm else [p, prefix, s, suffix, m, middle])
        before = wide.characters(first)
        return output, n, "spm" if spm else "psm", before, wide.characters(last) - before


def cut_middles(docs: DataFrame, name: str = "output", unit: str = "token", percent: int = 50,
                suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text, anything else) with the training text and how it was made.

    Adds ``name`` (the training text), n (number of units), form (plain, psm:
    prefix, suffix, middle, or spm: suffix, prefix, middle), prefix_chars and
    middle_chars (null where the text stays plain); input columns of those
    names are replaced.  ``percent`` of the texts are cut, and ``suffix_first``
    percent of those put the suffix first.  ``unit`` is "token" or "character".
    Null and empty texts and texts that hold one of the marks stay plain, null
    as an empty text.  The cuts depend on doc_id alone (null counts as empty),
    so repeated rows come out alike.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit is 'token' or 'character', not {unit!r}")
    cutter = Cutter(unit, percent, suffix_first, seed)
    source = F.struct(F.col("doc_id").cast("string").alias("key"), F.col("text").cast("binary").alias("text"))
    fields = {name: (BinaryType(), pa.binary()), "n": (LongType(), pa.int64()), "form": (StringType(), pa.string()),
              "prefix_chars": (LongType(), pa.int64()), "middle_chars": (LongType(), pa.int64())}

    def compute(rows: list[dict]) -> list[tuple]:
        made = [cutter.cut(row["key"], row["text"]) for row in rows]
        return list(zip(*made, strict=True)) if made else [()] * len(fields)

    cut = add_columns(docs.withColumn(name, source), name, compute, fields)
    return cut.withColumn(name, F.col(name).cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``cut_middles`` made ``output`` from."""
    middle = F.substring_index(output, MIDDLE, -1)
    front = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(front, SUFFIX, 1), PREFIX, -1), middle,
                   F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle,
                   F.substring_index(F.substring_index(front, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
