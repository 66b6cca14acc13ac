"""Fill-in-the-middle texts, against plain string slicing."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from curricula.llm.fill_middle import WideCharacters, cut_middles, restore

DOCS = "doc_id long, text string, n string, source string"


def slow(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text) if unit == "token" else list(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return text, len(units), "plain", None, None
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if order % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["token", "character"])
def test_equals_string_slicing(spark, unit):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "é", "漢", "😀", " ", "\n", "\x0b", "\xa0", "<", "P>", "<S", ">"], k=rng.randint(0, 40)))
             for _ in range(400)]
    rows = [(i, t, "old", "kept") for i, t in enumerate([*texts, None, "", " ", "é" * 300_000, "a b " * 100_000])]
    rows += [(None, "no id at all", "", ""), rows[7], rows[7]]
    made = cut_middles(spark.createDataFrame(rows, DOCS), unit=unit)
    assert made.columns == ["doc_id", "text", "source", "output", "n", "form", "prefix_chars", "middle_chars"]
    made = made.withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for r in made:
        assert (r["output"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == slow(r["doc_id"], r["text"], unit)
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_cuts_convert_both_ways():
    text = "aé漢😀z" * 3
    wide = WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    for n in range(len(text) + 1):
        assert wide.bytes(n) == len(text[:n].encode())
        assert wide.characters(wide.bytes(n)) == n


def test_no_documents(spark):
    assert cut_middles(spark.createDataFrame([], DOCS)).count() == 0
    with pytest.raises(ValueError, match="unit"):
        cut_middles(spark.createDataFrame([], DOCS), unit="line")
