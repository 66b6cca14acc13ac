"""Full-text matching against a plain Python matcher, and request answers."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F
from curricula.operators import requests as R
from curricula.schema import CATALOG

from conftest import rows

# Made-up catalog rows with accents, plurals, keywords and missing fields.
COURSES = [
    ("c1", "Café Basics", "Learn the basics of brewing", ["Food", "Drinks"]),
    ("c2", "Learning Pythons", "Snakes and studies of flies", None),
    ("c3", "Data Science", "Data science with Python", ["Data", None, "Science"]),
    ("c4", "Naïve Bayes", None, ["ML"]),
    ("c5", None, "Ñandú watching in the wild", []),
    ("c6", "Big-Data Pipelines", "bigdata at scale", ["Data Eng"]),
    ("c7", "C++ primer", "ab" * 5000, None),
]
QUERIES = ["python", "PYTHONS", "café", '"data sci"', '"ata sc"', "data -science", "studies",
           "stud", "-python", "  ", "the", '"basics"', "naive", "ñandu", '"big-data" pipeline',
           "fly", "big -bigdata", '"" ml', "Data Eng", '"++"', '"++" "primer"', '"primer" "++"', '""',
           '"-" "data"', '"' + "ab" * 60 + '"', '" "']


def _fold(s):
    return regex.sub(r"\p{M}+", "", unicodedata.normalize("NFD", s.lower()))


def _stem(t):
    if re.search(r"(?<![ea])ies$", t):
        return t[:-3] + "y"
    if re.search(r"(?<![aeo])es$", t):
        return t[:-2] + "e"
    if re.search(r"(?<![us])s$", t):
        return t[:-1]
    return t


def _terms(s, stop):
    out = [p for p in regex.split(r"[^\p{L}\p{N}]+", _fold(s)) if p and p not in stop]
    return [x for x in (_stem(p) for p in out) if x]


def brute_force(stop):
    fields = {cid: [x for x in [t, d, *(kw or [])] if x is not None] for cid, t, d, kw in COURSES}
    result = set()
    for q in QUERIES:
        if not q.strip():
            continue
        phrases = [_fold(p) for p in re.findall(r'"([^"]*)"', q)]
        words = [w for w in re.split(r"\s+", re.sub(r'"[^"]*"', "\u0001", q)) if w]
        terms = set(_terms(" ".join(w for w in words if not w.startswith("-")), stop))
        excl = set(_terms(" ".join(w[1:] for w in words if w.startswith("-")), stop))
        for cid, fs in fields.items():
            toks = {t for f in fs for t in _terms(f, stop)}
            hit = bool(terms & toks) or (bool(phrases) and not terms)
            if hit and all(any(p in _fold(f) for f in fs) for p in phrases) and not (excl & toks):
                result.add((q, cid))
    return result


def catalog(spark):
    rows = [(cid, t, d, kw, "English", "beginner", ("S", "u"), f"l/{cid}", "", None, None, None)
            for cid, t, d, kw in COURSES]
    return spark.createDataFrame(rows, CATALOG)


def test_odd_ids_and_limits(spark):
    rows = [("a" * 24, "5d"), ("a" * 24 + "\n", "7f"), ("A" * 24, " 3.9 "), (None, None), ("a" * 23, "99")]
    table = spark.createDataFrame(rows, "id string, raw string")
    got = table.select(R.valid_id(F.col("id")), R.similar_limit(F.col("raw"))).collect()
    assert [tuple(r) for r in got] == [(True, 10), (False, 10), (True, 3), (False, 10), (False, 50)]
