"""Word rates of sources, against exact arithmetic on every single term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from curricula.llm.source_divergence import source_divergence

DOCS = "text string, lang string, source string, term string, value long"


def slow(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    found = []
    for lang, own in sources.items():
        kept = [w for w, n in documents[lang].items() if n >= least]

        def rates(count: Counter, kept: list = kept) -> dict:
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def gap(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        of = {s: rates(counts[lang, s]) for s in own}
        whole = rates(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = [(-sum(gap(of[s][w], of[o][w]) for w in kept), o.encode(), o) for o in own - {s}]
            terms = [(-gap(of[s][w], whole[w]), w.encode(), w) for w in kept
                     if counts[lang, s][w] and of[s][w] > whole[w]]
            for part, items, most in ("pair", pairs, len(pairs)), ("term", terms, top):
                found += [(lang, s, part, item, -value, rank)
                          for rank, (value, _, item) in enumerate(sorted(items)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("least,top", [(1, 3), (10, 10), (1000, 10)])
def test_equals_exact_arithmetic(spark, least, top):
    rng = random.Random(least)
    words = ["sun", "Sun", "SÉA", "séa", "漢字", "x-ray", "rock", "😀", "z", "É", "\x7f", "a1b"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "B", "é", None, ""]), "clash", 1) for _ in range(300)]
    rows += [("only here", "fr", "a", None, None), (None, "it", None, None, None), ("tie tie", "en", "a", "", 0)] * 2
    rows += [("sun " * 50_000, "en", "b", "", 0)]
    got = source_divergence(spark.createDataFrame(rows, DOCS).repartition(3), least, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == slow(rows, least, top)


def test_table_of_terms_is_not_broadcast(spark, capsys):
    rows = [(" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(5000)), "en", source,
             "", 0) for source in "ab"]
    source_divergence(spark.createDataFrame(rows, DOCS), 1).explain()
    lines = capsys.readouterr().out.splitlines()
    sent = [i for i, line in enumerate(lines) if "BroadcastExchange" in line]
    assert sent
    for i in sent:
        depth = lines[i].index("BroadcastExchange")
        below = [line for line in lines[i + 1:] if line.strip()]
        end = next((n for n, line in enumerate(below) if len(line) - len(line.lstrip(" :+-")) <= depth), len(below))
        assert not any("FileScan" in line and "term#" in line.split("]")[0] for line in below[:end])


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
