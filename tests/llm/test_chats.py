"""Prefix trees of chats, against tries built in plain Python.  All turns here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from curricula.llm.chats import ID, _encode, build_trees, escape, read_trees, unescape

TURNS = "conv_id long, turn long, role string, text string, segment string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def chats(seed: int, count: int = 120) -> list[tuple]:
    """Conversations of few different turns, so that many share a beginning and some are equal."""
    rng, rows = random.Random(seed), []
    for conv in range(count):
        rows += [(conv, n, "assistant" if n % 2 else "user", rng.choice(["hi", "yes, é", "<s>no</s>"]), "kept")
                 for n in range(rng.randint(1, 6))]
    return rows


def in_order(rows: list[tuple]) -> dict:
    found = defaultdict(list)
    for conv, n, role, text, _ in rows:
        found[conv].append(((n is not None, n or 0), role or "", text or ""))
    return {conv: [(role, text) for _, role, text in sorted(turns)] for conv, turns in found.items()}


@pytest.mark.parametrize("text", ["", "<s>", "</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>", "<<s>>", "<\\\\", "s>"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "<s>" not in escape(text) and "</s>" not in escape(text)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_trees_hold_shared_turns_once(spark, partitions):
    rows = chats(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        trees = build_trees(spark.createDataFrame(rows, TURNS).repartition(5), RANKS)
        segments = [r.asDict(recursive=True) for r in trees.segments.collect()]
        last = {r["conv_id"]: r["segment"] for r in trees.conversations.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    told = in_order(rows)
    nodes = {tuple(turns[:n]) for turns in told.values() for n in range(1, len(turns) + 1)}

    def tokens(role, text):
        return np.concatenate([_encode(RANKS, f"<s>{role}\n"), _encode(RANKS, escape(text)), _encode(RANKS, "</s>")])

    assert sum(len(s["ids"]) // ID.itemsize for s in segments) == sum(len(tokens(*node[-1])) for node in nodes)
    streams = defaultdict(list)
    for s in sorted(segments, key=lambda s: (s["tree"], s["start"])):
        assert s["start"] == len(streams[s["tree"]])  # without gaps
        streams[s["tree"]] += np.frombuffer(s["ids"], ID).tolist()
        assert s["end"] == len(streams[s["tree"]])
        assert s["position"] == sum(a["end"] - a["start"] for a in s["ancestors"])
    of = {s["segment"]: s for s in segments}
    for conv, turns in told.items():  # what a conversation attends to is the conversation itself
        s = of[last[conv]]
        seen = [t for a in [*s["ancestors"], s] for t in streams[s["tree"]][a["start"]:a["end"]]]
        assert seen == np.concatenate([tokens(*turn) for turn in turns]).tolist()


def test_conversations_come_back(spark):
    rows = [*chats(3, 30), (100, None, None, None, ""), (100, 0, "user", "a\nb", None), (100, 0, "user", "a\nb", None),
            (101, 5, "odd\nrole é", "", ""), (102, 0, "assistant", "long " * 30_000, ""), (103, 0, "assistant", " " * 70_000, ""),
            (None, 0, "user", "no id", "")]
    read = read_trees(build_trees(spark.createDataFrame(rows, TURNS), RANKS), RANKS).collect()
    told = in_order(rows)
    assert len(read) == len(told) and {r["conv_id"] for r in read} == set(told)
    for r in read:
        turns = told[r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["learned"] == [text for role, text in turns if role == "assistant"]


def test_no_conversations(spark):
    trees = build_trees(spark.createDataFrame([], TURNS), RANKS)
    assert trees.segments.count() == 0 and read_trees(trees, RANKS).count() == 0
