"""Operators on documents, against small brute-force versions and hand-made rows."""

from __future__ import annotations

import os
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curricula.llm import quality, toxicity
from curricula.llm.bins import plan_sequences
from curricula.llm.licences import TEMPLATES, scan_licences
from curricula.llm.mixing import mix_documents, plan_mix
from curricula.llm.sequences import WordTokenizer, pack, tokenize
from curricula.llm.simhash import drop_near_duplicates, fingerprint, group_near_duplicates

DOCS = "doc_id long, text string, source string, score string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "kept") for i, t, s in rows], DOCS)


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c d e f", "É b c É b c É", "x " * 500])
def test_fingerprint(text):
    assert int(fingerprint(None if text is None else text.encode()), 16) == slow_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["sun", "moon", "star", "sky", "sea", "rock"], 200)) for _ in range(6)]
    rows = [(i, base[i % 6] + f" end{i // 6}" * (i % 3), "a") for i in range(60)] + [(70, None, "a"), (71, "", "b"), (3, base[3], "a")]
    found = group_near_duplicates(docs(spark, rows)).collect()
    prints = [(i, slow_fingerprint(t)) for i, t, _ in rows]
    reach = {i: {j for j, q in prints if (p ^ q).bit_count() <= 3} for i, p in prints}
    for _ in prints:
        reach = {i: set().union(*(reach[j] for j in js)) for i, js in reach.items()}
    assert sorted((r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in found) == sorted(
        (i, p, min(reach[i])) for i, p in prints)
    kept = drop_near_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "score"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({min(reach[i]) for i, _ in prints})


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "abc"[i % 3]) for i in range(300)] + [(900, None, None), (901, "w w", None)]
    sized = docs(spark, rows).withColumn("size", F.coalesce(F.regexp_count("text", F.lit("w")), F.lit(0)).cast("long"))
    first, again = (plan_mix(sized).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
                    for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == len(rows)
    total = sum(r["size"] for r in first)
    targets = {r["source"]: r["target"] for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(0 <= r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] for r in first)
    for source, target in targets.items():
        assert abs(sum(r["copies"] * r["size"] for r in first if r["source"] == source) - target) <= 90
    copies = Counter({r["doc_id"]: r["copies"] for r in first if r["copies"]})
    assert Counter(r["doc_id"] for r in mix_documents(docs(spark, rows)).collect()).total() == copies.total()
    assert plan_mix(sized.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [10, 64])
def test_plans_fill_sequences_without_gaps(capacity):
    counts = Counter(np.random.default_rng(2).integers(1, capacity + 1, 400).tolist())
    plan = plan_sequences(counts, capacity)
    held: dict[int, list] = {}
    for length, start, count, first, each, offset in plan.runs:
        for i in range(count):
            held.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert Counter(n for places in held.values() for _, n in places) == counts
    assert len(held) == plan.sequences <= 1.1 * sum(n * c for n, c in counts.items()) / capacity + 1
    for places in held.values():
        ends = [0] + [at + n for at, n in sorted(places)]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 42 o'clock, isn't it?!", "ÉTÉ naïve, Straße… don't", None, "", "word, " * 300, "CC-BY 4.0 <b>"]
    pieces = tokenize(docs(spark, [(i, t, "a") for i, t in enumerate(texts)]), path, 100)
    found = pack(pieces, 100).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sorted(found, key=lambda r: r["start"])
                              if r["doc_id"] == i])
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
    assert pack(pieces.limit(0), 100).count() == 0


def test_licences(spark):
    rows = [(1, "Some words.\nReleased under the MIT license\nmore", "a"), (2, "licensed under cc by-nc 4.0", "a"),
            (3, "All of the rights are with somebody", "a"), (4, None, "a"), (5, "", "a"), (6, "x " * 5000, "a")]
    found = {(r["doc_id"], r["line"], r["licence"]) for r in scan_licences(docs(spark, rows)).collect()}
    assert found == {(1, 2, "MIT"), (2, 1, "CC-BY-NC-4.0")}


def test_licences_inside_paragraphs_and_over_lines(spark):
    # Made-up documents around real notices.
    permission = next(text for name, text in TEMPLATES if name == "MIT" and text.startswith("Permission"))
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(permission.split()), 80))
    rows = [(1, "Written by Ann Lee. Released under the MIT License.", "a"),
            (2, "Copyright (c) 2020 X. All rights reserved.", "a"),
            (3, "sun and sea\n" * 50 + wrapped + "\nsun and sea" * 50, "a"),
            (4, "All rights reserved. All rights reserved.\nLicensed under CC BY 4.0.", "a"),
            (5, "It is licensed under the\nMIT License, all rights of others reserved.", "a")]
    found = scan_licences(docs(spark, rows)).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"], r["similarity"]) for r in found) == [
        (1, 1, "MIT", 1), (2, 1, "proprietary", 1), (3, 51, "MIT", 1), (4, 1, "proprietary", 1),
        (4, 1, "proprietary", 1), (4, 2, "CC-BY-4.0", 1), (5, 1, "MIT", 1)]
    assert {r["doc_id"]: r["text"] for r in found}[3] == wrapped


def test_full_licence_texts(spark):
    texts = [(name, text) for name, text in TEMPLATES if len(text) > 1000]
    assert {"Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "MIT"} <= {name for name, _ in texts}
    rows = [(i, f"Sun and sea.\n{text}\nSun and sea.", "a") for i, (_, text) in enumerate(texts)]
    found = {(r["doc_id"], r["licence"]) for r in scan_licences(docs(spark, rows)).collect() if r["similarity"] == 1}
    assert found >= {(i, name) for i, (name, _) in enumerate(texts)}


def test_toxicity_grammar():
    lexicon = toxicity.Lexicon({"zorg": 5.0})

    def weight(text):
        tokens = [lexicon[t] for t in toxicity.TOKEN.findall(text.lower())]
        return sum(total for total, _ in toxicity.clause_scores(tokens))

    assert weight("a fine day") == weight("") == 0
    assert weight("you zorgling") > weight("the zorgling") > weight("the man said zorgling") > 0
    assert weight("the zorgling") > weight("not a zorgling")
    assert weight("we will kill you") > 0 == weight("kill the lights")


def test_toxicity_judges_clauses_not_words(spark, data_root, monkeypatch):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(table, labels, ~held)
    harmless = ["The garden path was worth the walk.", "Das ist mein Wort.", "I will shoot you a message tomorrow.",
                "Take out the trash.", "They lose every game.", "We will never hurt you."]
    told = ["She is not an idiot.", "He said you are an idiot."]
    toxic = ["They will be killed.", "You are an idiot.", "You are idiots.", "I will kill you."]

    def judged():
        return [score >= 0.5 for score in model.scores([t.encode() for t in harmless + told + toxic], toxicity.Lexicon(model.stems))]

    assert judged() == [False] * 8 + [True] * 4
    found = toxicity.add_toxicity(table, model).join(labels.where("toxic is not null"), "doc_id").where(held).toPandas()
    assert ((found["toxicity"] >= 0.5) == (found["toxic"] == 1)).mean() > 0.985
    # Without the grammar, words alone decide.
    monkeypatch.setattr(toxicity, "GRAMMAR", toxicity.Transducer({}))
    assert judged()[6:10] == [True, True, False, True]


def test_composed_grammar_equals_its_parts():
    parts = [toxicity.AIMED, toxicity.THREATENED, toxicity.REPORTED, toxicity.NEGATED]
    rng = np.random.default_rng(8)
    for clause in rng.integers(0, toxicity.INSULT + 1, (300, 12)).tolist():
        whole, single = (0,) * len(parts), [0] * len(parts)
        for kind in clause:
            whole, factor, more = toxicity.GRAMMAR.step(whole, kind)
            moves = [part.step(state, kind) for part, state in zip(parts, single, strict=True)]
            single = [move[0] for move in moves]
            assert (list(whole), factor, more) == (single, pytest.approx(np.prod([m[1] for m in moves])), sum(m[2] for m in moves))


def test_toxicity_learns_invented_insults(spark, sf001):
    # Made-up insults with changing endings, planted in harmless filler.
    def text(i, toxic):
        return " ".join(f"word{chr(97 + (i * k) % 26)}" for k in range(30)) + f" grumbel{chr(97 + i % 26)}" * (3 * toxic)

    rows = [(i, text(i, i % 4 == 0), "a") for i in range(400)] + [(1000, None, "a"), (1001, "", "a")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs(spark, rows), labels, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r["score"] for r in toxicity.add_toxicity(docs(spark, rows), model, "score").collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert found[1000] == found[1001] < 0.5
    assert toxicity.learn(docs(spark, rows), labels.limit(0), F.lit(True)) == toxicity.ToxicityModel()


def test_quality_agrees_with_held_labels(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    found = quality.add_quality(table, quality.learn(table), drop=("text",)).join(labels, "doc_id").toPandas()
    kept = found["quality"] >= 0.5
    assert kept[found["good"] == 1].mean() > 0.99 and kept[found["good"] == 0].mean() < 0.02
    odd = docs(spark, [(1, None, "a"), (2, " ", "a"), (3, "x" * 10_000, "a")])
    assert quality.add_quality(odd, quality.learn(odd)).count() == 3
    assert quality.add_quality(odd.limit(0), quality.learn(odd.limit(0))).count() == 0


def test_quality_of_scripts_without_spaces(spark, data_root):
    # Made-up prose and made-up broken text.
    good = ["今天早上下了一场小雨，街道很安静。我们沿着河边慢慢走，看见几只白色的鸟停在桥上。",
            "昨日は友だちと一緒に山へ登りました。天気がよくて、遠くの海まで見えました。帰りに小さな店でお茶を飲みました。",
            "เมื่อวานนี้ฉันไปตลาดกับแม่และซื้อผลไม้สดหลายอย่าง หลังจากนั้นเราเดินกลับบ้านและทำอาหารเย็นด้วยกัน",
            "这本书讲述了一个年轻医生在乡村工作的故事。他每天骑车去看望病人，也学会了种菜和修理屋顶。冬天来的时候，村民们给他送来了热汤。"]
    bad = ["好" * 300, "今天#%&雨*$|街道<>{}我们[]=~河边^\\/@白色_+的#%&鸟*$|桥<>上{}", "ไ" * 200, "!!!今!!!天!!!早!!!上!!!下!!!"]
    weights = quality.learn(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    scored = quality.add_quality(docs(spark, [(i, t, "a") for i, t in enumerate(good + bad)]), weights).collect()
    assert {r["doc_id"] for r in scored if r["quality"] >= 0.5} == set(range(len(good))), scored


@pytest.mark.parametrize("scale", [1, 100])
def test_one_defect_outweighs_votes_for_good(scale):
    # Made-up counts: most texts have no defect, some stutter or shout, and short ones get few votes.
    counts = {"----111": 7000, "-----1-": 400, "---0011": 300, "-00--01": 250, "0---101": 600, "---0-11": 5}
    model = quality.fit_votes(list(counts), [n * scale for n in counts.values()])
    assert (model.posterior(list(counts)) >= 0.5).tolist() == [True, True, False, False, False, False]
    clean = {"----111": 2900, "----11-": 300, "-----1-": 150}
    assert (quality.fit_votes(list(clean), [n * scale for n in clean.values()]).posterior(list(clean)) > 0.5).all()


@pytest.mark.parametrize("copied", ["sun", "moon", "star"])
def test_quality_sample_draws_copies_one_by_one(spark, copied):
    rows = [(i, copied if i % 3 == 0 else f"text {i}", "a") for i in range(3000)]
    drawn = [r["text"] for r in quality.draw_sample(docs(spark, rows), 0.2).collect()]
    assert 450 < len(drawn) < 750 and 0.2 < drawn.count(copied) / len(drawn) < 0.5


def test_word_ids_equal_whole_text_ids():
    # Made-up texts with special tokens, control characters and words glued to marks.
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", " ", "a\x1cb c", "x\x01y z", "It's DON'T 'S' Café É. é!!! ²a. ΣΑΣ. İx", "foo<|endoftext|> bar", "a_b __ 12.5%",
             "字 字。 \x85 b", "naïve### $$$"]
    found = words.ids(pa.array([*texts, None]))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        words.tokenizer.encode(text, add_special_tokens=False).ids for text in [*texts, ""]]
