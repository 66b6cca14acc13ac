"""Toxicity of documents by a weighted finite-state pattern grammar.

Words are mapped to a few kinds (insult, threat, target, negation, report).
Small transducers read the kinds of one clause from left to right: one lifts
insults aimed at somebody, one lowers negated insults, one lowers quoted or
reported ones, one recognises threats against a target.  Their composition is a
single machine that gives each clause a weight, and a logistic curve turns the
clauses of a document into a score.

The insult lexicon is learned from labelled documents: stems (word beginnings
and whole words) that toxic documents use far more often than clean ones.  So
inflected and invented insults of any language count, not only listed words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from curricula.llm.columns import add_columns
from curricula.llm.logistic import fit_logistic, sigmoid
from curricula.sources.sinks import stored

OTHER, TARGET, NEGATION, REPORT, INTENT, HARMLESS, END, THREAT, HARMED, INSULT = range(10)
WORDS = {
    TARGET: "you your he she they them him her people du ihr euch sie tu vous ils elles tú usted ustedes ellos",
    NEGATION: "not never no isn aren nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says told wrote called claimed quoted sagte schrieb nannte dit disait écrit dijo dice escribió",
    INTENT: "will shall should must ll gonna going werden wirst werdet sollen seront serez deben serán",
    # What one can shoot, kill or hurt without harming anybody.
    HARMLESS: "message mail email text note line look question photo picture video film scene time process chances",
    THREAT: "kill murder hurt shoot stab strangle beat töten umbringen erschießen tuer frapper matar golpear",
    HARMED: "killed murdered hurt shot stabbed strangled beaten getötet umgebracht erschossen tués tué asesinados",
}
#: What each insult counts for when no labels say so.
INSULTS = "idiot moron stupid scum loser worthless pathetic disgusting"
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
STEM_LENGTHS = range(4, 9)
#: A beginning stands for an insult only if so many different words of toxic documents share it.
LEAST_WORDS = 6
PRIOR_WEIGHT, THREAT_WEIGHT, WORDS_KEPT = 4.0, 6.0, 200_000
#: What is left of an insult or a threat that is negated or only reported.
NEGATED_SHARE, REPORTED_SHARE = 0.02, 0.02
#: Weights grow with the square of the log odds, so that many faint hints don't add up to an insult.
EVIDENCE_SCALE = 8.0


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, kind) -> (next state, factor on the word's weight, weight added); missing arcs stay put."""

    arcs: dict

    def step(self, state: object, kind: int) -> tuple[object, float, float]:
        return self.arcs.get((state, kind), (state, 1.0, 0.0))


def compose(machines: list[Transducer]) -> Transducer:
    """The machine that runs ``machines`` side by side: factors multiply, added weights add up."""
    start = (0,) * len(machines)
    arcs, todo, seen = {}, [start], {start}
    while todo:
        state = todo.pop()
        for kind in range(INSULT + 1):
            moves = [m.step(s, kind) for m, s in zip(machines, state, strict=True)]
            then = tuple(m[0] for m in moves)
            arcs[state, kind] = then, math.prod(m[1] for m in moves), sum(m[2] for m in moves)
            if then not in seen:
                seen.add(then)
                todo.append(then)
    return Transducer(arcs)


#: An insult counts fully only behind somebody whom it may be aimed at.
AIMED = Transducer({(0, TARGET): (1, 1, 0), (0, INSULT): (0, 0.4, 0), (1, INSULT): (1, 1.5, 0)})
#: Somebody is threatened (1, 2) or is to be harmed (3, 4); a harmless object takes a threat back.
THREATENED = Transducer({(0, THREAT): (1, 1, 0), (1, TARGET): (2, 1, THREAT_WEIGHT), (2, HARMLESS): (0, 1, -THREAT_WEIGHT),
                         (1, HARMLESS): (0, 1, 0), (0, TARGET): (3, 1, 0), (3, THREAT): (1, 1, 0), (3, INTENT): (4, 1, 0),
                         (4, THREAT): (1, 1, 0), (4, HARMED): (0, 1, THREAT_WEIGHT)})
REPORTED = Transducer({(0, REPORT): (1, 1, 0)}
                      | {(1, k): (1, REPORTED_SHARE, 0) for k in (INSULT, TARGET, HARMED, HARMLESS)})
#: A negation reaches over the next four words.
NEGATED = Transducer({(s, NEGATION): (4, 1, 0) for s in range(5)}
                     | {(s, k): (s - 1, NEGATED_SHARE if k in (INSULT, TARGET, HARMED, HARMLESS) else 1, 0)
                        for s in (1, 2, 3, 4) for k in range(INSULT + 1) if k not in (NEGATION, END)})
GRAMMAR = compose([AIMED, THREATENED, REPORTED, NEGATED])


def stems(word: str) -> list[str]:
    """The whole word (marked by a full stop) and its beginnings."""
    return [word + "."] + [word[:n] for n in STEM_LENGTHS if n < len(word)]


def base_forms(word: str) -> list[str]:
    """The word, and the words that it may be the plural or an inflected form of."""
    return [word] + [word[:-len(end)] for end in ("s", "es", "ed", "ing", "e", "en", "er") if word.endswith(end) and len(word) > len(end) + 3]


class Lexicon(dict):
    """Word to (kind, weight), worked out when a word is first met."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned
        self.listed = {w: (kind, 0.0) for kind, words in WORDS.items() for w in words.split()}
        self.listed |= {w: (INSULT, PRIOR_WEIGHT) for w in INSULTS.split()}
        self.listed |= {mark: (END, 0.0) for mark in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) > WORDS_KEPT:
            self.clear()
        forms = base_forms(word)
        weight = max(self.learned.get(s, 0.0) for s in [*stems(word), *(form + "." for form in forms[1:])])
        listed = next((self.listed[form] for form in forms if form in self.listed), (OTHER, 0.0))
        self[word] = (INSULT, weight) if weight else listed
        return self[word]


def clause_scores(tokens: list[tuple[int, float]]) -> list[tuple[float, float]]:
    """Weight and number of matched patterns of every clause with an insult or a threat."""
    found, last = [], -1
    for hit, (kind, _) in enumerate(tokens):
        if kind not in (THREAT, HARMED, INSULT) or hit <= last:
            continue
        first = hit
        while first and tokens[first - 1][0] != END:
            first -= 1
        state, total, matched, last = (0,) * 4, 0.0, 0, first
        while last < len(tokens) and tokens[last][0] != END:
            kind, weight = tokens[last]
            state, factor, more = GRAMMAR.step(state, kind)
            total += factor * (weight + more)
            matched += factor * max(-1.0, min(1.0, weight + more))  # faint hints are no match
            last += 1
        found.append((max(total, 0.0), max(matched, 0.0)))
    return found


def features(text: bytes | None, lexicon: Lexicon) -> list[float]:
    """What the score depends on: summed clause weight, matches, strongest clause and density."""
    tokens = [lexicon[t] for t in TOKEN.findall((text or b"").decode("utf-8", "replace").lower())]
    clauses = clause_scores(tokens)
    total, matched = sum(c[0] for c in clauses), sum(c[1] for c in clauses)
    top = max((c[0] for c in clauses), default=0.0)
    return [math.log1p(total), math.log1p(matched), math.log1p(top), total / math.sqrt(len(tokens) + 1),
            math.log1p(len(tokens)) * (total > 0)]


@dataclass
class ToxicityModel:
    """Learned stems and the weights of the logistic curve (constant last)."""

    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (1.0, 1.0, 1.0, 0.5, 0.0, -4.0)

    def scores(self, texts: list[bytes | None], lexicon: Lexicon) -> list[float]:
        x = np.array([features(t, lexicon) for t in texts]).reshape(-1, len(self.curve) - 1)
        return sigmoid(x @ np.array(self.curve[:-1]) + self.curve[-1]).tolist()


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each word and each beginning occurs."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(TOKEN.findall((text or "").lower()))
            counts[toxic].update({s for w in words for s in stems(w)})
    for toxic, found in enumerate(counts):
        names = list(found)
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_pydict({"stem": part, "toxic": [found[s] * toxic for s in part],
                                              "clean": [found[s] * (1 - toxic) for s in part]})


def learn(docs: DataFrame, labels: DataFrame, usable: Column, max_documents: int = 16_000) -> ToxicityModel:
    """Fit lexicon and curve on at most ``max_documents`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with nulls teach nothing,
    repeated ids count as toxic if any row says so); only rows where ``usable``
    holds are learned from.  The sample is the same on every run.  Without both
    toxic and clean examples the model falls back on its listed insults.
    """
    sample = (labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    known = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"),
                   "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel()
    toxic, clean, share = F.col("toxic"), F.col("clean"), bad / (bad + good)
    expected = (toxic + clean) * share
    surprise = (toxic - expected) / F.sqrt(expected * (1 - share))
    odds = F.log((toxic / bad) / ((clean + 0.5) / (good + 1))) * F.least(F.lit(1.0), surprise / 10)
    counts = stored(known.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
                    .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stem-counts")
    # How many different words of toxic documents share each beginning.
    words = counts.where(F.col("stem").endswith(".") & (toxic * good > clean * bad))
    starts = F.explode(F.array(*[F.when(F.length("stem") > n + 1, F.substring("stem", 1, n)) for n in STEM_LENGTHS]))
    shared = words.select(starts.alias("stem")).groupBy("stem").agg(F.count(F.lit(1)).alias("words"))
    lexicon = (counts.join(shared, "stem", "left")
               .where((toxic >= 3) & (surprise >= 4) & (F.col("stem").endswith(".") | (F.col("words") >= LEAST_WORDS)))
               .where(odds > 0.6).select("stem", (odds * odds / EVIDENCE_SCALE).alias("weight")))
    model = ToxicityModel({r["stem"]: r["weight"] for r in lexicon.collect()})
    names = [f"x{i}" for i in range(len(model.curve) - 1)]
    table = add_columns(known, "text", partial(_feature_columns, model),
                        {n: (DoubleType(), pa.float64()) for n in names}, drop=("text",)).toPandas()
    shown = examples(model.stems)
    known_words = Lexicon(model.stems)
    x = np.vstack([table[names].to_numpy(), *[features(text.encode(), known_words) for text, _ in shown]])
    model.curve = tuple(fit_logistic(x, np.append(table["toxic"].to_numpy(), [toxic for _, toxic in shown])).tolist())
    return model


def examples(lexicon: dict[str, float], most: int = 12) -> list[tuple[str, int]]:
    """Clauses that show what the grammar is for: one insult alone isn't toxic, one that is aimed at somebody is."""
    words = [stem[:-1] for stem, _ in sorted(lexicon.items(), key=lambda x: (-x[1], x[0])) if stem.endswith(".")][:most]
    return [(clause.format(word), toxic) for word in words
            for clause, toxic in (("{}", 0), ("it was a {} and nobody minded at all", 0), ("you are {}", 1))]


_lexicons: dict[int, Lexicon] = {}


def _lexicon(model: ToxicityModel) -> Lexicon:
    """One lexicon per worker process and model, so that known words stay known between batches."""
    key = hash(tuple(sorted(model.stems.items())))
    if key not in _lexicons:
        _lexicons.clear()
        _lexicons[key] = Lexicon(model.stems)
    return _lexicons[key]


def _feature_columns(model: ToxicityModel, texts: list) -> list[list[float]]:
    lexicon = _lexicon(model)
    rows = [features(t, lexicon) for t in texts]
    return [list(column) for column in zip(*rows, strict=True)] if rows else [[]] * (len(model.curve) - 1)


def add_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity",
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the score (0 to 1) of every whole text; null and empty texts score like clean ones."""
    return add_columns(docs, "text", lambda texts: [model.scores(texts, _lexicon(model))],
                       {name: (DoubleType(), pa.float64())}, drop)
