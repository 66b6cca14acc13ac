"""Document quality from overlapping heuristics, without hand labels.

Simple labellers look at a text and vote low, good or nothing.  None of them is
reliable and they overlap, so expectation-maximisation estimates from their
agreement how often each one is right, and turns every combination of votes
into a probability that the text is good.  Those probabilities then train a
linear scorer on hashed word shapes, which also covers texts on which all
labellers abstain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType

from curricula.llm.columns import add_columns
from curricula.llm.logistic import fit_logistic, sigmoid

LOW, GOOD, ABSTAIN = "0", "1", "-"
SYMBOLS, UPPER, MARKS = b"#%&$*|<>{}[]=~^\\/@_+", bytes(range(65, 91)), b"!?"
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
PLAIN = re.compile(r"[\"'(]?(?:[^\W_]|['-])+[.,;:!?)]?")
SHAPES, WORDS_KEPT = 256, 100_000
#: Characters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Han.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
#: How their first bytes look in UTF-8; other texts need no closer look.
MAYBE_SPACELESS = re.compile(rb"[\xe3-\xe9\xef]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]")
WIDE_MARKS = str.maketrans("。，、！？；：（）「」『』《》", ".,,!?;:()" + '"' * 6)
#: So many labellers, the first ones, only recognise a defect.
DEFECTS = 4


def _share(text: bytes, chosen: bytes, of: int) -> float:
    return (len(text) - len(text.translate(None, chosen))) / max(of, 1)


def part_words(text: bytes) -> tuple[bytes, bool]:
    """The text with each character of a script without spaces as a word of its own, and whether it is mostly such."""
    if not MAYBE_SPACELESS.search(text):
        return text, False
    wide = text.decode("utf-8", "replace").translate(WIDE_MARKS)
    parted, found = SPACELESS.subn(r" \g<0>", wide)
    return parted.encode(), 2 * found > len(wide)


class PlainWords(dict):
    """Word to whether it is letters or digits with at most one mark after them."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = PLAIN.fullmatch(SPACELESS.sub("a", word.decode("utf-8", "replace"))) is not None
        return self[word]


_plain = PlainWords()


def votes(text: bytes | None) -> str:
    """One vote per labeller, in order: symbols, capitals, exclamation, stutter, variety, plain words, length.

    The first ``DEFECTS`` only recognise a defect and otherwise abstain.  In
    scripts without spaces single characters are counted as words; they repeat
    in any text, so variety says nothing there.
    """
    text, spaceless = part_words(text or b"")
    words = text.split()
    n = len(words)
    if not n:
        return ABSTAIN * 6 + LOW
    letters = len(text) - len(text.translate(None, LETTERS))
    variety, plain = len(set(words)) / n ** 0.8, sum(map(_plain.__getitem__, words)) / n
    return "".join([
        LOW if _share(text, SYMBOLS, n) > 0.15 else ABSTAIN,
        LOW if _share(text, UPPER, letters) > 0.3 else ABSTAIN,
        LOW if _share(text, MARKS, n) > 0.2 else ABSTAIN,
        LOW if sum(map(eq, words, words[1:])) / n > 0.1 else ABSTAIN,
        ABSTAIN if n < 50 or spaceless else LOW if variety < 0.5 else GOOD if variety > 1 else ABSTAIN,
        LOW if plain < 0.7 else GOOD if plain > 0.9 else ABSTAIN,
        LOW if n < 3 else GOOD if n > 100 else ABSTAIN,
    ])


class Shapes(dict):
    """Word to the bucket of its shape: runs of capitals, small letters and digits count as one."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", SPACELESS.sub("a", word))
        self[word] = crc32(re.sub(r"\d+", "9", shape).encode()) % (SHAPES - 1)
        return self[word]


_shapes = Shapes()


def shape_counts(text: bytes | None) -> np.ndarray:
    """Share of the words in each bucket; the last bucket counts words that repeat the one before."""
    words = part_words(text or b"")[0].decode("utf-8", "replace").split()
    counts = np.bincount(np.fromiter(map(_shapes.__getitem__, words), np.int64, len(words)), minlength=SHAPES)
    counts[-1] = sum(map(eq, words, words[1:]))
    return np.sqrt(counts / (len(words) + 10))


def _cast(patterns: list[str]) -> np.ndarray:
    """[p][j][v]: whether labeller j found combination p low (v = 0) or not (v = 1).

    Labellers of defects look at every text, so their abstaining means that it
    has no such defect.  The others abstain where they can't tell, mostly on
    short texts; that says nothing about quality and counts as neither.
    """
    return np.array([[[v == LOW, v == GOOD or (v == ABSTAIN and j < DEFECTS)] for j, v in enumerate(p)]
                     for p in patterns], dtype=float)


@dataclass
class VoteModel:
    """What expectation-maximisation found: share of good texts and each labeller's habits."""

    good: float
    #: rates[c][j][v]: how often labeller j finds texts of class c (0 low, 1 good) low or not, as in _cast.
    rates: np.ndarray

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """Probability of a good text for each combination of votes."""
        like = np.einsum("pjv,cjv->cp", _cast(patterns), np.log(self.rates))
        return sigmoid(like[1] - like[0] + np.log(self.good / (1 - self.good)))


def fit_votes(patterns: list[str], counts: list[int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over the distinct vote combinations and their counts."""
    cast, n = _cast(patterns), np.array(counts, dtype=float)
    low = cast[:, :, 0].sum(axis=1)
    good = np.where(low == 0, 0.95, np.where(low == 1, 0.4, 0.05))  # start: more objections, less trust
    for _ in range(rounds):
        weights = np.stack([n * (1 - good), n * good])
        rates = np.einsum("cp,pjv->cjv", weights, cast) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        model = VoteModel(float(np.clip(weights[1].sum() / n.sum(), 0.01, 0.99)), rates)
        good = model.posterior(patterns)
    return model


def draw_sample(docs: DataFrame, share: float) -> DataFrame:
    """text and draw of about ``share`` of the documents, each drawn by itself, also among copies of one text."""
    return (docs.select("text", F.xxhash64("text", "doc_id").alias("draw"))
            .where(F.pmod("draw", F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))))


def learn(docs: DataFrame, max_documents: int = 10_000) -> np.ndarray | None:
    """Weights of the linear scorer (constant last); None for an empty table.

    The labellers' accuracies come from the votes on all documents.  The linear
    scorer is fitted on about ``max_documents`` of them, the same every time.
    """
    voted = add_columns(docs.select("text"), "text", lambda texts: [[votes(t) for t in texts]],
                        {"votes": (StringType(), pa.string())}, drop=("text",))
    found = voted.groupBy("votes").count().orderBy("votes").collect()
    if not found:
        return None
    model = fit_votes([r["votes"] for r in found], [r["count"] for r in found])
    total = sum(r["count"] for r in found)
    sample = add_columns(draw_sample(docs, max_documents / total), "text",
                         lambda texts: [[votes(t) for t in texts], [shape_counts(t).tolist() for t in texts]],
                         {"votes": (StringType(), pa.string()),
                          "shapes": (ArrayType(FloatType()), pa.list_(pa.float32()))}, drop=("text",))
    sample = sample.orderBy("draw", "votes", "shapes").limit(2 * max_documents).toPandas()
    if sample.empty:
        return None
    return fit_logistic(np.stack(sample["shapes"].to_numpy()).astype(float),
                        model.posterior(sample["votes"].tolist()), ridge=20.0, steps=12)


def add_quality(docs: DataFrame, weights: np.ndarray | None, name: str = "quality",
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the probability (0 to 1) that a text is good; texts without words get 0."""
    def scores(texts: list[bytes | None]) -> list[list[float]]:
        if weights is None or not texts:
            return [[0.0] * len(texts)]
        good = sigmoid(np.stack([shape_counts(t) for t in texts]) @ weights[:-1] + weights[-1])
        return [[float(g) if t and t.strip() else 0.0 for t, g in zip(texts, good, strict=True)]]

    return add_columns(docs, "text", scores, {name: (DoubleType(), pa.float64())}, drop)
