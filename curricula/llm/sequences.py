"""Documents to token sequences of a fixed length, packed tightly.

Whole texts are tokenised; only documents longer than a sequence are cut.  The
packing plan (see ``bins``) is computed from the number of pieces of each
length, and every piece finds its place from its rank among the pieces of its
length, so neither texts nor pieces pass through one process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from curricula.llm.bins import plan_sequences
from curricula.operators.ranking import rank_within
from curricula.sources.sinks import stored

ID = np.dtype("<u4")
WORDS_KEPT, WORDS_AT_ONCE = 400_000, 500
# Letters and the marks that end a word are always separate tokens.
LETTER_THEN_MARKS = r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff])([!-/:-@\[-`{-~]+)(\s|$)"
# Arrow splits words at these characters; tokenizers don't count them as white space.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
BETWEEN = "\x01"


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space and case.

    Such a tokenizer treats every stretch between white space by itself, so
    each distinct word is tokenised once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._encode(BETWEEN)
        self.known: dict[str, bytes] = {}
        # Special tokens are found before a text is split into words.
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unlike_words = "|".join([f"[{NOT_SPACE}]", *map(re.escape, special)])

    def _encode(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype=ID).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of many words from one call, told apart by a character put between them."""
        ids = self._encode(f" {BETWEEN} ".join(words))
        ends = (np.flatnonzero(np.frombuffer(ids, ID) == np.frombuffer(self.between, ID)[0]) * ID.itemsize).tolist()
        if len(ends) != len(words) - 1 or len(self.between) != ID.itemsize:
            return [self._encode(word) for word in words]
        return [ids[a:b] for a, b in zip([0, *[e + ID.itemsize for e in ends]], [*ends, len(ids)], strict=True)]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, self.unlike_words)
        plain = pc.ascii_lower(pc.if_else(odd, "", texts))
        split = pc.utf8_split_whitespace(pc.replace_substring_regex(plain, LETTER_THEN_MARKS, r"\1 \2\3"))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = [word for word in distinct if word not in self.known]
        for i in range(0, len(new), WORDS_AT_ONCE):
            batch = new[i:i + WORDS_AT_ONCE]
            self.known.update(zip(batch, self._encode_words(batch), strict=True))
        # Copy every word's ids from one pool, where the distinct words' ids lie in a row.
        found = [self.known[word] for word in distinct]
        sizes = np.array([len(ids) // ID.itemsize for ids in found], dtype=np.int64)
        pool, first = np.frombuffer(b"".join(found), ID), np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        ids = pool[np.repeat(first[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        cuts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])].tolist()
        return [self._encode(texts[i].as_py()) if whole else ids[cuts[i]:cuts[i + 1]].tobytes()
                for i, whole in enumerate(odd.to_pylist())]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenize(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length and ids.

    Every document's ids are followed by ``end``; null and empty texts consist
    of it alone.  ``ids`` holds little-endian unsigned 32-bit numbers.
    ``tokenizer`` is the path of a vocabulary file that every executor can read.
    """
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], *[StructField(n, LongType()) for n in ("piece", "start", "length")],
                         StructField("ids", BinaryType())])
    stop = np.array([end], dtype=ID).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizers.setdefault(tokenizer, WordTokenizer(tokenizer))
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                texts = words.ids(part.column("text"))
                rows = [(i, n, n * length, ids[at:at + length * ID.itemsize])
                        for i, ids in enumerate(t + stop for t in texts)
                        for n, at in enumerate(range(0, len(ids), length * ID.itemsize))]
                of, piece, start, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int64()), pa.array(start, pa.int64()),
                     pa.array([len(x) // ID.itemsize for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return docs.mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, anything else).

    Sequences hold at most ``capacity`` tokens without gaps.  ``pieces`` is read
    several times and should be stored.  Which of several equally long pieces
    takes which place depends on a hash of doc_id.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_sequences(counts, capacity).runs)
    # Places of all lengths in one ascending line, for a binary search by length and rank.
    ahead = dict(zip(sorted(counts), np.cumsum([0] + [counts[n] for n in sorted(counts)]).tolist()))
    starts = np.array([ahead[run[0]] + run[1] for run in runs], dtype=np.int64)
    table = np.array(runs, dtype=np.int64).reshape(-1, 6)
    ranked = rank_within(pieces, ["length"], [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")], "_rank")
    names = [c for c in ranked.columns if c not in ("_rank", "sequence_id", "offset")]
    schema = StructType([ranked.schema[n] for n in names]
                        + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() - 1
            line = np.array([ahead[n] for n in size.tolist()], dtype=np.int64) + rank
            _, start, _, first, each, offset = table[np.searchsorted(starts, line, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names]
                + [pa.array(first + (rank - start) // each), pa.array(offset + (rank - start) % each * size)],
                names=schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Training sequences: every piece with its ids, its sequence_id and its offset there."""
    pieces = stored(tokenize(docs, tokenizer, length).withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = stored(pack(pieces.select("row", "doc_id", "piece", "length"), length)
                    .select("row", "sequence_id", "offset"), "places")
    return pieces.join(places, "row").drop("row")
