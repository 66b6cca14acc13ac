"""Chats as training sequences that hold shared beginnings only once.

Conversations that start with the same turns form a prefix tree.  Its tokens
are laid out depth first: each distinct conversation adds one segment, the
turns that no earlier conversation of the tree has.  A segment knows the
position of its first token within its conversation, and the stretches of the
tree before it that its tokens may attend to, so a model sees every
conversation as if it stood alone.

Trees may be of any size.  Conversations are sorted by their turns over all
partitions; each partition lays out its own stretch and continues where the one
before it ended.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import blake2b
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.session import shared_dir
from curricula.sources.sinks import stored

#: A turn reads START role, line break, text, STOP.
START, STOP = "<s>", "</s>"
CONTROL, ESCAPED = re.compile(r"<(\\*)(/?s>)"), re.compile(r"<\\(\\*)(/?s>)")
TURN = re.compile(f"{START}(.*)\n((?s:.*?)){STOP}")
#: How byte-pair vocabularies of this kind cut texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID = np.dtype("<u4")
CHARS_AT_ONCE, CHATS_AT_ONCE = 50_000, 64
SPAN = "array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as ranks:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=found, special_tokens={})


def _encode(tokenizer: str, text: str) -> np.ndarray:
    encoding = _encoding(tokenizer)
    parts = [encoding.encode_to_numpy(text[i:i + CHARS_AT_ONCE], disallowed_special=())
             for i in range(0, len(text), CHARS_AT_ONCE)]
    return np.concatenate(parts).astype(ID) if parts else np.empty(0, ID)


def _format(tokenizer: str, turns: list[dict], learned: str) -> dict:
    """Token ids of one conversation, a digest and the length of each turn, and where the learned texts lie."""
    ids, path, sizes, loss, at = [], [], [], [], 0
    for turn in turns:
        role = escape(turn["role"].encode("unicode_escape").decode())
        text = _encode(tokenizer, escape(turn["text"]))
        parts = [_encode(tokenizer, f"{START}{role}\n"), text, _encode(tokenizer, STOP)]
        joined = np.concatenate(parts)
        if turn["role"] == learned:
            loss.append({"start": at + len(parts[0]), "end": at + len(parts[0]) + len(text)})
        ids.append(joined)
        path.append(blake2b(joined.tobytes(), digest_size=16).digest())
        sizes.append(len(joined))
        at += len(joined)
    return {"ids": np.concatenate(ids).tobytes(), "path": path, "sizes": sizes, "loss": loss,
            "segment": blake2b(b"".join(path), digest_size=16).hexdigest()}


@dataclass
class Branch:
    """The conversation laid out last: its turns, where each one lies (segment, start, end), and the tree's length."""

    path: list[bytes] = field(default_factory=list)
    spans: list[tuple[str, int, int]] = field(default_factory=list)
    length: int = 0

    def shared(self, path: list[bytes]) -> int:
        """How many turns at the beginning of ``path`` are laid out already."""
        return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(self.path, path, strict=False)))

    def follow(self, segment: str, path: list[bytes], sizes: list[int]) -> int:
        """Lay out the turns of ``path`` that are new; returns how many were there already."""
        known = self.shared(path)
        at = self.length if known else 0
        self.path, self.spans = path, self.spans[:known]
        for size in sizes[known:]:
            self.spans.append((segment, at, at + size))
            at += size
        self.length = at
        return known

    def after(self, first_path: list[bytes], first_sizes: list[int], last: Branch) -> Branch:
        """The branch at the end of a partition that began with ``first_path`` and by itself ended with ``last``."""
        known = self.shared(first_path)
        if not known or last.path[0] != first_path[0]:
            return last
        shift = self.length - sum(first_sizes[:known])
        kept = min(known, Branch(first_path).shared(last.path))
        return Branch(last.path, self.spans[:kept] + [(s, a + shift, b + shift) for s, a, b in last.spans[kept:]],
                      last.length + shift)


@dataclass(frozen=True)
class ChatTrees:
    """``segments`` hold the tokens of all trees; ``conversations`` name the segment that each conv_id ends in.

    Columns of ``segments``: tree, segment, start and end (token offsets in the
    tree), position (of its first token within the conversation; the others
    follow), ids (little-endian unsigned 32-bit), loss (offsets in the tree of
    the texts to learn) and ancestors (segment, start, end: what the tokens may
    attend to besides earlier ones of their own segment).
    """

    segments: DataFrame
    conversations: DataFrame


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHATS_AT_ONCE):
            yield from batch.slice(start, CHATS_AT_ONCE).to_pylist()


def build_trees(turns: DataFrame, tokenizer: str, learned: str = "assistant") -> ChatTrees:
    """Merge conversations that share initial turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  The
    turns of a conversation are ordered by turn (null first), then role and
    text, and repeated rows stay.  Null roles and texts count as empty; rows
    without conv_id make up one conversation.  ``learned`` is the role whose
    texts are to be learned.  ``tokenizer`` is the path of a file of byte-pair
    ranks that every executor can read.  Equal conversations share a segment.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def lay_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHATS_AT_ONCE):
                part = batch.slice(start, CHATS_AT_ONCE)
                made = [_format(tokenizer, chat, learned) for chat in part.column("turns").to_pylist()]
                arrays = [pa.array([m[name] for m in made], arrow) for name, arrow in (
                    ("segment", pa.string()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                    ("ids", pa.binary()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *arrays],
                                                 names=["conv_id", "segment", "path", "sizes", "ids", "loss"])

    chats = stored(turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                   .mapInArrow(lay_text, f"conv_id {kind}, segment string, path array<binary>, sizes array<long>, "
                                         f"ids binary, loss {SPAN}")
                   .withColumn("row", F.monotonically_increasing_id()), "chats")
    places = _lay_out(chats.groupBy("segment")
                      .agg(F.min("row").alias("row"), F.first("path").alias("path"), F.first("sizes").alias("sizes")))
    own = F.filter("loss", lambda span: span.start >= F.col("position"))
    moved = F.transform(own, lambda span: F.struct((span.start - F.col("position") + F.col("start")).alias("start"),
                                                   (span.end - F.col("position") + F.col("start")).alias("end")))
    segments = (places.join(chats.select("row", "ids", "loss"), "row")
                .select("tree", "segment", "start", "end", "position",
                        F.expr(f"substring(ids, cast({ID.itemsize} * position + 1 as int))").alias("ids"),
                        moved.alias("loss"), "ancestors"))
    return ChatTrees(stored(segments, "chat-trees"), chats.select("conv_id", "segment"))


def _lay_out(distinct: DataFrame) -> DataFrame:
    """Places of distinct conversations (segment, row, path, sizes) in their trees.

    Only the first and the last conversation of each partition pass through the
    caller's process.
    """
    shared_dir(distinct.sparkSession)
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that both passes below see the same partitions.
    ordered = (distinct.repartitionByRange(parts, "path").sortWithinPartitions("path")
               .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, first = Branch(), None
        for row in _rows(batches):
            first = first or row
            branch.follow(row["segment"], row["path"], row["sizes"])
        if first:
            spans = [dict(zip(("segment", "start", "end"), span, strict=True)) for span in branch.spans]
            yield pa.RecordBatch.from_pylist([{
                "part": first["part"], "first": first["path"], "sizes": first["sizes"], "last": branch.path,
                "spans": spans, "length": branch.length}], pa.schema([
                    ("part", pa.int32()), ("first", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                    ("last", pa.list_(pa.binary())), ("spans", pa.list_(ANCESTOR)), ("length", pa.int64())]))

    before, at = {}, Branch()
    for row in sorted(ordered.mapInArrow(
            ends, "part int, first array<binary>, sizes array<long>, last array<binary>, "
                  "spans array<struct<segment: string, start: long, end: long>>, length long").collect()):
        before[row["part"]] = at
        at = at.after(list(map(bytes, row["first"])), row["sizes"],
                      Branch(list(map(bytes, row["last"])), [tuple(s) for s in row["spans"]], row["length"]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, made = None, []
        for row in _rows(batches):
            start = branch or before[row["part"]]
            branch = branch or Branch(start.path, start.spans, start.length)
            known = branch.follow(row["segment"], row["path"], row["sizes"])
            above = [(name, list(spans)) for name, spans in groupby(branch.spans[:known], key=lambda span: span[0])]
            made.append({"row": row["row"], "segment": row["segment"], "tree": row["path"][0].hex(),
                         "start": branch.spans[known][1], "end": branch.length, "position": sum(row["sizes"][:known]),
                         "ancestors": [{"segment": name, "start": spans[0][1], "end": spans[-1][2]}
                                       for name, spans in above]})
            if len(made) == 1000:
                yield pa.RecordBatch.from_pylist(made, PLACE)
                made = []
        yield pa.RecordBatch.from_pylist(made, PLACE)

    return ordered.mapInArrow(places, "row long, segment string, tree string, start long, end long, position long, "
                                      "ancestors array<struct<segment: string, start: long, end: long>>")


ANCESTOR = pa.struct([("segment", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
PLACE = pa.schema([("row", pa.int64()), ("segment", pa.string()), ("tree", pa.string()), ("start", pa.int64()),
                   ("end", pa.int64()), ("position", pa.int64()), ("ancestors", pa.list_(ANCESTOR))])


def read_trees(trees: ChatTrees, tokenizer: str) -> DataFrame:
    """Every conversation as its tokens tell it: conv_id, formatted, turns (role, text) and learned texts.

    Follows the attention intervals back to the start of the tree.
    """
    itemsize = ID.itemsize
    segments = trees.segments
    own = F.struct("segment", "start", "end")
    wanted = segments.select(F.col("segment").alias("leaf"), F.explode(F.concat("ancestors", F.array(own))).alias("at"))
    held = segments.select("segment", F.col("start").alias("first"), "ids", "loss")
    inside = F.filter("loss", lambda span: (span.start >= F.col("at.start")) & (span.end <= F.col("at.end")))
    # A learned text is known by its place among the tokens of its part.
    marked = F.transform(inside, lambda span: F.struct((span.start - F.col("at.start")).alias("start"),
                                                       (span.end - F.col("at.start")).alias("end")))
    part = F.struct(F.col("at.start"), F.expr(
        f"substring(ids, cast({itemsize} * (at.start - first) + 1 as int), "
        f"cast({itemsize} * (at.end - at.start) as int))").alias("ids"), marked.alias("loss"))
    chats = (wanted.join(held, F.col("at.segment") == F.col("segment"))
             .groupBy("leaf").agg(F.sort_array(F.collect_list(part)).alias("parts")))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("leaf", pa.string()), ("formatted", pa.string()), ("turns", pa.list_(turn)),
                        ("learned", pa.list_(pa.string()))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)

        def text(ids: np.ndarray) -> str:
            return encoding.decode_bytes(ids.tolist()).decode()

        for batch in batches:
            for start in range(0, batch.num_rows, CHATS_AT_ONCE):
                made = []
                for row in batch.slice(start, CHATS_AT_ONCE).to_pylist():
                    parts = [(np.frombuffer(p["ids"], ID), p["loss"]) for p in row["parts"]]
                    formatted = "".join(text(ids) for ids, _ in parts)
                    turns = [{"role": unescape(role).encode().decode("unicode_escape"), "text": unescape(said)}
                             for role, said in TURN.findall(formatted)]
                    learned = [unescape(text(ids[span["start"]:span["end"]])) for ids, loss in parts for span in loss]
                    made.append({"leaf": row["leaf"], "formatted": formatted, "turns": turns, "learned": learned})
                yield pa.RecordBatch.from_pylist(made, schema)

    read = chats.mapInArrow(decode, "leaf string, formatted string, turns array<struct<role: string, text: string>>, "
                                    "learned array<string>")
    return (trees.conversations.join(read, F.col("segment") == F.col("leaf"))
            .select("conv_id", "formatted", "turns", "learned"))
