"""Near-duplicate documents by SimHash, found through a byte-position inverted index.

A document's fingerprint has 64 bits: each bit is the majority of that bit in
the hashes of its word shingles.  Two fingerprints that differ in at most three
bits differ in at most three of their eight bytes, so they agree in at least
five byte positions.  The index posts every distinct fingerprint under groups
of three positional bytes, chosen so that any such pair meets at least once.
For each pair that meets, the shared positional bytes are tallied; pairs with
fewer than the guaranteed minimum are dropped and the rest are verified bit by
bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curricula.llm.columns import add_columns
from curricula.operators.components import connected_components
from curricula.sources.sinks import stored

BYTES = 8
#: Each half of the fingerprint contributes all its groups of three bytes. Of three differing
#: bytes at most one lies in one of the halves, whose other three bytes are then equal.
POSTED = [group for half in (range(0, 4), range(4, 8)) for group in combinations(half, 3)]
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> str:
    """The SimHash of ``text`` as 16 hex digits; zero when there is no word."""
    words = (text or b"").lower().split()
    if not words:
        return "0" * 16
    parts = (map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
             if len(words) >= shingle else iter([b" ".join(words)]))
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, dtype=np.int64)
    while hashes := [digest(part, seed) for part in islice(parts, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, BYTES), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return np.packbits(2 * ones > total).tobytes().hex()


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42,
                     name: str = "fingerprint", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the SimHash of each whole text (null and empty texts: all zeros)."""
    return add_columns(docs, text, lambda texts: [[fingerprint(t, shingle, seed) for t in texts]],
                       {name: (StringType(), pa.string())}, drop)


def _spanning_links(prints: list[str], max_distance: int) -> list[tuple[str, str]]:
    """Links that connect whatever is linked among ``prints``, one fewer than each cluster's size."""
    values = np.array([int(p, 16) for p in prints], dtype=np.uint64)
    rest, links = np.arange(len(values)), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            apart = values[rest] ^ values[at]
            shared = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_distance
            near[near] = np.bitwise_count(apart[near]) <= max_distance
            links += [(prints[at], prints[i]) for i in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_distance: int = 3, block: int = 2000) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Every linked pair is joined by a path of returned links, while a dense
    cluster yields few more links than it has members.  A posting list longer
    than ``block`` is cut into blocks and each pair of blocks is one unit of
    work, so no task holds a whole long list and no pair is lost.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    byte = [F.substring("fingerprint", 2 * i + 1, 2) for i in range(BYTES)]
    keys = F.array(*[F.concat(F.lit(f"{n}:"), *[byte[i] for i in group])
                     for n, group in enumerate(POSTED)])
    postings = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    lists = stored(postings.groupBy("key").count().where("count > 1"), "posting-lists")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    work = (postings.join(lists, "key")
            .select("key", "fingerprint", own.alias("own"), other.alias("other"))
            .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list("fingerprint").alias("prints"))
            .where(F.size("prints") > 1).select("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for prints in batch.column(0).to_pylist() for x in _spanning_links(prints, max_distance)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.string()) for i in (0, 1)],
                                             names=["a", "b"])

    return work.mapInArrow(link, "a string, b string").distinct()


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Every distinct ``fingerprint`` with the smallest fingerprint it reaches (``cluster``)."""
    linked = connected_components(stored(near_links(prints, max_distance), "links"))
    return (prints.select("fingerprint").distinct()
            .join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("cluster")))


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id among the documents reachable over
    links of at most ``max_distance`` differing bits, the document included.
    Documents without words (null or blank text) share the zero fingerprint and
    link like any other.  Rows that repeat a doc_id stay separate rows; a null
    doc_id never names a component unless the whole component has none.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), shingle=shingle, drop=("text",)),
                    "fingerprints")
    clusters = stored(link_fingerprints(prints, max_distance), "clusters")
    heads = (prints.join(clusters, "fingerprint").groupBy("cluster")
             .agg(F.min("doc_id").alias("component_id")))
    named = stored(clusters.join(heads, "cluster").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row stays.

    That row has the smallest doc_id (nulls come last); among rows repeated
    under one doc_id it is an arbitrary one.  All columns are kept.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = add_fingerprints(docs.select(F.struct(*columns).alias("doc")), "doc.text", shingle)
    rows = stored(marked.withColumn("row", F.monotonically_increasing_id()), "marked-documents")
    clusters = stored(link_fingerprints(rows, max_distance), "clusters")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    first = rows.join(clusters, "fingerprint").groupBy("cluster").agg(F.min(order).getField("row").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
