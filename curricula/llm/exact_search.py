"""Exact search for the largest inner products with norm-bucketed pruning.

Each task holds many queries and looks through its share of the vectors from
the longest to the shortest, group by group.  A query's k-th best score so far
becomes a local cosine threshold for the next group: beyond 1 the group is
skipped.  Of wide vectors, high thresholds look at the largest coordinates
only and bound the rest by its length; all others take whole products in
single precision.  What may still reach the threshold is verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.llm.vectors import highest, pick_queries, whole_vectors
from curricula.sources.sinks import stored

#: So many vectors make up a group, and so many queries meet it at once.
GROUP, QUERIES_AT_ONCE = 2048, 256
#: A task holds queries of so many components together, and looks through so many vectors at least.
HELD, LEAST_VECTORS = 1 << 23, 512
#: From this local cosine on, vectors of more than WIDE components are judged by the first FOCUS of a hundred.
HIGH_COSINE, WIDE, FOCUS = 0.9, 256, 25
EXACT = 2.0 ** 53
SLACK = 1 + 1e-9
#: More matches than this share of a group are cheaper to find by whole products.
MANY = 0.02


def _products(v: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices as long; sums beyond its range are held at its ends."""
    if not len(v) or np.linalg.norm(q, axis=1).max() * np.linalg.norm(v, axis=1).max() < EXACT:
        return np.einsum("ij,ij->i", v, q).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(*rows, strict=True)) for rows in zip(v, q, strict=True)]
    return np.array([max(min(x, 2 ** 63 - 1), -2 ** 63) for x in exact], dtype=np.int64)


class Search:
    """Queries with their ``k`` best matches among the vectors seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.sizes = np.linalg.norm(queries, axis=1)
        self.units = (queries / np.maximum(self.sizes, 1e-300)[:, None]).astype(np.float32)
        self.found = np.zeros(len(ids), np.int64)
        self.best_ids, self.scores = np.zeros((len(ids), k), np.int64), np.zeros((len(ids), k), np.int64)
        self.floors = np.full(len(ids), -np.inf)  # the k-th best score, once there are as many

    def look(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare one group of vectors of similar length with all queries."""
        width = max(self.queries.shape[1], vectors.shape[1])
        if width > self.queries.shape[1]:
            self.queries, self.units = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.queries, self.units))
        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        longest = np.linalg.norm(vectors, axis=1).max()
        units = (vectors / max(longest, 1e-300)).astype(np.float32)
        reach = np.maximum(self.sizes * longest, 1e-300)  # no product is larger
        cosine = self.floors / reach
        high = (cosine >= HIGH_COSINE) & (width > WIDE)
        for some, bounded in ((~high & (cosine <= SLACK), False), (high & (cosine <= SLACK), True)):
            rows, theirs = np.flatnonzero(some), units
            if bounded and len(rows):
                focus = np.argsort(-np.abs(self.units[rows]).sum(axis=0))[:width * FOCUS // 100]
                theirs = self._focused(units, focus)
            for start in range(0, len(rows), QUERIES_AT_ONCE):
                asked = rows[start:start + QUERIES_AT_ONCE]
                mine = self._focused(self.units[asked], focus) if bounded else self.units[asked]
                # Rounding to single precision moves no cosine further than this.
                least = cosine[asked] * (1 - 1e-9 * np.sign(cosine[asked])) - (width + 8) * 2.0 ** -22
                near = mine @ theirs.T >= least.astype(np.float32)[:, None]
                if np.count_nonzero(near) > MANY * near.size:
                    self._dense(asked, ids, vectors)
                else:
                    of, at = np.divmod(np.flatnonzero(near), len(ids))
                    self._add(asked[of], ids[at], _products(vectors[at], self.queries[asked[of]]))

    @staticmethod
    def _focused(units: np.ndarray, focus: np.ndarray) -> np.ndarray:
        """Some coordinates and the length of all others, whose product is never below the whole one."""
        rest = np.delete(units, focus, axis=1)
        return np.column_stack([units[:, focus], np.linalg.norm(rest, axis=1)])

    def _dense(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        whole = np.linalg.norm(vectors, axis=1).max() * self.sizes[asked].max() < EXACT
        scores = (self.queries[asked] @ vectors.T).astype(np.int64) if whole else None
        for n, query in enumerate(asked):
            row = scores[n] if whole else _products(vectors, np.broadcast_to(self.queries[query], vectors.shape))
            others = np.flatnonzero((ids != self.ids[query]) & (row >= self.floors[query]))
            best = others[highest(ids[others], row[others], self.k)]
            self._add(np.full(len(best), query), ids[best], row[best])

    def _add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Put new matches among the best of their queries, ties to the smaller id."""
        new = (ids != self.ids[queries]) & (scores >= self.floors[queries])
        queries, ids, scores = queries[new], ids[new], scores[new]
        changed = np.unique(queries)
        if not len(changed):
            return
        old, place = np.nonzero(np.arange(self.k) < self.found[changed, None])
        queries = np.concatenate([changed[old], queries])
        ids = np.concatenate([self.best_ids[changed[old], place], ids])
        scores = np.concatenate([self.scores[changed[old], place], scores])
        order = np.lexsort((ids, -1 - scores, queries))  # -1 - x turns the order of longs around without overflow
        queries, ids, scores = queries[order], ids[order], scores[order]
        place = np.arange(len(order)) - np.searchsorted(queries, queries)
        kept = place < self.k
        self.best_ids[queries[kept], place[kept]] = ids[kept]
        self.scores[queries[kept], place[kept]] = scores[kept]
        self.found[changed] = np.minimum(np.bincount(np.searchsorted(changed, queries)), self.k)
        full = changed[self.found[changed] == self.k]
        self.floors[full] = self.scores[full, -1]

    def matches(self) -> pa.RecordBatch:
        query, place = np.nonzero(np.arange(self.k) < self.found[:, None])
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[query], self.best_ids[query, place], self.scores[query, place])],
            names=["query_id", "vec_id", "score"])


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(k: int):
    """Looks through rows sorted by task, queries first, and gives each query's ``k`` best of the task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, asked, held = None, [], None
        for batch in batches:
            tasks, asks = batch.column("task").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tasks)], strict=True):
                if tasks[start] != task:
                    if held:
                        yield held.matches()
                    task, asked, held = tasks[start], [], None
                if asks[start]:
                    asked.append(batch.slice(start, end - start).select(["vec_id", "v"]))
                    continue
                if asked:
                    rows = pa.Table.from_batches(asked).combine_chunks()
                    held = Search(rows["vec_id"].to_numpy(), _matrix(rows["v"].combine_chunks()), k)
                    asked = []
                for at in range(start, end, GROUP) if held else ():
                    part = batch.slice(at, min(GROUP, end - at))
                    held.look(part.column("vec_id").to_numpy(), _matrix(part.column("v")))
        if held:
            yield held.matches()
    return search


def top_products(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest integer inner products of every query: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``.  Queries are the rows whose vec_id is
    divisible by ``every``; rows with the same id are no candidates.  Vectors
    that are null or empty, or hold null or non-finite components, and rows
    without an id take no part.  Fewer candidates than ``k`` are all returned.
    """
    # floor() would return a long; the steps below round down and stay a double of any size.
    whole = F.transform("v", lambda x: F.rint(x * scale) - (F.rint(x * scale) > x * scale).cast("double"))
    vectors = stored(whole_vectors(embeddings).withColumn("v", whole), "vectors")
    queries = stored(pick_queries(vectors, every), "queries")
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("v")).alias("width")).first()
    parts = max(1, -(-queries.count() * (size["width"] or 0) // HELD))
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, min(-(-tasks // parts), size["rows"] // LEAST_VECTORS))
    def every_one(n: int, task: Callable[[Column], Column]) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), task))

    # Every part of the queries meets every lane of the vectors in one task.
    part, lane = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (parts, lanes))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    asked = queries.select(every_one(lanes, lambda i: part * lanes + i).alias("task"),
                           F.lit(True).alias("asks"), F.lit(0.0).alias("length"), "vec_id", "v")
    held = vectors.select(every_one(parts, lambda i: i * lanes + lane).alias("task"),
                          F.lit(False).alias("asks"), length.alias("length"), "vec_id", "v")
    found = (asked.unionByName(held).repartitionById(parts * lanes, F.col("task"))
             .sortWithinPartitions("task", F.desc("asks"), F.desc("length")).select("task", "asks", "vec_id", "v")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
