"""Searching vectors block by block.

Queries and vectors are packed into blocks of bounded size.  Each pair of a
query block and a vector block is one unit of work that returns its best k per
query; a ranking over those short lists gives the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
#: Finds (query row, vector row, score) among (ids, vectors, floors) and (ids, vectors).
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]


def whole_vectors(df: DataFrame) -> DataFrame:
    """(vec_id, v) of the rows with an id and a non-empty vector without null, NaN or infinite components."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)
            .select("vec_id", F.col("embedding").cast("array<double>").alias("v")))


def pick_queries(vectors: DataFrame, every: int) -> DataFrame:
    """Vectors whose id is divisible by ``every``; of rows that repeat an id, the smallest vector asks."""
    return vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, vectors (short ones filled up with zeros) and floors of one block."""
    rows = packed.flatten()
    lists = rows.field("v")
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return rows.field("vec_id").to_numpy(), out, rows.field("floor").to_numpy()


def _first_of_each(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    query_ids = query_ids[order]
    kept = np.ones(len(order), dtype=bool)
    kept[k:] = query_ids[k:] != query_ids[:-k]
    return query_ids[kept], ids[order][kept], scores[order][kept]


def best_matches(queries: DataFrame, vectors: DataFrame, number: Column, numbers: int, find: Finder, k: int,
                 score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query, ties to the smaller vec_id.

    ``queries`` has vec_id, v and floor, the score below which nothing is
    wanted; ``number`` says in which of ``numbers`` blocks a vector lies.
    ``find`` may leave out pairs below the floor.  Rows with a query's own id
    are no candidates of it.
    """
    packed = F.collect_list(F.struct("vec_id", "v", "floor")).alias("rows")
    many = max(1, -(-queries.count() // BLOCK))
    asked = (queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(many)).alias("part")).agg(packed)
             .select("part", F.col("rows").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(numbers - 1))).alias("number")))
    held = vectors.withColumn("floor", F.lit(0.0)).groupBy(number.cast("int").alias("number")).agg(packed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, ...]] = {}  # per block of queries: query ids, vector ids and scores so far
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, q, floors = _matrix(batch.column("queries").slice(i, 1))
                ids, v, _ = _matrix(batch.column("rows").slice(i, 1))
                width = max(q.shape[1], v.shape[1])
                q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, v))
                of, at, scores = find(query_ids, q, floors, ids, v)
                part = batch.column("part")[i].as_py()
                found = query_ids[of], ids[at], scores
                if part in best:
                    found = tuple(map(np.concatenate, zip(best[part], found, strict=True)))
                best[part] = _first_of_each(*found, k)
        for found in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    # A task looks through several vector blocks for one block of queries and returns k rows a query.
    lanes = min(numbers, max(1, -(-int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) // many)))
    found = (asked.join(held, "number").select("queries", "rows", "part", (F.col("number") % lanes).alias("lane"))
             .repartition(many * lanes, "part", "lane")
             .mapInArrow(search, f"query_id long, vec_id long, score {score}"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.nonzero(scores >= edge)[0]
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.arange(len(scores))


def hashed_block(count: int) -> tuple[Column, int]:
    """Block number by hashed id for ``count`` vectors, and how many blocks there are."""
    many = max(1, -(-count // BLOCK))
    return F.pmod(F.xxhash64("vec_id"), F.lit(many)), many
