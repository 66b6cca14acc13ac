"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted files of those pivots with its
position.  Vectors that see the pivots in a similar order are close, so a
query reads the files of its own nearest pivots, ranks everybody by footrule
distance between the orders, and compares the best share of them exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.llm.vectors import best_matches, hashed_block, highest, pick_queries, whole_vectors
from curricula.sources.sinks import stored


def _nearness(products: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``near`` nearest pivots of each row in order, and ``near`` minus the position of every pivot (0: far)."""
    order = np.argsort(-products, axis=1, kind="stable")[:, :near]
    place = np.zeros(products.shape, dtype=np.int16)
    np.put_along_axis(place, order, np.arange(near, 0, -1, dtype=np.int16)[None], axis=1)
    return order, place


def permutation_search(pivots: np.ndarray, longest: float, near: int, share: float, k: int):
    """Finds each query's ``k`` nearest among the ``share`` (at least 25 k) of a block's rows closest in pivot order.

    Inner products become distances by one more coordinate that brings every
    vector to the length ``longest``; queries have zero there.  For ranking
    pivots, each row leaves out what it has in common for all of them, which
    would drown the differences when one vector is very long.
    """
    def lifted(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest ** 2 - (v ** 2).sum(axis=1), 0))

    def shortfall(v: np.ndarray) -> np.ndarray:
        """``longest - lifted(v)`` without cancellation."""
        return (v ** 2).sum(axis=1) / (longest + lifted(v))

    def find(query_ids, queries, _floors, ids, vectors):
        width = max(pivots.shape[1], vectors.shape[1])
        p, v, q = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (pivots, vectors, queries))
        _, posted = _nearness(v @ p.T - lifted(v)[:, None] * shortfall(p)[None], near)
        files = np.ascontiguousarray(posted.T)  # one inverted file per pivot: how near each row has it
        orders, _ = _nearness(q @ p.T, near)
        ahead = np.arange(near, 0, -1, dtype=np.int16)[:orders.shape[1], None]
        kept = min(len(ids), max(25 * k, int(np.ceil(share * len(ids)))))
        found = []
        for n, (own, order) in enumerate(zip(query_ids, orders, strict=True)):
            # The footrule distance is a constant less twice this sum over the pivots near to both.
            alike = np.minimum(files[order], ahead).sum(axis=0, dtype=np.int32)
            rows = np.argpartition(-alike, kept - 1)[:kept]
            rows = rows[ids[rows] != own]
            scores = v[rows] @ q[n]
            best = highest(ids[rows], scores, k)
            found.append((np.full(len(best), n), rows[best], scores[best]))
        return (np.concatenate(x) for x in zip(*found, strict=True))
    return find


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20, pivots: int = 128, near: int = 64,
                       share: float = 0.25) -> DataFrame:
    """The ``k`` nearest found (largest inner product) of every query: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``; rows with the
    same id are no candidates.  The pivots are a fixed sample of at most
    ``pivots`` distinct vectors; all vectors are indexed.  Vectors that are
    null, empty, zero, or hold null or non-finite components, and rows without
    an id take no part.
    """
    vectors = stored(whole_vectors(embeddings).where(F.exists("v", lambda x: x != 0)), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    if not count:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(4 * pivots).collect()
    distinct = list(dict.fromkeys(tuple(r["v"]) for r in sample))[:pivots]
    width = max(map(len, distinct))
    table = np.array([v + (0.0,) * (width - len(v)) for v in distinct])
    number, numbers = hashed_block(count)
    queries = stored(pick_queries(vectors, every).withColumn("floor", F.lit(0.0)), "queries")
    return best_matches(queries, vectors, number, numbers,
                        permutation_search(table, longest, min(near, len(table)), share, k), k, "double")
