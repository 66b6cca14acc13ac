"""TF-IDF features and neighbour lists against brute force and MLlib."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from curricula.plans import similarity as P
from curricula.schema import CATALOG
from curricula.sources.tables import read_base_catalog


def brute_force_edges(weights, langs, min_cos):
    a = weights.join(langs, "id").select(F.col("id").alias("src"), "term", "language",
                                         F.col("weight").alias("wa"))
    b = weights.join(langs, "id").select(F.col("id").alias("dst"), "term", "language",
                                         F.col("weight").alias("wb"))
    return (a.join(b, ["term", "language"]).filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum(F.col("wa") * F.col("wb")).alias("score"))
            .filter(F.col("score") >= min_cos))


def test_weights_are_unit_length(spark, sf001):
    w = P.Features(read_base_catalog(spark, sf001)).weights()
    norms = w.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert norms and all(abs(r.n - 1.0) < 1e-9 for r in norms)


def _course(cid, text, language, kw=None):
    return (cid, "t", text, kw, language, "unknown", ("S", "u"), f"l/{cid}", "", None, None, None)


def test_lsh_lists_obey_laws(spark, sf001):
    vec = {r.id: r.language for r in P.Features(read_base_catalog(spark, sf001)).vectorised().collect()}
    rows = P.build_course_similarity(spark, sf001).collect()
    assert {r.courseId for r in rows} == set(vec)
    for r in rows:
        assert len(r.similar_ids) == len(set(r.similar_ids)) <= 5
        assert r.courseId not in r.similar_ids
        assert all(vec[n] == vec[r.courseId] for n in r.similar_ids)
        assert all(s >= 0.25 for s in r.scores)
        assert r.scores == sorted(r.scores, reverse=True)


def test_lsh_buckets_repeat_for_a_seed(spark, sf001):
    a = P.lsh_buckets(spark, sf001, setting=P.Setting(seed=7))
    b = P.lsh_buckets(spark, sf001, setting=P.Setting(seed=7))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    tables = {r.table for r in a.select("table").distinct().collect()}
    assert tables == {0, 1}


def test_lists_are_top_edges(spark, data_root):
    base = f"{data_root}/sf0.001"
    edges = {}
    for r in P.similarity_edges(spark, base).collect():
        edges.setdefault(r.src, []).append((r.score, r.dst))
    lists = {r.courseId: r for r in P.build_course_similarity_exact(spark, base).collect()}
    assert edges and set(edges) <= set(lists)
    for cid, row in lists.items():
        chosen = sorted(edges.get(cid, []), key=lambda e: (-e[0], e[1]))[:5]
        stored = sorted(chosen, key=lambda e: (e[0], e[1]), reverse=True)
        assert row.similar_ids == [d for _, d in stored]
        assert all(abs(a - s) < 1e-9 for a, (s, _) in zip(row.scores, stored))


def test_feature_laws(spark, data_root):
    import math
    base = f"{data_root}/sf0.001"
    f = P.Features(read_base_catalog(spark, base))
    n_tokens = {r.id: r.n_tokens for r in f.tokens.collect()}
    for tf in (f.tf, P.Features(read_base_catalog(spark, base), hashed=True).tf):
        sums = {r.id: r.s for r in tf.groupBy("id").agg(F.sum("tf").alias("s")).collect()}
        assert sums == {k: v for k, v in n_tokens.items() if v > 0}
    n = f.n_docs
    for r in f.idf.collect():
        assert 1 <= r.df <= n and abs(r.idf - math.log((n + 1) / (r.df + 1))) < 1e-12
    sample = P.Features(read_base_catalog(spark, base), sample_limit=7, seed=3).eligible
    again = P.Features(read_base_catalog(spark, base), sample_limit=7, seed=3).eligible
    assert sample.count() == min(7, n)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())


def test_snapshot_recall_laws(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = P.snapshot_recall_by_language(spark, base).collect()
    vectorised = P.Features(read_base_catalog(spark, base)).vectorised().count()
    assert sum(r.courses for r in rows) == vectorised
    for r in rows:
        assert 0 <= r.found <= r.exact_entries
        assert (r.recall is None) == (r.exact_entries == 0)
        if r.recall is not None:
            assert abs(r.recall - r.found / r.exact_entries) < 1e-12


def _unit_rows(courses: dict[str, dict[str, float]]):
    return [(c, t, w / sum(x * x for x in terms.values()) ** 0.5) for c, terms in courses.items()
            for t, w in terms.items()]


def test_settings_comparison(spark, data_root):
    base = f"{data_root}/sf0.001"
    wide = P.Setting(bucket_length=1e6, num_hash_tables=8)
    rows = P.compare_similarity_settings(spark, base, {"wide": wide, "default": P.Setting()}).collect()
    lists = {r.courseId: r.similar_ids for r in P.build_course_similarity_hashed(spark, base).collect()}
    for name in ("wide", "default"):
        mine = [r for r in rows if r.setting == name]
        assert sum(r.courses for r in mine) == len(lists)
        assert sum(r.covered for r in mine) == sum(1 for x in lists.values() if x)
        assert sum(r.exact_entries for r in mine) == sum(map(len, lists.values()))
        assert all(0 <= r.found <= r.exact_entries for r in mine)


def test_new_courses_get_exact_lists(spark, data_root):
    base = f"{data_root}/sf0.001"
    exact = {r.courseId: r.similar_ids for r in P.build_course_similarity_exact(spark, base).collect()}
    known = {r.courseId for r in spark.read.parquet(f"{base}/neighbor_snapshot.parquet").collect()}
    got = {r.courseId: r.similar_ids for r in P.refresh_neighbors_for_new_courses(spark, base).collect()}
    assert set(got) == set(exact) and set(exact) - known
    assert all(got[c] == exact[c] for c in set(exact) - known)


def test_duplicate_groups(spark, tmp_path):
    # Made-up courses: a1 and a2 share a link, a2 and a3 a text; b1 stands alone.
    text = "alpha beta gamma delta epsilon zeta theta iota kappa lambda omicron sigma tau upsilon phi"
    rows = [list(_course(c, t, "English")) for c, t in
            [("a1", "one two three four five six seven " * 4), ("a2", text), ("a3", text),
             ("b1", "mercury venus earth mars jupiter saturn uranus neptune pluto ceres eris haumea makemake")]]
    rows[0][7], rows[1][7] = "https://x.test/c/?ref=1#top", "https://x.test/c"
    spark.createDataFrame([tuple(r) for r in rows], CATALOG).write.parquet(f"{tmp_path}/course_catalog.parquet")
    got = {tuple(r) for r in P.duplicate_course_groups(spark, str(tmp_path)).collect()}
    assert got == {("a1", "a1", 3), ("a2", "a1", 3), ("a3", "a1", 3)}
