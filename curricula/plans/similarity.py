"""Similarity jobs: features, exact and approximate neighbour lists, audits.

Every job starts from the stored catalog.  Jobs that produce neighbour lists
replace the similarity table as a whole (a new complete table in the job's
output folder) and keep the fitted term weights as a table for reuse.
"""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators import similarity as S
from curricula.operators.components import connected_components
from curricula.session import new_run_dir
from curricula.sources.sinks import stored, write_table
from curricula.sources.tables import read_base_catalog, read_table

log = logging.getLogger(__name__)


class Features:
    """Text features of one catalog: eligibility, tokens, counts and weights.

    ``hashed`` switches terms to MLlib-compatible hashed feature indices.
    """

    def __init__(self, catalog: DataFrame, hashed: bool = False,
                 num_features: int = S.NUM_FEATURES, min_text_len: int = S.MIN_TEXT_LEN,
                 min_tokens: int = S.MIN_TOKENS, sample_limit: int = 0, seed: int = 42):
        self.catalog = catalog
        self.term = "feature" if hashed else "term"
        self.min_tokens = min_tokens
        self.eligible = S.sample_courses(S.eligible_texts(catalog, min_text_len), sample_limit, seed)
        self.tokens = S.course_tokens(self.eligible)
        self.num_features = num_features
        self.tf = self._counts()
        self._n_docs = None

    def _counts(self) -> DataFrame:
        return (S.hashed_frequencies(self.tokens, self.num_features) if self.term == "feature"
                else S.term_frequencies(self.tokens))

    @property
    def n_docs(self) -> int:
        # A single scalar (the number of eligible courses) for the IDF formula.
        if self._n_docs is None:
            self._n_docs = self.eligible.count()
        return self._n_docs

    @property
    def idf(self) -> DataFrame:
        return S.term_idf(self.tf, self.n_docs, self.term)

    def weights(self) -> DataFrame:
        return S.tfidf_weights(self.tf, self.idf, self.tokens, self.min_tokens, self.term)

    def vectorised(self) -> DataFrame:
        return S.vectorised_courses(self.tokens, self.eligible, self.min_tokens)


    def store(self, out_dir: str) -> None:
        """Write tokens and counts once; everything fitted later reads them back."""
        spark = self.catalog.sparkSession
        tokens = self.tokens.join(self.eligible.select("id", "language"), "id")
        write_table(tokens, f"{out_dir}/tokens")
        tokens = spark.read.parquet(f"{out_dir}/tokens")
        self.eligible, self.tokens = tokens.select("id", "language"), tokens.drop("language")
        write_table(self._counts(), f"{out_dir}/tf")
        self.tf = spark.read.parquet(f"{out_dir}/tf")


def _features(spark: SparkSession, base: str, id_col: str = "id", **kw) -> Features:
    """Features of the stored catalog; ``kw`` are the parameters of ``Features``."""
    return Features(read_base_catalog(spark, base, id_col), **kw)


def fit_and_store(features: Features, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write weights, IDF and the vectorised course list; return them re-read.

    Writing cuts the lineage, so the pair search reuses stored weights instead
    of recomputing the text pipeline, and the weights stay available for reuse.
    """
    spark = features.catalog.sparkSession
    features.store(out_dir)
    write_table(features.weights(), f"{out_dir}/weights")
    write_table(features.idf, f"{out_dir}/idf")
    write_table(features.vectorised(), f"{out_dir}/vectorised")
    return (spark.read.parquet(f"{out_dir}/weights"), spark.read.parquet(f"{out_dir}/idf"),
            spark.read.parquet(f"{out_dir}/vectorised"))


def neighbour_lists(features: Features, out_dir: str, k: int = S.TOP_K,
                    min_cos: float = S.MIN_COS) -> DataFrame:
    """Exact top-k lists, written as the new similarity table."""
    weights, idf, vectorised = fit_and_store(features, out_dir)
    edges = S.exact_edges(weights, idf, vectorised, features.term, min_cos, k=k)
    return replace_lists(S.top_k_lists(edges, vectorised, k), out_dir)


def replace_lists(lists: DataFrame, out_dir: str) -> DataFrame:
    """Write ``lists`` as the complete similarity table below ``out_dir``."""
    write_table(lists, f"{out_dir}/course_similarity")
    return lists.sparkSession.read.parquet(f"{out_dir}/course_similarity")


# Queries ---------------------------------------------------------------------------------

def eligible_similarity_texts(spark, base):
    return _features(spark, base).eligible


def course_tokens(spark, base):
    return _features(spark, base).tokens


def term_frequencies(spark, base):
    return _features(spark, base).tf


def hashed_term_frequencies(spark, base, num_features: int = S.NUM_FEATURES):
    return _features(spark, base, hashed=True, num_features=num_features).tf


def term_idf(spark, base):
    return _features(spark, base).idf


def tfidf_weights(spark, base):
    return _features(spark, base).weights()


def sample_courses(spark, base, limit: int = 0, seed: int = 42):
    return _features(spark, base, sample_limit=limit, seed=seed).eligible


def similarity_exclusions(spark, base):
    f = _features(spark, base)
    return S.exclusions(f.catalog, f.tokens)


def similarity_edges(spark, base, min_cos: float = S.MIN_COS):
    f = _features(spark, base)
    weights, idf, vectorised = fit_and_store(f, new_run_dir(spark, "similarity_edges"))
    return S.exact_edges(weights, idf, vectorised, f.term, min_cos)


def build_course_similarity_exact(spark, base, k: int = S.TOP_K, min_cos: float = S.MIN_COS, **features):
    """Exact neighbour lists; ``features`` are the parameters of ``Features`` and ``id_col``."""
    return neighbour_lists(_features(spark, base, **features), new_run_dir(spark, "course_similarity_exact"),
                           k, min_cos)


def build_course_similarity_hashed(spark, base, k: int = S.TOP_K, min_cos: float = S.MIN_COS, **features):
    """As ``build_course_similarity_exact``, on hashed features."""
    return neighbour_lists(_features(spark, base, hashed=True, **features),
                           new_run_dir(spark, "course_similarity_hashed"), k, min_cos)


@dataclass(frozen=True)
class Setting:
    """Parameters of the approximate similarity job."""

    k: int = S.TOP_K
    id_col: str = "id"
    num_features: int = S.NUM_FEATURES
    min_text_len: int = S.MIN_TEXT_LEN
    min_cos: float = S.MIN_COS
    bucket_length: float = 3.0
    num_hash_tables: int = 2
    sample_limit: int = 0
    seed: int = 42

    def features(self, spark: SparkSession, base: str) -> Features:
        return _features(spark, base, self.id_col, hashed=True, num_features=self.num_features,
                         min_text_len=self.min_text_len, sample_limit=self.sample_limit, seed=self.seed)


def stored_buckets(weights: DataFrame, vectorised: DataFrame, setting: Setting, out_dir: str) -> DataFrame:
    spark = weights.sparkSession
    directions = S.projection_directions(spark, setting.num_features, setting.num_hash_tables, setting.seed)
    write_table(S.lsh_buckets(weights, vectorised, directions, setting.bucket_length), f"{out_dir}/buckets")
    return spark.read.parquet(f"{out_dir}/buckets")


def lsh_buckets(spark, base, setting: Setting = Setting()):
    """The random-projection bucket of every course in every hash table."""
    out = new_run_dir(spark, "lsh_buckets")
    weights, _, vectorised = fit_and_store(setting.features(spark, base), out)
    return stored_buckets(weights, vectorised, setting, out)


def lsh_candidate_pairs(spark, base, setting: Setting = Setting()):
    """Pairs of courses that share a language and a bucket and may be similar enough."""
    out = new_run_dir(spark, "lsh_candidate_pairs")
    weights, idf, vectorised = fit_and_store(setting.features(spark, base), out)
    buckets = stored_buckets(weights, vectorised, setting, out)
    return S.candidate_pairs(weights, idf, vectorised, "feature", setting.min_cos, buckets)


def build_course_similarity(spark, base, setting: Setting = Setting()):
    """Neighbour lists among courses that share a bucket; reports recall per language against exact lists."""
    out = new_run_dir(spark, "course_similarity")
    weights, idf, vectorised = fit_and_store(setting.features(spark, base), out)
    buckets = stored_buckets(weights, vectorised, setting, out)
    near = S.exact_edges(weights, idf, vectorised, "feature", setting.min_cos, buckets, k=setting.k)
    lists = replace_lists(S.top_k_lists(near, vectorised, setting.k), out)
    edges = S.exact_edges(weights, idf, vectorised, "feature", setting.min_cos, k=setting.k)
    exact = replace_lists(S.top_k_lists(edges, vectorised, setting.k), f"{out}/exact")
    write_table(S.recall_by_language(exact, lists, vectorised), f"{out}/recall_by_language")
    for r in spark.read.parquet(f"{out}/recall_by_language").orderBy("language").collect():
        log.info("recall %s: %s of %s exact entries", r.language, r.found, r.exact_entries)
    return lists


SETTINGS = {"default": Setting(), "documented": Setting(min_cos=0.30, bucket_length=4.0, num_hash_tables=1)}


def compare_similarity_settings(spark, base, settings: dict[str, Setting] | None = None):
    """Coverage and recall per setting and language, for choosing the next rebuild's setting.

    ``found`` counts the exact neighbours that remain when courses are compared
    only within their buckets.
    """
    parts = []
    for name, setting in (settings or SETTINGS).items():
        out = new_run_dir(spark, "similarity_settings")
        exact = neighbour_lists(setting.features(spark, base), out, setting.k, setting.min_cos)
        weights, vectorised = spark.read.parquet(f"{out}/weights"), spark.read.parquet(f"{out}/vectorised")
        buckets = stored_buckets(weights, vectorised, setting, out)
        entries = S.list_entries(exact)
        found = S.sharing_buckets(entries, buckets).groupBy("courseId").agg(F.count(F.lit(1)).alias("found"))
        per_course = (vectorised.withColumnRenamed("id", "courseId")
                      .join(exact.select("courseId", F.size("similar_ids").alias("entries")), "courseId")
                      .join(found, "courseId", "left"))
        counts = per_course.groupBy("language").agg(
            F.count(F.lit(1)).alias("courses"), F.count_if(F.col("entries") > 0).alias("covered"),
            F.sum("entries").alias("exact_entries"), F.coalesce(F.sum("found"), F.lit(0)).alias("found"))
        parts.append(counts.select(F.lit(name).alias("setting"), "*",
                                   F.try_divide("found", "exact_entries").alias("recall")))
    return functools.reduce(DataFrame.unionByName, parts)


def refresh_neighbors_for_new_courses(spark, base, k: int = S.TOP_K, min_cos: float = S.MIN_COS):
    """Stored neighbour lists brought up to date: only courses without a list are compared anew."""
    out = new_run_dir(spark, "refreshed_neighbours")
    weights, idf, vectorised = fit_and_store(_features(spark, base), out)
    snapshot = read_table(spark, base, "neighbor_snapshot")
    new = vectorised.join(snapshot.select(F.col("courseId").alias("id")), "id", "left_anti")
    edges = S.exact_edges(weights, idf, vectorised, min_cos=min_cos, of=new, k=k)
    return replace_lists(S.refreshed_lists(snapshot, edges, new, vectorised, k), out)


def duplicate_course_groups(spark, base, min_score: float = 0.9):
    """Courses stored more than once, by equal links or nearly equal texts, with their group."""
    weights, idf, vectorised = fit_and_store(_features(spark, base), new_run_dir(spark, "duplicate_courses"))
    alike = S.alike_links(weights, idf, vectorised, min_score)
    pairs = stored(S.link_pairs(read_base_catalog(spark, base)).union(alike), "duplicate_pairs")
    return S.grouped(connected_components(pairs))


def snapshot_recall_by_language(spark, base):
    """Drift of the stored neighbour lists from exact lists of the current catalog."""
    f = _features(spark, base)
    out = new_run_dir(spark, "snapshot_recall")
    exact = neighbour_lists(f, out)
    vectorised = spark.read.parquet(f"{out}/vectorised")
    snapshot = read_table(spark, base, "neighbor_snapshot")
    return S.recall_by_language(exact, snapshot, vectorised)


def keyed_neighbours(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Neighbour lists named by natural key: one row per (course, rank)."""
    keys = catalog.select("id", F.col("source.name").alias("sn"), F.col("accessLink").alias("al"))
    items = lists.select("courseId", F.posexplode(F.arrays_zip("similar_ids", "scores")).alias("pos", "e"))
    owner = keys.select(F.col("id").alias("courseId"), F.col("sn").alias("source_name"),
                        F.col("al").alias("accessLink"))
    other = keys.select(F.col("id").alias("nb"), F.col("sn").alias("neighbor_source"),
                        F.col("al").alias("neighbor_link"))
    return (items.select("courseId", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("e.similar_ids").alias("nb"), F.col("e.scores").alias("score"))
            .join(owner, "courseId").join(other, "nb")
            .select("source_name", "accessLink", "rank", "neighbor_source", "neighbor_link", "score"))


def sync_then_rebuild_similarity(spark, base, k: int = S.TOP_K, min_cos: float = S.MIN_COS):
    """Apply all pending imports, then rebuild exact neighbour lists on the result."""
    from curricula.plans.ingest import FeedTables, replay_runs
    out = new_run_dir(spark, "sync_then_rebuild_similarity")
    catalog = replay_runs(spark, FeedTables(spark, base), f"{out}/replay", at_once=True)
    lists = neighbour_lists(Features(catalog), f"{out}/similarity", k, min_cos)
    return keyed_neighbours(lists, catalog)
