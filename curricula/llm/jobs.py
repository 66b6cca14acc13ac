"""Ready-made queries over stored tables; each takes ``(spark, base)``.

``base`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm import quality, toxicity
from curricula.llm.chats import build_trees, read_trees
from curricula.llm.exact_search import top_products
from curricula.llm.fill_middle import cut_middles, restore
from curricula.llm.licences import scan_licences
from curricula.llm.main_text import add_main_text
from curricula.llm.mixing import plan_mix, word_count
from curricula.llm.permutation_index import nearest_neighbours
from curricula.llm.sequences import pack, tokenize
from curricula.llm.simhash import group_near_duplicates
from curricula.llm.source_divergence import source_divergence
from curricula.llm.warc import read_archives, with_leaders, write_archives
from curricula.session import new_run_dir
from curricula.sources.sinks import stored
from curricula.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash and the smallest doc_id of its near copies."""
    return group_near_duplicates(read_table(spark, base, "documents"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read_table(spark, base, "labels"), ~held_out(F.col("doc_id")))
    return (toxicity.add_toxicity(docs, model, "score", drop=("text",))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is good, learned from heuristics that vote on all of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return (quality.add_quality(docs, quality.learn(docs), "score", drop=("text",))
            .withColumn("keep", F.col("score") >= 0.5))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from every document so that its source meets its target."""
    sizes = stored(read_table(spark, base, "documents")
                   .select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return plan_mix(sizes).select("doc_id", "size", "source_size", "target",
                                  (F.col("copies") * F.col("size")).alias("taken"), "source")


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies among sequences of 4096 tokens.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize(read_table(spark, base, "documents"), path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as it comes back from the web archives that it was written to."""
    folder = new_run_dir(spark, "archives")
    paths = write_archives(with_leaders(read_table(spark, base, "pages")), folder)
    return (read_archives(paths, folder, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (add_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"), drop=("html",))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def largest_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth vector, found exactly."""
    return top_products(read_table(spark, base, "embeddings"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return nearest_neighbours(read_table(spark, base, "embeddings"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Lines of documents that state a licence, with the licence they resemble most."""
    return scan_licences(read_table(spark, base, "documents"))


def chats_read_back(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of every conversation and of the texts to learn, read back from prefix trees.

    ``turns`` has conv_id, turn, role and text.  ``tokenizer`` is a file of
    byte-pair ranks; by default ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return (read_trees(build_trees(turns, path), path)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def diverging_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far each two sources of a language lie apart in their words, and the words each source favours."""
    return source_divergence(read_table(spark, base, "documents").select("text", "lang", "source"))


def documents_with_moved_middles(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    made = cut_middles(read_table(spark, base, "documents").select("doc_id", "text"), "output")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
