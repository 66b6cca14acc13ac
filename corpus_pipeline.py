"""A corpus from raw documents to packed training sequences.

Every stage takes ``(spark, docs, base)``, where ``base`` holds the input
tables, and returns a DataFrame.  ``run`` writes each stage's result as Parquet
and gives it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm import quality, toxicity
from curricula.llm.jobs import held_out
from curricula.llm.mixing import mix_documents
from curricula.llm.sequences import pack_documents
from curricula.llm.simhash import drop_near_duplicates
from curricula.sources.sinks import stored
from curricula.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.learn(docs, read_table(spark, base, "labels"), ~held_out(F.col("doc_id")))
    return toxicity.add_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely good than not."""
    return quality.add_quality(docs, quality.learn(docs), "_quality").where("_quality >= 0.5").drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target share."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
