"""Numbering rows inside groups without sending a whole group to one task.

``row_number().over(Window.partitionBy(key))`` sorts each group in a single
task, so one hot group (all courses, one popular query) becomes one huge task.
``rank_within`` range-partitions on (key, order) instead: a hot group spreads
over many partitions, each partition numbers its rows locally, and a small
table of per-partition counts supplies each partition's offset.  The numbered
rows are checkpointed so offsets and rows come from one materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.session import shared_dir


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n within each ``keys`` group following ``order``."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    shared_dir(df.sparkSession)
    # Range bounds are sampled per shuffle, so the numbered rows are written
    # once (checkpoint) and both the offsets and the rows read that copy.
    ordered = (df.withColumn("_grp", key)
               .repartitionByRange(parts, F.col("_grp"), *order)
               .sortWithinPartitions(F.col("_grp"), *order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    spans = (ordered.groupBy("_pid", "_grp")
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .drop("_n"))
    return (ordered.join(spans, ["_pid", "_grp"])
            .withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("long"))
            .drop("_grp", "_pid", "_pos", "_first", "_before"))
