"""Distributed numbering inside groups equals a per-group row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from curricula.operators.ranking import rank_within


def test_rank_within_matches_row_number(spark):
    df = spark.range(50000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("k1"),
        (F.col("id") % 2).alias("k2"),
        ((F.col("id") * 7919) % 101).alias("score"))
    got = rank_within(df, ["k1", "k2"], [F.desc("score"), F.asc("id")], name="r")
    want = df.withColumn("r", F.row_number().over(
        Window.partitionBy("k1", "k2").orderBy(F.desc("score"), F.asc("id"))).cast("long"))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_rank_within_one_hot_group(spark):
    # Every row in one group: numbering must still be 1..n without gaps.
    df = spark.range(20000).select(F.col("id"), F.lit("all").alias("g"))
    got = rank_within(df, ["g"], [F.desc("id")], name="r")
    assert got.filter(F.col("r") != 20000 - F.col("id")).count() == 0
