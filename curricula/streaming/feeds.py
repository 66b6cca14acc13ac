"""Streaming import: feed lines arrive as files and are merged into the catalog
exactly as the batch replay does.

Lines of both feeds are read as two declared-schema file streams in one
envelope.  Every micro-batch only lands its lines in the state folder, because
the files of one run may spread over several batches.  When all files that
were waiting have landed, the runs are applied in request order.  A run in the
progress table is skipped, so lines of an applied run that arrive again change
nothing.  The catalog is written as a new version after every applied run, and
rejected lines are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curricula.plans.ingest import FeedTables, applied_runs, apply_pending
from curricula.schema import COURSERA_LINES, UDEMY_FIELDS, UDEMY_ROWS
from curricula.session import new_run_dir
from curricula.sources.sinks import stored, write_table
from curricula.sources.tables import read_base_catalog, read_if_present, read_table
from curricula.streaming import table_glob


UDEMY_STRUCT = T.StructType([T.StructField(c, T.StringType()) for c in UDEMY_FIELDS])


def _envelope(df: DataFrame, feed: str) -> DataFrame:
    """Lines of either feed in one shape: run, line, feed and its payload."""
    udemy = (F.struct(*[F.col(c) for c in UDEMY_FIELDS]) if feed == "udemy"
             else F.lit(None).cast(UDEMY_STRUCT))
    line = F.col("line") if feed == "coursera" else F.lit(None).cast("string")
    return df.select("run_id", "line_no", F.lit(feed).alias("feed"), udemy.alias("u"),
                     line.alias("line"))


def ingest_stream(spark: SparkSession, udemy_source: str, coursera_source: str,
                  runs: DataFrame, catalog: DataFrame, state_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving runs into ``catalog``; return the catalog after the stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    u = _envelope(reader.schema(UDEMY_ROWS).parquet(udemy_source), "udemy")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    c = _envelope(reader.schema(COURSERA_LINES).parquet(coursera_source), "coursera")

    lines = u.unionByName(c)
    landed = f"{state_dir}/landed"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{landed}/batch={batch_id}")

    query = (lines.writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    arrived = read_if_present(spark, landed, lines.schema)
    if arrived is not None:
        merge_landed(spark, arrived, runs, catalog, state_dir)
    done = applied_runs(spark, state_dir)
    return spark.read.parquet(done[-1]["path"]) if done else catalog


def merge_landed(spark: SparkSession, landed: DataFrame, runs: DataFrame, catalog: DataFrame,
                 state_dir: str) -> None:
    """Apply every run among the ``landed`` lines that isn't applied yet."""
    applied = [r["run_id"] for r in applied_runs(spark, state_dir)]
    waiting = landed.filter(~F.col("run_id").isin(applied))
    # A list of feed files, not of their lines.
    arrived = [r["run_id"] for r in waiting.select("run_id").distinct().collect()]
    if not arrived:
        return
    once = waiting.dropDuplicates(["feed", "line_no"])
    tables = FeedTables(spark, runs=runs.filter(F.col("run_id").isin(arrived)), catalog=catalog,
                        rows=once.filter("feed = 'udemy'").select("line_no", "run_id", "u.*"),
                        lines=once.filter("feed = 'coursera'").select("line_no", "run_id", "line"))
    apply_pending(spark, tables, stored(tables.valid_winners(), "winners"), state_dir,
                  rejects=_quarantined(tables.rejects(), f"{state_dir}/rejects/after={len(applied)}"))


def _quarantined(rejects: DataFrame, location: str) -> DataFrame:
    write_table(rejects, location)
    return rejects.sparkSession.read.parquet(location)


def stream_feed_ingest(spark, base):
    return ingest_stream(spark, table_glob(base, "udemy_rows"), table_glob(base, "coursera_lines"),
                         read_table(spark, base, "sync_runs"), read_base_catalog(spark, base),
                         new_run_dir(spark, "stream_feed_ingest"))
