"""Structured Streaming jobs over arriving requests and feed lines.

Each job reads a file stream with a declared schema, answers every micro-batch
in ``foreachBatch`` and writes the answers of batch ``n`` to its own folder
``batch=n`` with overwrite, so a batch re-run after a failure replaces its own
output instead of duplicating it.  Spark's checkpoint records the consumed
offsets, which makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_glob(base: str, name: str) -> str:
    """Stream path for the table ``name`` below ``base``: a glob matching the
    table whether it is one Parquet file or a folder of files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def run_stream(spark: SparkSession, source: str, schema: StructType, handler, checkpoint: str,
               max_files_per_trigger: int | None = None, once: bool = True):
    """Start a Parquet file stream through ``handler(batch_df, batch_id)``.

    With ``once`` the query processes what is available and stops (scheduled
    runs); otherwise it keeps running and the caller manages it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_answers(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All answers appended so far (the ``batch`` folder column dropped)."""
    return spark.read.schema(schema).parquet(output).drop("batch")
