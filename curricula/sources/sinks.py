"""Writers: whole-table replacement, versioned tables and append-only logs.

Outputs are never rewritten in place while they may still be read: a merged
catalog is written as a new version folder, and "replace the table" means
writing a complete new table at the target location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.session import new_run_dir


def write_table(df: DataFrame, location: str, fmt: str = "parquet", **options: str) -> str:
    """Replace the whole table at ``location`` with ``df``."""
    df.write.format(fmt).options(**options).mode("overwrite").save(location)
    return location


def write_version(df: DataFrame, table_dir: str, version: int, fmt: str = "parquet") -> str:
    """Write ``df`` as version ``version`` of the table below ``table_dir``."""
    location = f"{table_dir.rstrip('/')}/v={version:06d}"
    df.write.format(fmt).mode("errorifexists").save(location)
    return location


def append_status(df: DataFrame, location: str, run_ts: dt.datetime | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Append ``df`` with a ``timestamp`` column to a status log, keeping old rows."""
    ts = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    logged = df.withColumn("timestamp", ts)
    logged.write.format(fmt).mode("append").save(location)
    return logged


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage: later jobs read files that survive lost executors, and
    expensive work runs once.
    """
    spark = df.sparkSession
    location = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
