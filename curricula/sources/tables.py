"""Scans of stored tables.

Tables live as ``<base>/<name>.parquet``.  Readers return lazy DataFrames so
that Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curricula.schema import CATALOG


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` below ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_if_present(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame | None:
    """Scan the Parquet files below ``location``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_catalog(spark: SparkSession, location: str, fmt: str = "parquet",
                 id_col: str = "id", **options: str) -> DataFrame:
    """Scan a stored catalog and return it with a string ``id`` column.

    Any Spark data source works (``fmt`` and ``options`` pass through).  A
    catalog without its id column is an error, never an empty result.  Columns
    the catalog schema expects but the store lacks are added as nulls, so
    later operators can rely on every catalog column being present.
    """
    df = spark.read.format(fmt).options(**options).load(location)
    if id_col not in df.columns:
        raise ValueError(f"id column '{id_col}' not found; available: {df.columns}")
    df = df.withColumn("id", F.col(id_col).cast("string"))
    if id_col != "id":
        df = df.drop(id_col)
    for field in CATALOG.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df


def read_base_catalog(spark: SparkSession, base: str, id_col: str = "id") -> DataFrame:
    """The stored catalog ``course_catalog`` below ``base``."""
    return read_catalog(spark, table_path(base, "course_catalog"), id_col=id_col)
