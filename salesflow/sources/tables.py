"""Reading the named input tables of a folder.

A *table folder* holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a directory of part files).  Timestamps stored without a zone are
read as UTC instants so that event-time operators (watermarks, windows)
accept them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_utc_instants(df: DataFrame) -> DataFrame:
    """Cast TIMESTAMP_NTZ columns to TIMESTAMP (the session must be UTC)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.select(
        *[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table of a folder."""
    return as_utc_instants(spark.read.parquet(table_path(folder, name)))
