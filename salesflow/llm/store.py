"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage, is computed once however often it is read,
and survives the loss of any executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import new_run_folder


def written(df: DataFrame, name: str, packed: bool = False) -> DataFrame:
    """``df`` written as Parquet under the shared folder, read back with its schema.

    ``packed`` rows hold a few megabytes each that are compressed already.  They are
    stored as they are: Parquet would compress all rows of a task in one piece, in
    buffers outside the heap that executors keep.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path, compression="none" if packed else None)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of every job inside as soon as it ends.

    For jobs of many written steps, whose files would otherwise stay on the
    executors' disks until Spark's driver collects garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
