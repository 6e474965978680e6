"""The silver lake on storage: reading it and rewriting it by sale date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import utc_date
from salesflow.schemas import SILVER_COLUMNS
from salesflow.session import use_utc


def sold_between(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines sold from ``first`` to ``last`` (UTC dates, both included).

    A lake stored by ``sale_date`` is read in these dates' folders only;
    elsewhere the range is compared with the event time.
    """
    if "sale_date" in lines.columns:
        return lines.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    start, end = (dt.datetime.combine(d, dt.time(), dt.UTC) for d in (first, last + dt.timedelta(days=1)))
    return lines.where((F.col("sale_timestamp") >= F.lit(start)) & (F.col("sale_timestamp") < F.lit(end)))


def read_lake(
    spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The silver rows under ``path`` (any Hadoop URI: file, s3a, abfs...).

    ``first`` and ``last`` limit them to a range of sale dates.
    """
    lines = spark.read.parquet(path)
    if first or last:
        lines = sold_between(lines, first or dt.date.min, last or dt.date(9999, 12, 30))
    return lines.select(*SILVER_COLUMNS)


def write_by_sale_date(
    spark: SparkSession, lines: DataFrame, path: str, max_records_per_file: int = 5_000_000
) -> DataFrame:
    """Write ``lines`` partitioned by UTC ``sale_date``; return them read back.

    One folder per date (NULL dates in the default partition), so later
    scans and loads filtered on sale_date read only the dates they need.
    Rows are dealt out by ranges of dates, large dates over several tasks, so
    there are at most as many files as dates and tasks together;
    ``max_records_per_file`` bounds file size.
    """
    use_utc(spark)
    dated = lines.select(*SILVER_COLUMNS, utc_date(F.col("sale_timestamp")).alias("sale_date"))
    (
        dated.repartitionByRange("sale_date", "sale_timestamp", "transaction_id")
        .sortWithinPartitions("sale_date")
        .write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("sale_date")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "sale_date")
