"""Access to the named tables of one input folder.

Plans take ``(spark, folder)``: ``folder`` holds the topic archive
(``pos_messages``), the silver lake (``lake_sales``), the dimensions, the
warehouse tables and the live serving records, one Parquet dataset each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import use_utc
from salesflow.sources.tables import read_table
from salesflow.sources.topic import TopicSource, read_topic


class Inputs:
    """Lazily read tables of ``folder``; the session is pinned to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def topic_source(self) -> TopicSource:
        # A glob ({name}) rather than the plain path: the streaming file source
        # then accepts the archive whether it is one file or a folder of parts.
        return TopicSource(format="parquet", path=f"{self.folder.rstrip('/')}/{{pos_messages.parquet}}")

    def topic(self) -> DataFrame:
        return read_topic(self.spark, self.topic_source)

    def lake(self) -> DataFrame:
        return self.table("lake_sales")

    def stores(self) -> DataFrame:
        return self.table("store_dim")

    def products(self) -> DataFrame:
        return self.table("product_dim")

    def wh_facts(self) -> DataFrame:
        return self.table("wh_facts")

    def wh_dates(self) -> DataFrame:
        return self.table("wh_dates")

    def wh_customers(self) -> DataFrame:
        return self.table("wh_customers")

    def live_metrics(self) -> DataFrame:
        return self.table("live_metrics")

    def watch_list(self) -> DataFrame:
        return self.table("watch_list")
