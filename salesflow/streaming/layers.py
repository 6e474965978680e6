"""All layers from one reading of the topic.

One streaming query decodes each record once and, batch by batch, writes bronze,
silver and quarantine rows and the minute totals behind the live serving table.
So after every batch all layers cover the same records, which separate queries
with their own progress can't promise.

Each batch is written under its number and the time of the attempt.  Where a
batch is repeated after a failure, readers take its last attempt alone, so
nothing has to be deleted or looked up first.  Layers and checkpoint belong
together: a new checkpoint needs a new folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import enrich, live, messages, windows
from salesflow.schemas import BRONZE, SILVER
from salesflow.sources.serving import ServingTable
from salesflow.sources.topic import TopicSource, read_topic_stream
from salesflow.streaming.jobs import StreamSettings, _start, fixed_dimensions

_text = lambda *names: [T.StructField(n, T.StringType()) for n in names]
QUARANTINE = T.StructType(
    [T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType()), *_text("reason", "payload")]
)
MINUTES = T.StructType(
    [*_text("store_name"), T.StructField("window_end", T.TimestampType()), T.StructField("total_sales", T.DecimalType(28, 2))]
)
SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "quarantine": QUARANTINE, "minutes": MINUTES}
_ATTEMPT = ("batch_id", "attempt")


class Layers:
    """The layers' Parquet folders under one root, and their serving table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.serving = ServingTable(spark, f"{self.root}/serving")

    def create(self) -> Layers:
        """Empty layers; those that exist stay as they are."""
        for name, schema in SCHEMAS.items():
            self.append(name, self.spark.createDataFrame([], schema), 0, 0)
        if not self.serving.exists():
            self.serving.create()
        return self

    def append(self, name: str, rows: DataFrame, batch_id: int, attempt: int) -> None:
        stamped = rows.select(*SCHEMAS[name].names, F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
        stamped.write.mode("append").partitionBy(*_ATTEMPT).parquet(f"{self.root}/{name}")

    def read(self, name: str, batch_id: int | None = None) -> DataFrame:
        """A layer's rows, of every batch (or the one named) as last written."""
        schema = T.StructType([*SCHEMAS[name].fields, *[T.StructField(c, T.LongType()) for c in _ATTEMPT]])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        rows = rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)
        last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(last, list(_ATTEMPT), "left_semi").select(*SCHEMAS[name].names)


def write_layers(
    layers: Layers, stores: DataFrame, products: DataFrame, lateness: dt.timedelta | None = None
) -> Callable[[DataFrame, int], None]:
    """A batch handler that writes a batch of topic records to every layer.

    ``lateness`` leaves windows out of the live totals that ended longer than
    this before the newest one written so far.  Other layers take every row.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        # A large file would be one task's work, so its records are dealt out evenly before they are kept.
        decoded = messages.decode_transactions(batch.hint("rebalance"), carry=("value",)).persist()
        try:
            lines = messages.sale_lines(decoded)
            silver = enrich.with_stores(enrich.with_products(lines, products), stores)
            layers.append("bronze", lines, batch_id, attempt)
            layers.append("silver", silver, batch_id, attempt)
            layers.append("quarantine", messages.quarantined(decoded), batch_id, attempt)
            minutes = windows.flatten_window(
                windows.windowed_sales(enrich.with_stores(lines, stores), keys=("store_name",)), ("store_name",)
            )
            if lateness is not None:
                newest = layers.read("minutes").agg(F.max("window_end")).first()[0]
                if newest is not None:
                    minutes = minutes.where(F.col("window_end") >= F.lit(newest - lateness))
            layers.append("minutes", minutes, batch_id, attempt)
        finally:
            decoded.unpersist()
        # Windows of this batch may have had sales in earlier ones, so all their totals are added up.
        touched = layers.read("minutes", batch_id).select("store_name", "window_end")
        totals = layers.read("minutes").join(touched, ["store_name", "window_end"], "left_semi")
        layers.serving.merge(live.latest_per_store(totals))

    return handle


def start_layers(
    spark: SparkSession,
    source: TopicSource,
    stores: DataFrame,
    products: DataFrame,
    layers: Layers,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
    lateness: dt.timedelta | None = dt.timedelta(minutes=10),
) -> StreamingQuery:
    """Feed all layers from the topic; restarts go on from ``checkpoint``."""
    s, p = fixed_dimensions(stores, products)
    writer = (
        read_topic_stream(spark, source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_layers(layers.create(), s, p, lateness))
    )
    return _start(writer, settings)


def layer_report(layers: Layers) -> DataFrame:
    """Rows and amount of each layer as it stands; rejects have no amount."""
    served = layers.serving.read().select(F.col("total_sales_last_minute").cast("decimal(28,2)").alias("amount"))
    amounts = {
        "bronze": layers.read("bronze").select(F.col("line_item_total").alias("amount")),
        "silver": layers.read("silver").select(F.col("line_item_total").alias("amount")),
        "live": served,
    }
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")
    report = layers.read("quarantine").agg(
        F.lit("quarantine").alias("layer"), F.count(F.lit(1)).alias("n_rows"), F.lit(None).cast("decimal(28,2)").alias("amount")
    )
    for name, rows in amounts.items():
        report = report.unionAll(rows.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("n_rows"), total))
    return report
