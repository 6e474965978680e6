"""The transaction topic, as a batch table or as a stream.

Records carry ``topic, topic_partition, topic_offset, broker_time, value``.
Two sources deliver them:

* ``kafka``: a live topic (needs the Spark Kafka connector on the classpath),
  read from the earliest offset; Kafka's ``partition``, ``offset`` and
  ``timestamp`` are renamed to the names above.
* files: a folder (or glob) of Parquet files already holding those columns,
  such as a topic archive; useful for replays, backfills and tests;
* text: a folder of JSON lines, one message per line, as
  :func:`write_messages` publishes them.  Plain files carry no partition or
  offset, so those are NULL and the broker time is the time of reading.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import TOPIC_RECORD

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``format`` is ``"kafka"`` or a file format such as ``"parquet"``.  For
    Kafka, ``options`` holds at least ``kafka.bootstrap.servers`` and
    ``subscribe``; ``startingOffsets`` defaults to ``earliest``.  For files,
    ``path`` names the folder or glob; ``options`` may set
    ``maxFilesPerTrigger`` to bound each micro-batch.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _normalize(df: DataFrame, fmt: str) -> DataFrame:
    if fmt == "text":
        return df.select(
            F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("long").alias("topic_offset"),
            F.current_timestamp().alias("broker_time"),
            F.encode(F.col("value"), "UTF-8").alias("value"),
        )
    if fmt == "kafka":
        return df.select(
            F.col("topic"),
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").cast("long").alias("topic_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value"),
        )
    return df.select(*TOPIC_COLUMNS)


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks if it has fewer.

    Decoding is per-record CPU work; a source with few partitions (one large
    file, a topic with few partitions) would otherwise decode on a handful
    of cores.  A scan that is already wide is left untouched.
    """
    try:
        narrow = df.rdd.getNumPartitions() < min_partitions
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's layout.
        narrow = False
    return df.repartition(min_partitions) if narrow else df


def _parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def read_topic(
    spark: SparkSession, source: TopicSource, min_partitions: int | None = None
) -> DataFrame:
    """All records currently on the topic, as a batch DataFrame.

    The read is spread over at least ``min_partitions`` tasks (default: the
    cluster's parallelism); Kafka splits its offset ranges to match.
    """
    want = min_partitions or _parallelism(spark)
    if source.format == "kafka":
        opts = {
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            "minPartitions": str(want),
            **source.options,
        }
        return _normalize(spark.read.format("kafka").options(**opts).load(), "kafka")
    reader = spark.read.format(source.format).options(**source.options)
    if source.format not in ("parquet", "text"):
        reader = reader.schema(TOPIC_RECORD)
    return spread(_normalize(reader.load(source.path), source.format), want)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset."""
    if source.format == "kafka":
        opts = {"startingOffsets": "earliest", **source.options}
        return _normalize(spark.readStream.format("kafka").options(**opts).load(), "kafka")
    reader = spark.readStream.format(source.format).options(**source.options)
    if source.format != "text":
        reader = reader.schema(TOPIC_RECORD)
    return _normalize(reader.load(source.path), source.format)


def write_messages(
    messages: DataFrame, target: str, format: str = "text", options: dict[str, str] | None = None
) -> None:
    """Publish one message per row of ``messages`` (column ``value``).

    A column ``message_key`` becomes the message's key, by which a broker keeps
    a transaction's versions in order and can compact them.  ``format="kafka"``
    writes to the topic named in ``options["topic"]`` (with
    ``kafka.bootstrap.servers``).  File formats write to the folder ``target``:
    ``text`` one message per line, without keys; others every column.
    """
    if format == "kafka":
        key = [F.col("message_key").alias("key")] if "message_key" in messages.columns else []
        values = messages.select(*key, "value")
    else:
        values = messages.select("value") if format == "text" else messages
    if format == "kafka":
        values.write.format("kafka").options(**(options or {})).save()
        return
    values.write.format(format).options(**(options or {})).mode("append").save(target)
