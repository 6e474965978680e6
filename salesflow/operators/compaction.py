"""Log compaction: the newest version of every transaction on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.messages import decode_transactions


def compact_topic(records: DataFrame) -> DataFrame:
    """One record per transaction id, with the id as ``message_key``.

    Deliveries with the same bytes are one version, as old as its first
    delivery; the newest version stays.  So a correction replaces what it
    corrects, and a late redelivery of the earlier version doesn't bring it back.
    ``n_replaced`` counts the transaction's other records.  Records without a
    readable transaction id are left out.
    """
    usable = decode_transactions(records, carry=("value",)).where(~F.col("is_corrupt") & F.col("transaction_id").isNotNull())
    delivery = F.struct("broker_time", "topic_partition", "topic_offset", "value")
    versions = usable.groupBy("transaction_id", F.sha2("value", 256).alias("version")).agg(
        F.min(delivery).alias("first"), F.count(F.lit(1)).alias("n")
    )
    newest = versions.groupBy("transaction_id").agg(F.max("first").alias("kept"), (F.sum("n") - 1).alias("n_replaced"))
    return newest.select(
        F.col("transaction_id").alias("message_key"),
        F.col("kept.value").cast("string").alias("value"),
        "kept.topic_partition",
        "kept.topic_offset",
        "kept.broker_time",
        "n_replaced",
    )
