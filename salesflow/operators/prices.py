"""Prices that are far from what a product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWN_FACTOR, COMMON_FACTOR, LEAST_PRICES = 10, 100, 3
COLUMNS = ["transaction_id", "sale_timestamp", "store_id", "product_id", "quantity", "unit_price"]


def with_price_check(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``typical_price`` and a ``reason``: ``high``, ``low`` or NULL.

    That is the lower median of the product's positive prices, with a factor of
    10 either way.  A product with fewer than three, or none named, is held
    against the median of all prices with a factor of 100.  Medians are exact and kept as counts per price, so a hot product is
    summed before the shuffle.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_price)").cast("decimal(10,2)")
    priced = lines.where("unit_price > 0")
    every = priced.agg(median.alias("common"))
    own = (
        priced.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(median.alias("own"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_PRICES)
        .select("product_id", "own")
    )
    factor = F.when(F.col("own").isNull(), COMMON_FACTOR).otherwise(OWN_FACTOR)
    typical = F.col("typical_price")
    reason = F.when(F.col("unit_price") >= typical * factor, "high").when(
        F.col("unit_price") * factor <= typical, "low"
    )
    return (
        lines.join(own, "product_id", "left")
        .join(F.broadcast(every))
        .withColumn("typical_price", F.coalesce("own", "common"))
        .withColumn("reason", reason)
    )


def price_anomalies(lines: DataFrame) -> DataFrame:
    """Sale lines priced far above or below a typical price; repeated rows count once."""
    checked = with_price_check(lines.distinct())
    return checked.where("reason IS NOT NULL").select(*COLUMNS, "typical_price", "reason")
