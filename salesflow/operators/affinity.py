"""Products that are bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one basket that meet in one task; wider baskets are shared out.
BASKET_PART = 256


def products_bought_together(lines: DataFrame, min_support: Decimal) -> DataFrame:
    """Pairs of products in at least ``min_support`` (a share) of all baskets.

    A basket is the set of products of one transaction.  A pair can't be more
    frequent than either product, so rarer products go before pairs are made;
    what remains is at most (mean basket size / min_support) products.  Baskets
    with thousands of them are split: one side of the self-join is dealt into
    parts, the other is copied to each, so no single task makes all pairs.
    """
    items = (
        lines.select("transaction_id", "product_id")
        .where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )
    total = items.select("transaction_id").distinct().agg(F.count(F.lit(1)).alias("n_all"))
    enough = lambda n: F.col(n) >= F.lit(min_support) * F.col("n_all")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).crossJoin(total).where(enough("n"))

    kept = items.join(counts.select("product_id"), "product_id")
    parts = F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts")
    wide = kept.join(kept.groupBy("transaction_id").agg(parts), "transaction_id")
    left = wide.select("transaction_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "parts").alias("part"))
    right = wide.select(
        "transaction_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = (
        left.join(right, ["transaction_id", "part"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    a = counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"), "n_all")
    b = counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    n, n_a, n_b, n_all = (F.col(c).cast("double") for c in ("n_baskets", "n_a", "n_b", "n_all"))
    return (
        pairs.join(a, "product_a")
        .join(b, "product_b")
        .where(enough("n_baskets"))
        .select(
            "product_a",
            "product_b",
            "n_baskets",
            "n_a",
            "n_b",
            (n / n_all).alias("support"),
            (n / n_a).alias("confidence_ab"),
            (n / n_b).alias("confidence_ba"),
            (n * n_all / (n_a * n_b)).alias("lift"),
        )
    )
