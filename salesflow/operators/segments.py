"""Customer segmentation by purchase behaviour (recency, frequency, money).

Each customer with purchases gets three scores from 1 to 5: how recently they
bought (5 = most recent), how many transactions they made and how much they
spent (5 = most).  Score boundaries are the 20/40/60/80% quantiles over all
customers, estimated with ``percentile_approx`` in one distributed pass; only
those twelve numbers reach the driver.  Named segments follow the usual RFM
reading of the scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.times import date_of_key

QUANTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order; the first that matches names the customer.
SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("new_customers", "r_score >= 4 AND f_score = 1"),
    ("loyal", "r_score >= 3 AND f_score >= 4"),
    ("potential_loyalists", "r_score >= 3 AND f_score >= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score = 2 AND f_score <= 2"),
    ("lost", "r_score = 1 AND f_score <= 2"),
]
OTHER_SEGMENT = "needs_attention"


def customer_metrics(facts: DataFrame, customers: DataFrame, reference_date: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per customer with purchases."""
    known = facts.where(F.col("customer_id").isNotNull())
    per = known.groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("n_transactions"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.min(date_of_key(F.col("date_key"))).alias("first_purchase"),
        F.max(date_of_key(F.col("date_key"))).alias("last_purchase"),
    )
    joined_on = customers.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    return per.join(joined_on, "customer_id", "left").withColumn(
        "recency_days", F.datediff(F.lit(reference_date), F.col("last_purchase"))
    )


def _score(value: Column, bounds: list[float] | None, higher_is_better: bool) -> Column:
    """1..5 by quintile boundaries; NULL values score 1 (worst)."""
    if not bounds:
        return F.lit(3)
    rank = F.lit(1)
    for b in bounds:
        rank = rank + F.when(value > F.lit(b), 1).otherwise(0)
    score = rank if higher_is_better else F.lit(6) - rank
    return F.when(value.isNull(), F.lit(1)).otherwise(score).cast("int")


def customer_segments(facts: DataFrame, customers: DataFrame, reference_date: dt.date) -> DataFrame:
    """RFM scores and a named segment for every customer with purchases."""
    metrics = customer_metrics(facts, customers, reference_date)
    q = metrics.agg(
        F.percentile_approx("recency_days", QUANTILES).alias("r"),
        F.percentile_approx("n_transactions", QUANTILES).alias("f"),
        F.percentile_approx(F.col("revenue").cast("double"), QUANTILES).alias("m"),
    ).first()
    scored = metrics.select(
        "*",
        _score(F.col("recency_days"), q["r"], higher_is_better=False).alias("r_score"),
        _score(F.col("n_transactions"), q["f"], higher_is_better=True).alias("f_score"),
        _score(F.col("revenue").cast("double"), q["m"], higher_is_better=True).alias("m_score"),
    )
    segment = None
    for name, rule in SEGMENT_RULES:
        cond = F.expr(rule)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    return scored.withColumn("segment", segment.otherwise(F.lit(OTHER_SEGMENT))).select(
        "customer_id",
        "join_date",
        "n_transactions",
        "revenue",
        "first_purchase",
        "last_purchase",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )
