"""Finding customers without recent activity and removing their ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import spread_nulls
from salesflow.functions.times import utc_date


def customer_activity(lake: DataFrame, facts: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer id (NULL included): rows in each table, and ``active`` if any is dated ``cutoff`` or later."""
    key = cutoff.year * 10000 + cutoff.month * 100 + cutoff.day
    dated = (
        (lake, "lake_sales", utc_date(F.col("sale_timestamp")) >= F.lit(cutoff)),
        (facts, "wh_facts", F.col("date_key") >= key),
        (customers, "wh_customers", F.col("join_date") >= F.lit(cutoff)),
    )
    seen = [table.select("customer_id", F.lit(name).alias("source"), recent.alias("recent")) for table, name, recent in dated]
    counts = [F.count_if(F.col("source") == name).alias(name) for _, name, _ in dated]
    return (
        seen[0].unionAll(seen[1]).unionAll(seen[2]).groupBy("customer_id")
        .agg(F.coalesce(F.max("recent"), F.lit(False)).alias("active"), *counts)
    )


def without_ids(rows: DataFrame, inactive: DataFrame, *others: str) -> DataFrame:
    """``rows`` with the ``inactive`` customers' ids made NULL.

    Rows without a customer are spread by their ``others`` over all tasks of the join.
    """
    gone = inactive.select(F.col("customer_id").alias("_gone"))
    same = (spread_nulls("customer_id", *others) == F.col("_gone")) & F.col("customer_id").isNotNull()
    kept = F.when(F.col("_gone").isNull(), F.col("customer_id")).alias("customer_id")
    return rows.join(gone, same, "left").select(*[kept if c == "customer_id" else F.col(c) for c in rows.columns])


def removal_report(activity: DataFrame) -> DataFrame:
    """Per table, what removing the inactive customers changes."""
    gone = F.col("customer_id").isNotNull() & ~F.col("active")
    names = ("lake_sales", "wh_facts", "wh_customers")
    per_table = F.inline(F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).alias("n"), gone.alias("gone")) for n in names]))
    deletes, removed = F.col("table_name") == "wh_customers", F.col("removed")
    empty = activity.sparkSession.createDataFrame([(n, 0, False) for n in names], "table_name string, n long, gone boolean")
    return (
        activity.select(per_table).unionAll(empty).groupBy("table_name")
        .agg(
            F.sum("n").alias("rows_before"),
            F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("removed"),
            F.count_if(F.col("gone") & (F.col("n") > 0)).alias("n_customers"),
        )
        .select(
            "table_name", "rows_before", F.when(deletes, 0).otherwise(removed).alias("rows_anonymised"),
            F.when(deletes, removed).otherwise(0).alias("rows_deleted"),
            F.when(deletes, F.col("rows_before") - removed).otherwise(F.col("rows_before")).alias("rows_after"), "n_customers",
        )
    )
