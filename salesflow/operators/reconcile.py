"""Fact table against lake: what is missing, changed, repeated or gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.times import year_month_of_key

COMPARED = ("date_key", "store_id", "customer_id", "quantity_sold", "unit_price", "total_amount")


def reconcile_facts(lake_facts: DataFrame, warehouse_facts: DataFrame) -> DataFrame:
    """Per month and status, the lines and amounts of both sides.

    ``lake_facts`` has one row per (sale_id, product_id).  Each such pair, NULLs
    equal, is 'missing' (in the lake only), 'extra' (in the warehouse only),
    'repeated' (loaded several times), 'changed' or 'equal'.  The warehouse is
    summed up per pair before the sides meet, so repeated rows cost nothing.
    """
    amount = F.coalesce(F.col("total_amount").cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    row = F.struct(*[F.col(c).cast("decimal(18,2)").alias(c) if c == "total_amount" else F.col(c) for c in COMPARED])
    lake = lake_facts.select(
        F.col("sale_id").alias("lake_sale"), F.col("product_id").alias("lake_product"), amount.alias("lake_amount"), row.alias("lake_row")
    )
    loaded = warehouse_facts.groupBy("sale_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount).alias("warehouse_amount"),
        F.min("date_key").alias("least_date_key"),
        F.min(row).alias("row"),
    )
    same = F.col("lake_sale").eqNullSafe(F.col("sale_id")) & F.col("lake_product").eqNullSafe(F.col("product_id"))
    status = (
        F.when(F.col("n_rows").isNull(), "missing")
        .when(F.col("lake_row").isNull(), "extra")
        .when(F.col("n_rows") > 1, "repeated")
        .when(F.col("lake_row").eqNullSafe(F.col("row")), "equal")
        .otherwise("changed")
    )
    date = F.when(F.col("lake_row").isNull(), F.col("least_date_key")).otherwise(F.col("lake_row.date_key"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)
    return (
        lake.join(loaded, same, "full_outer")
        .groupBy(year_month_of_key(date).alias("year_month"), status.alias("status"))
        .agg(F.count(F.lit(1)).alias("n_lines"), total("lake_amount"), total("warehouse_amount"))
        .withColumn("difference", (F.col("warehouse_amount") - F.col("lake_amount")).cast("decimal(29,2)"))
    )
