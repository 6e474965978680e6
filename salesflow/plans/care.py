"""Jobs that mend and refresh the stored lake, and forget customers.

Each writes its tables to a folder of its own and leaves the old ones as they
are, so a failed run harms nothing; readers move to the new folder once the job
has ended.  The backfill alone appends to the lake it is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import enrich, retention
from salesflow.plans.inputs import Inputs
from salesflow.plans.topic import topic_enriched_sales
from salesflow.schemas import SILVER_COLUMNS
from salesflow.session import new_run_folder
from salesflow.sources.tables import table_path


def append_missing_sales(sales: DataFrame, lake: DataFrame, path: str) -> DataFrame:
    """Append to ``path`` the ``sales`` of transactions that ``lake`` has no line of; return them.

    The rows are stored in a folder of their own first, so that what is returned
    stays the same once the lake holds them.  All lines of a transaction go
    into one file: a crash while appending leaves no transaction half written.
    """
    spark = sales.sparkSession
    present = lake.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    missing = sales.where(F.col("transaction_id").isNotNull()).join(present, "transaction_id", "left_anti")
    found = new_run_folder(spark, "missing-sales")
    missing.select(*SILVER_COLUMNS).write.parquet(found)
    missing = spark.read.parquet(found)
    missing.repartition("transaction_id").write.mode("append").parquet(path)
    return missing


def backfilled_lake(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the topic's sales that the folder's lake lacks to ``target``; return them.

    ``target`` is the lake's own path, or by default a new folder, to be read beside it.
    """
    path = target or new_run_folder(spark, "lake-backfill")
    return append_missing_sales(topic_enriched_sales(spark, folder), Inputs(spark, folder).lake(), path)


def with_current_names(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lake lines with the dimensions' present attributes; lines of unknown ids keep theirs.

    Fails with :class:`~salesflow.operators.enrich.DuplicateDimensionKeys` on repeated ids.
    """
    for dim, key, columns in zip(
        enrich.prepare_dimensions(stores, products), ("store_id", "product_id"),
        (("store_name", "city"), ("product_name", "category")), strict=True,
    ):
        new = dim.select(key, F.struct(*columns).alias("_new"))
        current = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in columns}
        lines = lines.join(new, key, "left").withColumns(current).drop("_new")
    return lines.select(*SILVER_COLUMNS)


def refreshed_lake(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the lake with up-to-date store and product names to ``target``; return it."""
    inp = Inputs(spark, folder)
    path = target or new_run_folder(spark, "refreshed-lake")
    with_current_names(inp.lake(), inp.stores(), inp.products()).write.parquet(path)
    return spark.read.parquet(path)


def forget_inactive_customers(spark: SparkSession, folder: str, cutoff: dt.date, target: str | None = None) -> DataFrame:
    """Remove the ids of customers without activity since ``cutoff``; report per table.

    ``lake_sales``, ``wh_facts`` and ``wh_customers`` are written to the table
    folder ``target``: sales stay, without the customer, and the customers'
    own rows go.  Activity is counted once over all three tables.
    """
    inp = Inputs(spark, folder)
    root = target or new_run_folder(spark, "without-inactive-customers")
    lake, facts, customers = inp.lake(), inp.wh_facts(), inp.wh_customers()
    path = new_run_folder(spark, "customer-activity")
    retention.customer_activity(lake, facts, customers, cutoff).write.parquet(path)
    activity = spark.read.parquet(path)
    inactive = activity.where(F.col("customer_id").isNotNull() & ~F.col("active"))
    retention.without_ids(lake, inactive, "transaction_id", "product_id").write.parquet(table_path(root, "lake_sales"))
    retention.without_ids(facts, inactive, "sale_id", "product_id").write.parquet(table_path(root, "wh_facts"))
    customers.join(inactive, "customer_id", "left_anti").select(*customers.columns).write.parquet(table_path(root, "wh_customers"))
    return retention.removal_report(activity)


# --- Reference SQL ---------------------------------------------------------------
# DuckDB statements of the results, over the folder's tables under their own names.

REFRESHED_LAKE_SQL = """
SELECT transaction_id, sale_timestamp, l.store_id, CASE WHEN s.store_id IS NULL THEN l.store_name ELSE s.store_name END AS store_name,
       CASE WHEN s.store_id IS NULL THEN l.city ELSE s.city END AS city, customer_id, l.product_id,
       CASE WHEN p.product_id IS NULL THEN l.product_name ELSE p.product_name END AS product_name,
       CASE WHEN p.product_id IS NULL THEN l.category ELSE p.category END AS category, quantity, l.unit_price, line_item_total
FROM lake_sales l LEFT JOIN store_dim s ON s.store_id = l.store_id LEFT JOIN product_dim p ON p.product_id = l.product_id
"""

# For the cutoff date 2025-07-01.
FORGOTTEN_CUSTOMERS_SQL = """
WITH a AS (
  SELECT 'lake_sales' AS table_name, customer_id, sale_timestamp >= '2025-07-01' AS recent FROM lake_sales
  UNION ALL SELECT 'wh_facts', customer_id, date_key >= 20250701 FROM wh_facts
  UNION ALL SELECT 'wh_customers', customer_id, join_date >= '2025-07-01' FROM wh_customers),
g AS (
  SELECT *, customer_id IS NOT NULL AND NOT coalesce(bool_or(recent) OVER (PARTITION BY customer_id), false) AS gone FROM a)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone AND table_name <> 'wh_customers') AS rows_anonymised,
       count(*) FILTER (gone AND table_name = 'wh_customers') AS rows_deleted,
       count(*) FILTER (NOT gone OR table_name <> 'wh_customers') AS rows_after,
       count(DISTINCT customer_id) FILTER (gone) AS n_customers
FROM g GROUP BY 1
"""
