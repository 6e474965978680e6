"""Repair of the star schema after crashed or concurrent loads.

Afterwards every primary key is unique and every foreign key resolves: facts
that name no store, product or calendar day are set aside with their reason,
repeated facts and customers are reduced to one row, and dates and customers
that facts need are added.  The repaired tables are written to a warehouse of
their own, so the damaged ones stay as they are until they are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import date_of_key
from salesflow.operators import warehouse as wh
from salesflow.plans.inputs import Inputs
from salesflow.session import new_run_folder, use_utc
from salesflow.sources.warehouse import ParquetWarehouse

REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_rejected bigint, duplicates_removed bigint, "
    "rows_added bigint, rows_after bigint"
)
REJECTS_TABLE = "fact_sales_rejects"
FACT_ORDER = ("date_key", "quantity_sold", "unit_price", "store_id", "customer_id", "total_amount")


def with_repair_reason(facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with a ``reason`` where a key can't be made to resolve (NULL keys are allowed)."""
    flagged = wh.flag_known(wh.flag_known(facts, stores, "store_id", "_store"), products, "product_id", "_product")
    reason = (
        F.when(F.col("store_id").isNotNull() & F.col("_store").isNull(), "unknown_store")
        .when(F.col("product_id").isNotNull() & F.col("_product").isNull(), "unknown_product")
        .when(F.col("date_key").isNotNull() & date_of_key(F.col("date_key")).isNull(), "bad_date")
    )
    return flagged.select(*wh.FACT_COLUMNS, reason.alias("reason"))


def repair_warehouse(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    stores: DataFrame,
    products: DataFrame,
    target: ParquetWarehouse,
    load_date: dt.date,
) -> DataFrame:
    """Write repaired copies of ``tables`` to ``target``; return the count report.

    ``tables`` holds ``fact_sales``, ``dim_date`` and ``dim_customers``.
    Repairing what was written here changes nothing.
    """
    use_utc(spark)
    facts, dates, customers = (tables[name] for name in ("fact_sales", "dim_date", "dim_customers"))
    checked = with_repair_reason(facts, stores, products)
    target.append(checked.where(F.col("reason").isNotNull()), REJECTS_TABLE)
    valid = checked.where(F.col("reason").isNull()).select(*wh.FACT_COLUMNS)
    target.append(wh.first_per_key(valid, ("sale_id", "product_id"), FACT_ORDER), "fact_sales")
    kept = target.read("fact_sales")

    target.append(dates, "dim_date")
    new_dates = wh.new_dim_dates_of_facts(kept, dates)
    known = customers.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    new_customers = wh.new_dim_customers(kept, customers, load_date)
    counts = {"dim_date": new_dates.count(), "dim_customers": new_customers.count()}
    target.append(new_dates, "dim_date")
    target.append(known.unionByName(new_customers), "dim_customers")

    rejected = target.read(REJECTS_TABLE).count()
    rows = []
    for name, before in (("fact_sales", facts), ("dim_date", dates), ("dim_customers", customers)):
        n, after, added = before.count(), target.read(name).count(), counts.get(name, 0)
        dropped = rejected if name == "fact_sales" else 0
        rows.append((name, n, dropped, n - dropped + added - after, added, after))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def repaired_warehouse(spark: SparkSession, folder: str, load_date: dt.date) -> DataFrame:
    """Repair the folder's warehouse into a new one under the shared folder; the report."""
    inp = Inputs(spark, folder)
    tables = {"fact_sales": inp.wh_facts(), "dim_date": inp.wh_dates(), "dim_customers": inp.wh_customers()}
    target = ParquetWarehouse(spark, new_run_folder(spark, "repaired-warehouse"))
    return repair_warehouse(spark, tables, inp.stores(), inp.products(), target, load_date)


# What the report says, over the folder's tables under their own names, for new
# customers joining on any date.
REPAIR_REPORT_SQL = """
WITH f AS (
  SELECT *, (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_dim))
         OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim))
         OR (date_key IS NOT NULL AND try_strptime(lpad(date_key::VARCHAR, 8, '0'), '%Y%m%d') IS NULL) AS bad
  FROM wh_facts),
kept AS (
  SELECT * FROM f WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY sale_id, product_id
    ORDER BY date_key NULLS LAST, quantity_sold NULLS LAST, unit_price NULLS LAST, store_id NULLS LAST,
             customer_id NULLS LAST, total_amount NULLS LAST) = 1),
r AS (
  SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM f) AS rows_before,
         (SELECT count(*) FROM f WHERE bad) AS rows_rejected,
         (SELECT count(*) FROM f WHERE NOT bad) - (SELECT count(*) FROM kept) AS duplicates_removed, 0 AS rows_added
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM wh_dates), 0, 0,
         (SELECT count(DISTINCT date_key) FROM kept WHERE date_key NOT IN (SELECT date_key FROM wh_dates))
  UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM wh_customers), 0,
         (SELECT count(*) - count(DISTINCT customer_id) FROM wh_customers),
         (SELECT count(DISTINCT customer_id) FROM kept WHERE customer_id NOT IN (SELECT customer_id FROM wh_customers)))
SELECT *, rows_before - rows_rejected - duplicates_removed + rows_added AS rows_after FROM r
"""
