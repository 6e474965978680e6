"""Jobs that keep the topic, the lake and the warehouse trustworthy.

Each function takes ``(spark, folder)`` and returns a report or the cleaned
data; what a job writes goes to a new folder under the shared one unless the
caller names another.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import affinity, compaction, drift, reconcile, rules, warehouse
from salesflow.plans.inputs import Inputs
from salesflow.session import new_run_folder
from salesflow.sources.topic import write_messages


def lake_products_bought_together(
    spark: SparkSession, folder: str, min_support: Decimal = Decimal("0.001")
) -> DataFrame:
    """Product pairs in at least ``min_support`` of all baskets of the lake."""
    return affinity.products_bought_together(Inputs(spark, folder).lake(), min_support)


def topic_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types on the topic, against the message schema."""
    return drift.schema_drift(Inputs(spark, folder).topic())


def compacted_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each transaction's newest message, keyed by its id, and return what was written."""
    path = target or new_run_folder(spark, "compacted-topic")
    write_messages(compaction.compact_topic(Inputs(spark, folder).topic()), path, "parquet")
    return spark.read.parquet(path)


def lake_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how the loaded facts differ from the lake."""
    inp = Inputs(spark, folder)
    return reconcile.reconcile_facts(warehouse.lake_facts(inp.lake()), inp.wh_facts())


def split_by_rules(
    lines: DataFrame, stores: DataFrame, products: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows and, with all rules they fail, the others; return the report."""
    checked = rules.check_lines(lines, stores, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.size("failed_rules") == 0).drop("failed_rules").write.parquet(valid_path)
        checked.where(F.size("failed_rules") > 0).write.parquet(quarantine_path)
        report = rules.rule_report(checked)
        return lines.sparkSession.createDataFrame(report.collect(), report.schema)
    finally:
        checked.unpersist()


def lake_quality(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split the lake into ``<target>/valid`` and ``<target>/quarantine``; failures per rule."""
    inp = Inputs(spark, folder)
    root = target or new_run_folder(spark, "checked-lake")
    return split_by_rules(inp.lake(), inp.stores(), inp.products(), f"{root}/valid", f"{root}/quarantine")


# --- Reference SQL ---------------------------------------------------------------
# DuckDB statements of the results, over the folder's tables under their own names.

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT transaction_id, product_id FROM lake_sales
           WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
t AS (SELECT count(DISTINCT transaction_id) AS n_all FROM i),
p AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_baskets
          FROM i x JOIN i y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_baskets, a.n AS n_a, b.n AS n_b, n_baskets / n_all AS support,
       n_baskets / a.n AS confidence_ab, n_baskets / b.n AS confidence_ba,
       n_baskets::DOUBLE * n_all / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b, t
WHERE n_baskets * 1000 >= n_all
"""

_ORDER = ", ".join(f"{c} NULLS LAST" for c in warehouse.KEEP_ORDER)
LAKE_QUALITY_SQL = f"""
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY {_ORDER}) > 1 AS repeated,
         coalesce(store_id NOT IN (SELECT store_id FROM store_dim), true) AS no_store,
         coalesce(product_id NOT IN (SELECT product_id FROM product_dim), true) AS no_product
  FROM lake_sales),
c AS (
  SELECT transaction_id IS NULL AS null_transaction_id, sale_timestamp IS NULL AS null_sale_timestamp,
         no_store AS unknown_store, no_product AS unknown_product, coalesce(quantity < 1, true) AS bad_quantity,
         coalesce(unit_price <= 0, true) AS bad_unit_price,
         line_item_total IS DISTINCT FROM quantity * unit_price AS wrong_line_total, repeated AS repeated_line
  FROM m),
r AS (UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {r}) AS {r}" for r in rules.RULES)},
                      count(*) FILTER (WHERE {" OR ".join(rules.RULES)}) AS any_rule FROM c)
      ON COLUMNS(*) INTO NAME rule VALUE n_failed)
SELECT rule, (SELECT count(*) FROM m) AS n_rows, n_failed, n_failed / nullif((SELECT count(*) FROM m), 0) AS share FROM r
"""

LAKE_WAREHOUSE_RECONCILIATION_SQL = f"""
WITH k AS (
  SELECT *, (year(sale_timestamp) * 10000 + month(sale_timestamp) * 100 + day(sale_timestamp))::INTEGER AS date_key
  FROM lake_sales QUALIFY row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY {_ORDER}) = 1),
w AS (
  SELECT sale_id, product_id, count(*) AS n_rows, sum(coalesce(total_amount, 0)) AS amount, min(date_key) AS least,
         min(ROW(date_key, store_id, customer_id, quantity_sold, unit_price, total_amount::DECIMAL(18, 2))) AS fact
  FROM wh_facts GROUP BY 1, 2),
j AS (
  SELECT CASE WHEN w.n_rows IS NULL THEN 'missing' WHEN k.found IS NULL THEN 'extra' WHEN w.n_rows > 1 THEN 'repeated'
              WHEN k.fact IS NOT DISTINCT FROM w.fact THEN 'equal' ELSE 'changed' END AS status,
         CASE WHEN k.found IS NULL THEN w.least ELSE k.date_key END AS date_key,
         coalesce(k.line_item_total, 0) AS lake_amount, coalesce(w.amount, 0) AS warehouse_amount
  FROM (SELECT *, true AS found,
               ROW(date_key, store_id, customer_id, quantity, unit_price, line_item_total::DECIMAL(18, 2)) AS fact FROM k) k
  FULL JOIN w ON k.transaction_id IS NOT DISTINCT FROM w.sale_id AND k.product_id IS NOT DISTINCT FROM w.product_id)
SELECT (date_key // 100)::INTEGER AS year_month, status, count(*) AS n_lines, sum(lake_amount) AS lake_amount,
       sum(warehouse_amount) AS warehouse_amount, sum(warehouse_amount) - sum(lake_amount) AS difference
FROM j GROUP BY 1, 2
"""
