"""Tables that dashboards and buyers read, built from the warehouse's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import gold
from salesflow.plans.inputs import Inputs
from salesflow.session import new_run_folder


def gold_sales_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the sales cube to ``target`` (a new folder by default) and return what was written."""
    inp = Inputs(spark, folder)
    path = target or new_run_folder(spark, "sales-cube")
    gold.sales_cube(inp.wh_facts(), inp.stores(), inp.products()).write.parquet(path)
    return spark.read.parquet(path)


def warehouse_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes A, B and C of every store's products."""
    return gold.product_classes(Inputs(spark, folder).wh_facts())


# --- Reference SQL ---------------------------------------------------------------
# DuckDB statements of the results, over the folder's tables under their own names.

SALES_CUBE_SQL = """
WITH f AS (
  SELECT (date_key // 100)::INTEGER AS year_month, governorate, lower(trim(category, E' \\t\\n\\v\\f\\r')) AS category,
         sale_id, customer_id, total_amount, quantity_sold
  FROM wh_facts LEFT JOIN store_dim USING (store_id) LEFT JOIN product_dim USING (product_id))
SELECT year_month, governorate, category, grouping(year_month) = 1 AS all_months, grouping(governorate) = 1 AS all_governorates,
       grouping(category) = 1 AS all_categories, sum(total_amount) AS revenue, sum(quantity_sold) AS units,
       count(DISTINCT sale_id) AS n_baskets, count(DISTINCT customer_id) AS n_customers
FROM f GROUP BY CUBE (year_month, governorate, category) HAVING count(*) > 0
"""

PRODUCT_CLASSES_SQL = """
WITH p AS (
  SELECT store_id, product_id, coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(quantity_sold), 0) AS units,
         max(date_key) AS last_date_key
  FROM wh_facts WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS until, sum(revenue) OVER (PARTITION BY store_id) AS total
  FROM p WINDOW w AS (PARTITION BY store_id ORDER BY revenue DESC, product_id))
SELECT store_id, product_id, revenue, units, last_date_key, rank,
       CASE WHEN total > 0 THEN until::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (until - revenue) * 100 < total * 80 THEN 'A'
            WHEN (until - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
