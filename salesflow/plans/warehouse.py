"""Reports and checks over the loaded warehouse, plus warehouse creation.

Each function takes ``(spark, folder)``; the folder holds the fact table
(``wh_facts``), the derived dimensions (``wh_dates``, ``wh_customers``) and
the store and product sources (``store_dim``, ``product_dim``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import constraints, reports, segments, star
from salesflow.plans.inputs import Inputs
from salesflow.schemas import DIM_PRODUCTS, DIM_STORES, WAREHOUSE_TABLES, TableSpec
from salesflow.session import new_run_folder
from salesflow.sources.warehouse import JdbcWarehouse, ParquetWarehouse


def warehouse_star(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with all four dimensions' attributes, one wide row per fact."""
    inp = Inputs(spark, folder)
    return star.sales_star(
        inp.wh_facts(), inp.stores(), inp.products(), inp.wh_dates(), inp.wh_customers()
    )


def warehouse_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose store, product, date or customer has no dimension row."""
    inp = Inputs(spark, folder)
    return constraints.orphans(
        inp.wh_facts(),
        {
            "store_id": inp.stores(),
            "product_id": inp.products(),
            "date_key": inp.wh_dates(),
            "customer_id": inp.wh_customers(),
        },
    )


def warehouse_fact_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or incomplete (sale_id, product_id) keys of the fact table."""
    facts = Inputs(spark, folder).wh_facts()
    return constraints.key_violations(facts, ["sale_id", "product_id"])


def warehouse_dimension_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys of the store, product, date and customer tables."""
    inp = Inputs(spark, folder)
    return constraints.dimension_key_violations(
        {
            "store_dim": (inp.stores(), "store_id"),
            "product_dim": (inp.products(), "product_id"),
            "wh_dates": (inp.wh_dates(), "date_key"),
            "wh_customers": (inp.wh_customers(), "customer_id"),
        }
    )


def warehouse_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transactions, lines, units and revenue per store."""
    return reports.daily_store_revenue(Inputs(spark, folder).wh_facts())


def warehouse_monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and units per category, spellings merged."""
    inp = Inputs(spark, folder)
    return reports.monthly_category_revenue(inp.wh_facts(), inp.products())


def warehouse_governorate_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each governorate's share of monthly revenue."""
    inp = Inputs(spark, folder)
    return reports.governorate_revenue_share(inp.wh_facts(), inp.stores())


def warehouse_store_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue split by category."""
    inp = Inputs(spark, folder)
    return reports.store_category_mix(inp.wh_facts(), inp.products())


def warehouse_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue in each month."""
    inp = Inputs(spark, folder)
    return reports.top_products_by_revenue(inp.wh_facts(), inp.products())


def warehouse_customer_summary(
    spark: SparkSession, folder: str, reference_date: dt.date | None = None
) -> DataFrame:
    """Per-customer purchase summary; recency counted to ``reference_date``.

    Without a reference date the warehouse's as-of date is used: the day
    after its newest fact.
    """
    facts = Inputs(spark, folder).wh_facts()
    if reference_date is None:
        reference_date = reports.as_of_date(facts) or dt.date.today()
    return reports.customer_purchase_summary(facts, reference_date)


def warehouse_weekday_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store and weekday name of the date dimension."""
    inp = Inputs(spark, folder)
    return reports.weekday_store_revenue(inp.wh_facts(), inp.wh_dates())


def warehouse_join_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and active customers per sale month and join cohort."""
    inp = Inputs(spark, folder)
    return reports.join_cohort_revenue(inp.wh_facts(), inp.wh_customers())


def warehouse_customer_segments(
    spark: SparkSession, folder: str, reference_date: dt.date | None = None
) -> DataFrame:
    """RFM segment of every customer with purchases in the fact table."""
    inp = Inputs(spark, folder)
    facts = inp.wh_facts()
    if reference_date is None:
        reference_date = reports.as_of_date(facts) or dt.date.today()
    return segments.customer_segments(facts, inp.wh_customers(), reference_date)


INIT_REPORT_SCHEMA = "table_name string, rows_loaded bigint"


def loadable_dimension_rows(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows a keyed, length-limited table accepts.

    A row is skipped when its key is NULL, when another source row has the
    same key, or when a string is longer than its column's limit (counted
    in characters).  Accepted rows are copied exactly.
    """
    (key,) = spec.key
    rows = source.select(*spec.columns)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    unique = rows.join(counts.where(F.col("_n") == 1).select(key), key)
    fits = F.lit(True)
    for column, limit in spec.max_lengths().items():
        fits = fits & F.coalesce(F.char_length(F.col(column)) <= limit, F.lit(True))
    return unique.where(fits).select(*spec.columns)


def init_warehouse(
    store: ParquetWarehouse | JdbcWarehouse, stores: DataFrame, products: DataFrame
) -> dict[str, int]:
    """Create the five star tables and load the store and product dimensions.

    Returns rows loaded per table (0 for the tables the load job fills).
    """
    for spec in WAREHOUSE_TABLES:
        store.create(spec)
    loaded = {spec.name: 0 for spec in WAREHOUSE_TABLES}
    for spec, source in ((DIM_STORES, stores), (DIM_PRODUCTS, products)):
        rows = loadable_dimension_rows(source, spec).persist()
        try:
            loaded[spec.name] = rows.count()
            if loaded[spec.name]:
                store.append(rows, spec.name)
        finally:
            rows.unpersist()
    return loaded


def initialized_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Create a new warehouse (default: under the shared folder); the report."""
    inp = Inputs(spark, folder)
    store = ParquetWarehouse(spark, target or new_run_folder(spark, "new-warehouse"))
    loaded = init_warehouse(store, inp.stores(), inp.products())
    return spark.createDataFrame(list(loaded.items()), INIT_REPORT_SCHEMA)


# --- Reference SQL ---------------------------------------------------------------
# DuckDB statements of what the reports above return, over the folder's tables
# registered as views under their own names; the tests compare them row for row.

# Dimensions with one row per key: the first by all columns ascending, NULLs last.
_STORES_ONE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY store_id
  ORDER BY store_name NULLS LAST, city NULLS LAST, governorate NULLS LAST) AS rn
  FROM store_dim) WHERE rn = 1
"""
_PRODUCTS_ONE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id
  ORDER BY product_name NULLS LAST, category NULLS LAST) AS rn
  FROM product_dim) WHERE rn = 1
"""
_DATES_ONE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY date_key
  ORDER BY full_date NULLS LAST, day_of_week NULLS LAST, month NULLS LAST,
           year NULLS LAST) AS rn
  FROM wh_dates) WHERE rn = 1
"""
_CUSTOMERS_ONE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
  ORDER BY join_date NULLS LAST) AS rn FROM wh_customers) WHERE rn = 1
"""

SALES_STAR_SQL = f"""
SELECT f.sale_id, f.date_key, f.store_id, f.product_id, f.customer_id, f.quantity_sold,
       f.unit_price, f.total_amount, s.store_name, s.city, s.governorate,
       p.product_name, p.category, d.full_date, d.day_of_week, d.month, d.year, c.join_date
FROM wh_facts f
LEFT JOIN ({_STORES_ONE_SQL}) s ON f.store_id = s.store_id
LEFT JOIN ({_PRODUCTS_ONE_SQL}) p ON f.product_id = p.product_id
LEFT JOIN ({_DATES_ONE_SQL}) d ON f.date_key = d.date_key
LEFT JOIN ({_CUSTOMERS_ONE_SQL}) c ON f.customer_id = c.customer_id
"""

ORPHAN_FACTS_SQL = """
WITH found AS (
  SELECT sale_id, product_id, 'store_id' AS fk_column, CAST(store_id AS VARCHAR) AS fk_value
  FROM wh_facts f WHERE store_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM store_dim d WHERE d.store_id = f.store_id)
  UNION ALL
  SELECT sale_id, product_id, 'product_id', CAST(product_id AS VARCHAR)
  FROM wh_facts f WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = f.product_id)
  UNION ALL
  SELECT sale_id, product_id, 'date_key', CAST(date_key AS VARCHAR)
  FROM wh_facts f WHERE date_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_dates d WHERE d.date_key = f.date_key)
  UNION ALL
  SELECT sale_id, product_id, 'customer_id', customer_id
  FROM wh_facts f WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_customers d WHERE d.customer_id = f.customer_id))
SELECT sale_id, product_id, fk_column, fk_value, count(*) AS n_rows
FROM found GROUP BY 1, 2, 3, 4
"""

FACT_KEY_VIOLATIONS_SQL = """
SELECT sale_id, product_id, count(*) AS n_rows,
       CASE WHEN sale_id IS NULL OR product_id IS NULL THEN 'null_key' ELSE 'duplicate' END
         AS reason
FROM wh_facts GROUP BY 1, 2
HAVING sale_id IS NULL OR product_id IS NULL OR count(*) > 1
"""

DIMENSION_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'store_dim' AS table_name, CAST(store_id AS VARCHAR) AS key_value FROM store_dim
  UNION ALL SELECT 'product_dim', CAST(product_id AS VARCHAR) FROM product_dim
  UNION ALL SELECT 'wh_dates', CAST(date_key AS VARCHAR) FROM wh_dates
  UNION ALL SELECT 'wh_customers', customer_id FROM wh_customers)
SELECT table_name, key_value, count(*) AS n_rows,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate' END AS reason
FROM k GROUP BY 1, 2
HAVING key_value IS NULL OR count(*) > 1
"""

DAILY_STORE_REVENUE_SQL = """
SELECT date_key, store_id, count(DISTINCT sale_id) AS n_transactions, count(*) AS n_lines,
       sum(quantity_sold) AS units, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM wh_facts GROUP BY 1, 2
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT CAST(f.date_key // 100 AS INTEGER) AS year_month, lower(trim(p.category)) AS category,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue, sum(f.quantity_sold) AS units,
       count(DISTINCT f.product_id) AS n_products
FROM wh_facts f LEFT JOIN ({_PRODUCTS_ONE_SQL}) p ON f.product_id = p.product_id
GROUP BY 1, 2
"""

GOVERNORATE_REVENUE_SHARE_SQL = f"""
WITH m AS (
  SELECT CAST(f.date_key // 100 AS INTEGER) AS year_month, s.governorate,
         CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
  FROM wh_facts f LEFT JOIN ({_STORES_ONE_SQL}) s ON f.store_id = s.store_id
  WHERE f.date_key IS NOT NULL GROUP BY 1, 2)
SELECT year_month, governorate, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year_month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE)
       END AS share
FROM m
"""

STORE_CATEGORY_MIX_SQL = f"""
WITH m AS (
  SELECT f.store_id, lower(trim(p.category)) AS category,
         CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
  FROM wh_facts f LEFT JOIN ({_PRODUCTS_ONE_SQL}) p ON f.product_id = p.product_id
  GROUP BY 1, 2)
SELECT store_id, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY store_id) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE)
       END AS share
FROM m
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH m AS (
  SELECT CAST(date_key // 100 AS INTEGER) AS year_month, product_id,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM wh_facts WHERE date_key IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month
        ORDER BY revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank FROM m)
SELECT r.year_month, r.rank, r.product_id, p.product_name, r.revenue
FROM r LEFT JOIN ({_PRODUCTS_ONE_SQL}) p ON r.product_id = p.product_id
WHERE r.rank <= 10
"""

# Recency is counted to the warehouse's as-of date: the day after the newest fact.
CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH as_of AS (SELECT CAST(max(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE)
                     + 1 AS r FROM wh_facts),
c AS (SELECT customer_id, count(DISTINCT sale_id) AS n_transactions, count(*) AS n_lines,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
             min(CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS first_purchase,
             max(CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS last_purchase
      FROM wh_facts WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.*, CAST(date_diff('day', last_purchase, (SELECT r FROM as_of)) AS INTEGER)
         AS recency_days
FROM c
"""

WEEKDAY_STORE_REVENUE_SQL = f"""
SELECT f.store_id, d.day_of_week, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT f.date_key) AS n_days,
       CAST(sum(f.total_amount) AS DOUBLE) / count(DISTINCT f.date_key) AS avg_daily_revenue
FROM wh_facts f JOIN ({_DATES_ONE_SQL}) d ON f.date_key = d.date_key
GROUP BY 1, 2
"""

JOIN_COHORT_REVENUE_SQL = """
WITH c AS (SELECT customer_id, min(join_date) AS join_date FROM wh_customers GROUP BY 1)
SELECT CAST(year(c.join_date) * 100 + month(c.join_date) AS INTEGER) AS cohort_month,
       CAST(f.date_key // 100 AS INTEGER) AS sale_month,
       count(DISTINCT f.customer_id) AS n_customers,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM wh_facts f JOIN c ON f.customer_id = c.customer_id
WHERE f.date_key IS NOT NULL
GROUP BY 1, 2
"""

INIT_WAREHOUSE_REPORT_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM store_dim),
p AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM product_dim)
SELECT 'dim_stores' AS table_name,
       (SELECT count(*) FROM s WHERE store_id IS NOT NULL AND n = 1
          AND coalesce(length(store_name), 0) <= 255 AND coalesce(length(city), 0) <= 255
          AND coalesce(length(governorate), 0) <= 100) AS rows_loaded
UNION ALL SELECT 'dim_products',
       (SELECT count(*) FROM p WHERE product_id IS NOT NULL AND n = 1
          AND coalesce(length(product_name), 0) <= 255
          AND coalesce(length(category), 0) <= 100)
UNION ALL SELECT 'dim_customers', 0
UNION ALL SELECT 'dim_date', 0
UNION ALL SELECT 'fact_sales', 0
"""
