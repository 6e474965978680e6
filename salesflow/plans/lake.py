"""Reports, deltas and datasets computed from the silver lake.

Each function takes ``(spark, folder)``; the folder holds ``lake_sales`` and,
where needed, the warehouse tables and dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import baskets, forecast, prices, reports, warehouse, windows
from salesflow.plans import warehouse_load
from salesflow.plans.inputs import Inputs
from salesflow.session import new_run_folder
from salesflow.sources.lake import read_lake, write_by_sale_date
from salesflow.sources.topic import write_messages
from salesflow.sources.warehouse import ParquetWarehouse


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lake with one row per (transaction, product), chosen deterministically."""
    return warehouse.dedupe_sale_lines(Inputs(spark, folder).lake())


def lake_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lake lines shaped as fact rows."""
    return warehouse.lake_facts(Inputs(spark, folder).lake())


def lake_new_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates of the lake not yet in the date dimension."""
    inp = Inputs(spark, folder)
    kept = warehouse.dedupe_sale_lines(inp.lake(), ["sale_timestamp"])
    return warehouse.new_dim_dates(kept, inp.wh_dates())


def lake_new_dim_customers(spark: SparkSession, folder: str, load_date: dt.date) -> DataFrame:
    """Customers of the lake not yet in the customer dimension, joined on ``load_date``."""
    inp = Inputs(spark, folder)
    kept = warehouse.dedupe_sale_lines(inp.lake(), ["customer_id"])
    return warehouse.new_dim_customers(kept, inp.wh_customers(), load_date)


def lake_new_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the lake not yet loaded, matched on (sale_id, product_id)."""
    inp = Inputs(spark, folder)
    return warehouse.new_fact_rows(lake_fact_rows(spark, folder), inp.wh_facts())


def lake_new_facts_by_sale_id(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the lake whose sale_id is not loaded at all."""
    inp = Inputs(spark, folder)
    return warehouse.new_facts_by_sale_id(lake_fact_rows(spark, folder), inp.wh_facts())


def lake_conform_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Each new fact row's first breach of the fact table's column limits."""
    return warehouse.conform_facts(lake_new_fact_rows(spark, folder))


def lake_fact_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """New fact rows the load keeps out, with their reason."""
    inp = Inputs(spark, folder)
    return warehouse.fact_load_rejects(
        lake_new_fact_rows(spark, folder), inp.stores(), inp.products()
    )


def _warehouse_copy(spark: SparkSession, inp: Inputs) -> ParquetWarehouse:
    return warehouse_load.stage_warehouse(
        spark,
        {
            "dim_date": inp.wh_dates(),
            "dim_customers": inp.wh_customers(),
            "fact_sales": inp.wh_facts(),
        },
    )


def ranged_warehouse_load(
    spark: SparkSession, folder: str, first: dt.date, last: dt.date, load_date: dt.date
) -> DataFrame:
    """As :func:`staged_warehouse_load`, for the sales from ``first`` to ``last`` only.

    The lake is first stored by sale date, as a lake that is loaded daily would
    be, so the load reads the folders of these dates and nothing else.
    """
    inp = Inputs(spark, folder)
    path = new_run_folder(spark, "lake-by-date")
    write_by_sale_date(spark, inp.lake(), path)
    store = _warehouse_copy(spark, inp)
    lines = read_lake(spark, path, first, last)
    return warehouse_load.load_warehouse(spark, lines, store, inp.stores(), inp.products(), load_date)


def staged_warehouse_load(spark: SparkSession, folder: str, load_date: dt.date) -> DataFrame:
    """Run the incremental load against a working copy of the folder's warehouse.

    The folder's ``wh_dates``, ``wh_customers`` and ``wh_facts`` are copied to
    a fresh warehouse under the shared checkpoint folder (the input folder
    is never written), then the lake is loaded into it.  Returns the report.
    """
    inp = Inputs(spark, folder)
    store = _warehouse_copy(spark, inp)
    return warehouse_load.load_warehouse(
        spark, inp.lake(), store, inp.stores(), inp.products(), load_date
    )


def lake_minute_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute store totals recomputed from the lake (a live-history backfill)."""
    return windows.minute_sales(Inputs(spark, folder).lake())


def lake_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's lines nested back into baskets."""
    return baskets.assemble_baskets(Inputs(spark, folder).lake())


def republished_transactions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild one JSON message per basket and publish them to a folder.

    ``target`` defaults to a fresh folder under the shared checkpoint folder.
    Returns the published (transaction_id, value) rows.
    """
    messages = baskets.encode_transactions(lake_baskets(spark, folder))
    write_messages(messages, target or new_run_folder(spark, "republished"))
    return messages


def silver_partitioned_by_sale_date(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rewrite the lake partitioned by UTC sale date; return it read back."""
    path = target or new_run_folder(spark, "silver_by_sale_date")
    return write_by_sale_date(spark, Inputs(spark, folder).lake(), path)


def lake_hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, lines and revenue per store and hour of day."""
    return reports.hourly_sales_profile(kept_lines(spark, folder))


def lake_basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per store and number of distinct products."""
    return reports.basket_size_distribution(kept_lines(spark, folder))


def lake_approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per day and store."""
    return reports.approx_daily_distinct_customers(Inputs(spark, folder).lake())


def lake_weekly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and week, from daily sketches."""
    return reports.weekly_distinct_customers(Inputs(spark, folder).lake())


def lake_approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated basket value quantiles per store."""
    return reports.approx_basket_value_quantiles(kept_lines(spark, folder))


def lake_live_vs_gold(spark: SparkSession, folder: str) -> DataFrame:
    """What redelivered lines add to live totals, per day and store."""
    lake = Inputs(spark, folder).lake()
    return reports.live_vs_gold_reconciliation(lake, warehouse.dedupe_sale_lines(lake))


def lake_price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with a price far from the product's typical one."""
    return prices.price_anomalies(Inputs(spark, folder).lake())


def lake_store_daily_forecast(
    spark: SparkSession, folder: str, horizon_days: int = 28
) -> DataFrame:
    """Each store's daily revenue forecast for the coming weeks."""
    inp = Inputs(spark, folder)
    return forecast.forecast_daily_revenue(inp.lake(), inp.stores(), horizon_days)


# --- Reference SQL ---------------------------------------------------------------
# Independent statements of what the queries above return, in DuckDB SQL over
# the folder's tables registered as views under their own names.  The tests
# run them next to the Spark plans and compare the results row for row.

KEPT_LINES_SQL = """
SELECT transaction_id, sale_timestamp, store_id, store_name, city, customer_id,
       product_id, product_name, category, quantity, unit_price, line_item_total
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, product_id
    ORDER BY sale_timestamp ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, store_id ASC NULLS LAST,
             customer_id ASC NULLS LAST, line_item_total ASC NULLS LAST,
             store_name ASC NULLS LAST, city ASC NULLS LAST,
             product_name ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM lake_sales)
WHERE rn = 1
"""

FACT_ROWS_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL})
SELECT transaction_id AS sale_id,
       CAST(strftime(timezone('UTC', sale_timestamp), '%Y%m%d') AS INTEGER) AS date_key,
       store_id, product_id, customer_id, quantity AS quantity_sold, unit_price,
       line_item_total AS total_amount
FROM kept
"""

NEW_DIM_DATES_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL}),
d AS (SELECT DISTINCT CAST(timezone('UTC', sale_timestamp) AS DATE) AS full_date
      FROM kept WHERE sale_timestamp IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       dayname(full_date) AS day_of_week, monthname(full_date) AS month,
       CAST(year(full_date) AS INTEGER) AS year
FROM d
WHERE NOT EXISTS (SELECT 1 FROM wh_dates w
                  WHERE w.date_key = CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER))
"""

# For a load on 2026-01-05.
NEW_DIM_CUSTOMERS_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL})
SELECT DISTINCT k.customer_id, DATE '2026-01-05' AS join_date
FROM kept k
WHERE k.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customers c WHERE c.customer_id = k.customer_id)
"""

NEW_FACT_ROWS_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT * FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM wh_facts w
                  WHERE w.sale_id IS NOT DISTINCT FROM f.sale_id
                    AND w.product_id IS NOT DISTINCT FROM f.product_id)
"""

NEW_FACTS_BY_SALE_ID_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT * FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM wh_facts w WHERE w.sale_id = f.sale_id)
"""

_CONFORM_REASON_SQL = """
CASE WHEN length(sale_id) > 255 THEN 'sale_id_length'
     WHEN length(customer_id) > 255 THEN 'customer_id_length'
     WHEN abs(unit_price) > 99999999.99 THEN 'unit_price_range'
     WHEN abs(total_amount) > 99999999.99 THEN 'total_amount_range' END
"""

CONFORM_FACTS_SQL = f"""
WITH new AS ({NEW_FACT_ROWS_SQL})
SELECT sale_id, product_id,
       CASE WHEN abs(total_amount) <= 99999999.99 THEN CAST(total_amount AS DECIMAL(10,2)) END
         AS total_amount,
       {_CONFORM_REASON_SQL} AS reason
FROM new
"""

_REJECT_REASON_SQL = f"""
CASE WHEN sale_id IS NULL THEN 'null_sale_id'
     WHEN store_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = n.store_id)
       THEN 'unknown_store'
     WHEN product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = n.product_id)
       THEN 'unknown_product'
     ELSE {_CONFORM_REASON_SQL} END
"""

FACT_LOAD_REJECTS_SQL = f"""
WITH new AS ({NEW_FACT_ROWS_SQL}),
flagged AS (SELECT sale_id, product_id, store_id, {_REJECT_REASON_SQL} AS reason FROM new n)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

WAREHOUSE_LOAD_REPORT_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL}),
n AS (SELECT (SELECT count(*) FROM kept) AS rows_read,
             (SELECT count(*) FROM ({NEW_DIM_DATES_SQL})) AS dates,
             (SELECT count(*) FROM ({NEW_DIM_CUSTOMERS_SQL})) AS customers,
             (SELECT count(*) FROM ({NEW_FACT_ROWS_SQL})) AS facts,
             (SELECT count(*) FROM ({FACT_LOAD_REJECTS_SQL})) AS rejects)
SELECT 'dim_date' AS table_name, rows_read, dates AS rows_inserted, 0 AS rows_rejected FROM n
UNION ALL SELECT 'dim_customers', rows_read, customers, 0 FROM n
UNION ALL SELECT 'fact_sales', rows_read, facts - rejects, rejects FROM n
"""

LAKE_MINUTE_SALES_SQL = """
SELECT date_trunc('minute', timezone('UTC', sale_timestamp)) AS window_start,
       date_trunc('minute', timezone('UTC', sale_timestamp)) + INTERVAL 1 MINUTE AS window_end,
       store_name, city, sum(line_item_total) AS total_sales
FROM lake_sales
WHERE sale_timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ASSEMBLED_BASKETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM lake_sales)
SELECT transaction_id, sale_timestamp, store_id, customer_id,
       list({'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price}
            ORDER BY product_id ASC NULLS FIRST, quantity ASC NULLS FIRST,
                     unit_price ASC NULLS FIRST) AS items,
       CAST(count(*) AS INTEGER) AS n_items,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(18,2)) AS total_amount
FROM d
GROUP BY transaction_id, sale_timestamp, store_id, customer_id
"""

SILVER_BY_SALE_DATE_SQL = """
SELECT *, CAST(timezone('UTC', sale_timestamp) AS DATE) AS sale_date FROM lake_sales
"""

HOURLY_SALES_PROFILE_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL})
SELECT store_id, CAST(hour(timezone('UTC', sale_timestamp)) AS INTEGER) AS hour,
       count(DISTINCT transaction_id) AS n_transactions, count(*) AS n_lines,
       CAST(coalesce(sum(line_item_total), 0) AS DECIMAL(28,2)) AS revenue
FROM kept WHERE sale_timestamp IS NOT NULL
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL}),
b AS (SELECT transaction_id, min(store_id) AS store_id,
             count(DISTINCT product_id) AS n_items
      FROM kept WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT store_id, n_items, count(*) AS n_baskets FROM b GROUP BY 1, 2
"""

LIVE_VS_GOLD_SQL = f"""
WITH kept AS ({KEPT_LINES_SQL}),
raw AS (SELECT CAST(timezone('UTC', sale_timestamp) AS DATE) AS sale_date, store_id,
               coalesce(sum(line_item_total), 0) AS raw_total, count(*) AS n
        FROM lake_sales WHERE sale_timestamp IS NOT NULL GROUP BY 1, 2),
ded AS (SELECT CAST(timezone('UTC', sale_timestamp) AS DATE) AS sale_date, store_id,
               coalesce(sum(line_item_total), 0) AS dedup_total, count(*) AS n
        FROM kept WHERE sale_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT r.sale_date, r.store_id,
       CAST(r.raw_total AS DECIMAL(28,2)) AS raw_total,
       CAST(coalesce(d.dedup_total, 0) AS DECIMAL(28,2)) AS dedup_total,
       CAST(r.raw_total - coalesce(d.dedup_total, 0) AS DECIMAL(29,2)) AS difference,
       r.n - coalesce(d.n, 0) AS extra_rows
FROM raw r LEFT JOIN ded d
  ON r.sale_date = d.sale_date AND r.store_id IS NOT DISTINCT FROM d.store_id
"""

PRICE_ANOMALIES_SQL = """
WITH line AS (SELECT DISTINCT * FROM lake_sales),
priced AS (
  SELECT product_id, unit_price, count(*) OVER p AS n, row_number() OVER (p ORDER BY unit_price) AS r,
         count(*) OVER () AS all_n, row_number() OVER (ORDER BY unit_price) AS all_r
  FROM line WHERE unit_price > 0 WINDOW p AS (PARTITION BY product_id)
),
own AS (SELECT product_id, unit_price AS own FROM priced WHERE r = (n + 1) // 2 AND n >= 3 AND product_id IS NOT NULL),
common AS (SELECT unit_price AS common FROM priced WHERE all_r = (all_n + 1) // 2),
held AS (
  SELECT line.*, coalesce(own, common) AS typical_price, CASE WHEN own IS NULL THEN 100 ELSE 10 END AS f
  FROM line LEFT JOIN own USING (product_id) CROSS JOIN common WHERE unit_price IS NOT NULL
)
SELECT transaction_id, sale_timestamp, store_id, product_id, quantity, unit_price, typical_price,
       CASE WHEN unit_price >= f * typical_price THEN 'high' ELSE 'low' END AS reason
FROM held WHERE unit_price >= f * typical_price OR unit_price * f <= typical_price
"""
