"""The incremental star-schema load: silver lake to warehouse.

Order: read and deduplicate the whole lake, then append new dates, new
customers and finally new facts, so every fact's date and customer resolve.
Facts that break a key or a column limit are appended to
``fact_sales_rejects`` with their reason (each rejected row once, however
often it is rejected) instead of failing the load.  The report counts the
rows each write actually wrote, and every reject of the run.

The load is idempotent: rerunning it over the same lake and the tables it
just wrote inserts nothing, and loading the lake in two parts split by
transaction gives the same tables as one load.

New customers are stamped with the load date, which the caller names, so that
reruns and part loads stamp the same one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import warehouse as wh
from salesflow.schemas import WAREHOUSE_TABLES
from salesflow.session import new_run_folder, use_utc
from salesflow.sources.warehouse import JdbcWarehouse, ParquetWarehouse

Warehouse = ParquetWarehouse | JdbcWarehouse

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_inserted bigint, rows_rejected bigint"
REJECTS_TABLE = "fact_sales_rejects"
REJECTS_SCHEMA = "sale_id string, product_id int, store_id int, reason string, load_date date"


def _kept_rejects(spark: SparkSession, store: Warehouse) -> DataFrame:
    """The rejects already kept (none before the first load that rejects)."""
    if store.exists(REJECTS_TABLE):
        return store.read(REJECTS_TABLE)
    return spark.createDataFrame([], REJECTS_SCHEMA)


def new_rejects(rejects: DataFrame, kept: DataFrame) -> DataFrame:
    """Rejects not kept yet: a rerun rejects the same rows again (they are
    still not loaded) but the table holds each rejected row once."""
    known = kept.select(
        F.col("sale_id").alias("_s"), F.col("product_id").alias("_p"), F.col("reason").alias("_r")
    ).distinct()
    cond = (
        F.col("sale_id").eqNullSafe(F.col("_s"))
        & F.col("product_id").eqNullSafe(F.col("_p"))
        & (F.col("reason") == F.col("_r"))
    )
    return rejects.join(known, cond, "left_anti")


def _append_counted(df: DataFrame, store: Warehouse, table: str) -> int:
    """Append ``df`` (already persisted) and return the rows written."""
    if df.isEmpty():
        return 0
    obs = Observation(f"rows_{table}")
    store.append(df.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    return int(obs.get["rows"])


def load_warehouse(
    spark: SparkSession,
    lake: DataFrame,
    store: Warehouse,
    stores: DataFrame,
    products: DataFrame,
    load_date: dt.date,
) -> DataFrame:
    """Load ``lake`` (silver rows) into ``store``; return the count report.

    ``store`` is a :class:`ParquetWarehouse` or a ``JdbcWarehouse``;
    ``stores`` and ``products`` are the dimension sources that facts must
    match.  An empty lake writes nothing and reports zeros.
    """
    use_utc(spark)
    # Only the fact-shaped columns of the deduplicated lake are kept: dates
    # come from date_key and customers from customer_id.
    facts = wh.lake_facts(lake).persist(StorageLevel.MEMORY_AND_DISK)
    cached: list[DataFrame] = [facts]
    try:
        rows_read = facts.count()
        counts = {"dim_date": (0, 0), "dim_customers": (0, 0), "fact_sales": (0, 0)}
        if rows_read:
            dates = wh.new_dim_dates_of_facts(facts, store.read("dim_date")).persist()
            cached.append(dates)
            counts["dim_date"] = (_append_counted(dates, store, "dim_date"), 0)

            customers = wh.new_dim_customers(facts, store.read("dim_customers"), load_date)
            customers = customers.persist()
            cached.append(customers)
            counts["dim_customers"] = (_append_counted(customers, store, "dim_customers"), 0)

            new = wh.new_fact_rows(facts, store.read("fact_sales"))
            flagged = wh.with_reject_reason(new, stores, products).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached.append(flagged)
            rejects = flagged.where(F.col("reason").isNotNull()).select(
                "sale_id", "product_id", "store_id", "reason", F.lit(load_date).alias("load_date")
            )
            # Every reject of this run is reported; each is kept only once.
            n_rejected = rejects.count()
            fresh = new_rejects(rejects, _kept_rejects(spark, store)).persist()
            cached.append(fresh)
            _append_counted(fresh, store, REJECTS_TABLE)
            n_facts = _append_counted(wh.loadable_facts(flagged), store, "fact_sales")
            counts["fact_sales"] = (n_facts, n_rejected)
        rows = [(t, rows_read, ins, rej) for t, (ins, rej) in counts.items()]
        return spark.createDataFrame(rows, REPORT_SCHEMA)
    finally:
        for df in cached:
            df.unpersist()


def stage_warehouse(spark: SparkSession, tables: dict[str, DataFrame]) -> ParquetWarehouse:
    """A fresh Parquet warehouse under the shared folder, seeded with ``tables``.

    Every declared table exists afterwards (empty when not seeded).
    """
    store = ParquetWarehouse(spark, new_run_folder(spark, "warehouse"))
    for name, df in tables.items():
        df.write.parquet(store.path(name))
    for spec in WAREHOUSE_TABLES:
        if spec.name not in tables:
            store.create(spec)
    return store


def load_into_new_warehouse(
    spark: SparkSession,
    lake: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    load_date: dt.date,
) -> DataFrame:
    """First load of ``lake`` into an empty star schema; the count report."""
    store = stage_warehouse(spark, {})
    return load_warehouse(spark, lake, store, stores, products, load_date)
