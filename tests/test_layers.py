"""One query for all layers, distinct totals, expiry and loads by date range."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows
from pyspark.sql import functions as F
from salesflow.operators.enrich import prepare_dimensions, with_stores
from salesflow.plans import lake
from salesflow.plans.inputs import Inputs
from salesflow.plans.warehouse_load import load_warehouse, stage_warehouse
from salesflow.sources.lake import read_lake
from salesflow.streaming.layers import Layers, write_layers

LOAD_DATE = dt.date(2026, 1, 5)


def test_records_of_one_file_are_dealt_to_several_tasks(spark, tmp_path):
    # Messages made up for the test.
    basket = """{"transaction_id": "t", "products": [{"product_id": 1, "quantity": 1, "unit_price": 2.5}]}"""
    records = spark.range(0, 20_000, 1, 1).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"), F.current_timestamp().alias("broker_time"),
        F.encode(F.lit(basket), "UTF-8").alias("value"),
    )
    stores = spark.createDataFrame([], "store_id string, store_name string, city string")
    products = spark.createDataFrame([], "product_id string, product_name string, category string")
    layers = Layers(spark, str(tmp_path)).create()
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name, None) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        write_layers(layers, stores, products)(records, 1)
    finally:
        for name, size in before.items():
            spark.conf.unset(name) if size is None else spark.conf.set(name, size)
    written = spark.read.parquet(f"{tmp_path}/bronze").where("batch_id = 1").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 20_000
    assert len(written) > 1 and max(r["count"] for r in written) <= 10_000


def test_two_ranges_load_what_one_range_loads(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    path = str(tmp_path / "lake")
    lake.write_by_sale_date(spark, inp.lake(), path)
    first, middle, last = dt.date(2025, 9, 15), dt.date(2025, 9, 30), dt.date(2025, 10, 14)

    def loaded(*ranges):
        store = stage_warehouse(spark, {})
        for a, b in ranges:
            load_warehouse(spark, read_lake(spark, path, a, b), store, inp.stores(), inp.products(), LOAD_DATE)
        return [spark_rows(store.read(t)) for t in ("dim_date", "dim_customers", "fact_sales")]

    whole = loaded((first, last))
    assert whole[2] and loaded((first, middle), (middle + dt.timedelta(days=1), last), (first, middle)) == whole
    plan = read_lake(spark, path, first, last)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(sale_date" in plan
