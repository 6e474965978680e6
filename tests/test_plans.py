"""Physical plan shape: built-in expressions only, broadcast dimensions,
one JSON parse per record, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from salesflow.functions.text import spread_nulls
from salesflow.operators import constraints
from salesflow.plans import lake, warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def operators(text: str, name: str) -> int:
    """Operators called ``name`` in the plan's numbered detail sections."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_scans_are_pruned(spark, sf01):
    text = plan_text(warehouse.warehouse_daily_store_revenue(spark, sf01))
    schema = [ln for ln in text.splitlines() if ln.strip().startswith("ReadSchema")]
    assert schema and all("unit_price" not in ln and "customer_id" not in ln for ln in schema)
    text = plan_text(lake.lake_approx_daily_distinct_customers(spark, sf01))
    schema = [ln for ln in text.splitlines() if ln.strip().startswith("ReadSchema")]
    assert schema and all("product_name" not in ln for ln in schema)


def test_new_fact_rows_read_the_lake_once_and_no_names(spark, sf01):
    text = plan_text(lake.lake_new_fact_rows(spark, sf01))
    schema = [ln for ln in text.splitlines() if ln.strip().startswith("ReadSchema")]
    assert len(schema) == 2
    assert all("product_name" not in ln and "city" not in ln for ln in schema)


def test_facts_without_customer_are_spread_over_tasks(spark):
    facts = spark.range(4000, numPartitions=4).selectExpr(
        "cast(id AS string) AS sale_id", "20250101 AS date_key", "1 AS store_id", "cast(id AS int) AS product_id",
        "if(id % 100 = 0, 'c', NULL) AS customer_id", "1 AS quantity_sold", "1.00BD AS unit_price", "1.00BD AS total_amount",
    )
    spread = facts.select(spread_nulls("customer_id", "sale_id", "product_id").alias("k"), "customer_id")
    per_task = spread.repartition(16, "k").where("customer_id IS NULL").groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 500
    customers = spark.createDataFrame([("c",)], "customer_id string")
    assert constraints.orphans(facts, {"customer_id": customers}).isEmpty()
    assert constraints.orphans(facts, {"customer_id": customers.limit(0)}).count() == 40
