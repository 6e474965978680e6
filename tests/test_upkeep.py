"""Pairs, schema drift, compaction, repair, quality rules and reconciliation."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from compare import assert_same, duck, spark_rows
from pyspark.sql import functions as F

from salesflow.operators import affinity, compaction, drift
from salesflow.operators.warehouse import FACT_COLUMNS
from salesflow.plans import repair, upkeep
from salesflow.plans.inputs import Inputs
from salesflow.sources.warehouse import ParquetWarehouse

LOAD_DATE = dt.date(2026, 1, 5)
JOBS = {
    "pairs": (upkeep.lake_products_bought_together, upkeep.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "quality": (upkeep.lake_quality, upkeep.LAKE_QUALITY_SQL),
    "reconciliation": (upkeep.lake_warehouse_reconciliation, upkeep.LAKE_WAREHOUSE_RECONCILIATION_SQL),
    "repair": (lambda spark, folder: repair.repaired_warehouse(spark, folder, LOAD_DATE), repair.REPAIR_REPORT_SQL),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_gives_what_its_sql_states(spark, request, job, data):
    folder = request.getfixturevalue(data)
    run, sql = JOBS[job]
    assert_same(run(spark, folder), duck(folder), sql)


def test_a_basket_of_thousands_of_products_is_shared_out(spark):
    wide = spark.range(3000).select(F.lit("big").alias("transaction_id"), F.col("id").cast("int").alias("product_id"))
    small = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 1), ("c", None)], "transaction_id string, product_id int")
    pairs = affinity.products_bought_together(wide.unionAll(small), Decimal("0.5"))
    assert [tuple(r)[:5] for r in pairs.collect()] == [(1, 2, 2, 3, 2)]
    every = affinity.products_bought_together(wide, Decimal("1"))
    assert every.count() == 3000 * 2999 // 2


def topic(spark, payloads):
    """Made-up topic records; a payload is given as text or as an object."""
    day = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)
    text = [p if isinstance(p, str) else json.dumps(p) for p in payloads]
    rows = [("t", 0, i, day + dt.timedelta(minutes=i), bytearray(p, "utf-8")) for i, p in enumerate(text)]
    return spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, broker_time timestamp, value binary")


def test_undeclared_and_wrongly_typed_fields_are_found(spark):
    records = topic(
        spark,
        [
            {"transaction_id": "a", "store_id": 2.0, "total_amount": 1.5, "note": {"deep": 1}, "products": [{"product_id": 1, "sku": "x"}, 7]},
            {"transaction_id": 5, "store_id": "2", "total_amount": 2, "products": [{"product_id": None}, {"product_id": 1.25}]},
            {"products": {"product_id": 1}, "Store_id": True},
            "[1]",
            "not json",
        ],
    )
    found = {(r.field, r.json_type): (r.status, r.n_records) for r in drift.schema_drift(records).collect()}
    assert found == {
        ("transaction_id", "string"): ("declared", 1),
        ("transaction_id", "integer"): ("wrong_type", 1),
        ("store_id", "integer"): ("declared", 1),
        ("store_id", "string"): ("wrong_type", 1),
        ("total_amount", "fraction"): ("declared", 1),
        ("total_amount", "integer"): ("declared", 1),
        ("note", "object"): ("undeclared", 1),
        ("products", "array"): ("declared", 2),
        ("products", "object"): ("wrong_type", 1),
        ("products[]", "object"): ("declared", 2),
        ("products[]", "integer"): ("wrong_type", 1),
        ("products[].product_id", "integer"): ("declared", 1),
        ("products[].product_id", "null"): ("declared", 1),
        ("products[].product_id", "fraction"): ("wrong_type", 1),
        ("products[].sku", "string"): ("undeclared", 1),
        ("Store_id", "boolean"): ("undeclared", 1),
    }


def test_a_late_redelivery_does_not_bring_an_old_version_back(spark):
    old, new = {"transaction_id": "a", "store_id": 1}, {"transaction_id": "a", "store_id": 2}
    records = topic(spark, [old, new, old, {"transaction_id": "b"}, {"store_id": 3}, "{", old])
    kept = {r.message_key: (json.loads(r.value), r.topic_offset, r.n_replaced) for r in compaction.compact_topic(records).collect()}
    assert kept == {"a": (new, 1, 3), "b": ({"transaction_id": "b"}, 3, 0)}


def test_compacting_twice_keeps_every_message(spark, sf001, tmp_path):
    once = upkeep.compacted_topic(spark, sf001, str(tmp_path / "once"))
    again = compaction.compact_topic(once.withColumn("value", F.encode("value", "UTF-8")))
    assert once.count() == once.select("message_key").distinct().count() > 0
    assert spark_rows(again) == spark_rows(once.withColumn("n_replaced", F.lit(0)))


def test_a_second_repair_changes_nothing(spark, odd, tmp_path):
    inp = Inputs(spark, odd)
    tables = {"fact_sales": inp.wh_facts(), "dim_date": inp.wh_dates(), "dim_customers": inp.wh_customers()}
    first, second = (ParquetWarehouse(spark, str(tmp_path / name)) for name in ("first", "second"))
    repair.repair_warehouse(spark, tables, inp.stores(), inp.products(), first, LOAD_DATE)
    repaired = {name: first.read(name) for name in tables}
    report = repair.repair_warehouse(spark, repaired, inp.stores(), inp.products(), second, dt.date(2030, 1, 1))
    for row in report.collect():
        assert (row.rows_rejected, row.duplicates_removed, row.rows_added) == (0, 0, 0)
        assert spark_rows(second.read(row.table_name)) == spark_rows(first.read(row.table_name))
    rejects = first.read(repair.REJECTS_TABLE)
    assert set(rejects.columns) == {*FACT_COLUMNS, "reason"} and rejects.where("reason IS NULL").count() == 0


def test_valid_and_quarantined_rows_are_the_lake(spark, odd, tmp_path):
    upkeep.lake_quality(spark, odd, str(tmp_path))
    valid, bad = spark.read.parquet(str(tmp_path / "valid")), spark.read.parquet(str(tmp_path / "quarantine"))
    lake = Inputs(spark, odd).lake()
    assert spark_rows(valid.unionByName(bad.drop("failed_rules"))) == spark_rows(lake.select(*valid.columns))
    assert bad.where(F.size("failed_rules") == 0).count() == 0 < bad.where(F.size("failed_rules") > 1).count()
