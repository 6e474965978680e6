"""The sales cube, product classes, lake backfill and refresh, and forgotten customers."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_same, duck, spark_rows
from pyspark.sql import functions as F

from salesflow.operators import gold
from salesflow.operators.enrich import DuplicateDimensionKeys
from salesflow.plans import care
from salesflow.plans import gold as gold_plans
from salesflow.plans.inputs import Inputs

CUTOFF = dt.date(2025, 7, 1)
JOBS = {
    "cube": (gold_plans.gold_sales_cube, gold_plans.SALES_CUBE_SQL),
    "classes": (gold_plans.warehouse_product_classes, gold_plans.PRODUCT_CLASSES_SQL),
    "refresh": (care.refreshed_lake, care.REFRESHED_LAKE_SQL),
    "forget": (lambda spark, folder: care.forget_inactive_customers(spark, folder, CUTOFF), care.FORGOTTEN_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_gives_what_its_sql_states(spark, request, job, data):
    folder = request.getfixturevalue(data)
    run, sql = JOBS[job]
    assert_same(run(spark, folder), duck(folder), sql)


def test_class_bounds_are_exact_and_a_store_without_revenue_is_all_c(spark):
    amounts = [(1, 1, "80.00"), (1, 2, "15.00"), (1, 3, "5.00"), (2, 1, "-1.00"), (2, 2, None), (None, 1, "9.00")]
    facts = spark.createDataFrame(
        [(s, p, 1, 20250101, a and Decimal(a)) for s, p, a in amounts],
        "store_id int, product_id int, quantity_sold int, date_key int, total_amount decimal(10,2)",
    )
    rows = gold.product_classes(facts).orderBy("store_id", "rank").collect()
    assert [(r.store_id, r.product_id, r.cumulative_share, r.abc_class) for r in rows] == [
        (1, 1, 0.8, "A"), (1, 2, 0.95, "B"), (1, 3, 1.0, "C"), (2, 2, None, "C"), (2, 1, None, "C"),
    ]


def test_the_cube_of_no_facts_is_empty(spark, sf001):
    inp = Inputs(spark, sf001)
    assert gold.sales_cube(inp.wh_facts().limit(0), inp.stores(), inp.products()).isEmpty()


def test_refresh_stops_on_repeated_ids_before_writing(spark, sf001):
    inp = Inputs(spark, sf001)
    with pytest.raises(DuplicateDimensionKeys):
        care.with_current_names(inp.lake(), inp.stores().unionAll(inp.stores()), inp.products())


def test_no_inactive_id_remains_and_a_second_run_changes_nothing(spark, sf001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = care.forget_inactive_customers(spark, sf001, CUTOFF, first)
    assert report.where("n_customers > 0").count() > 0
    again = care.forget_inactive_customers(spark, first, CUTOFF, second)
    assert again.where("n_customers + rows_anonymised + rows_deleted > 0").isEmpty()
    for name in ("lake_sales", "wh_facts", "wh_customers"):
        old, new = (spark_rows(spark.read.parquet(os.path.join(f, f"{name}.parquet"))) for f in (first, second))
        assert old == new
    sold = [Inputs(spark, f).lake().agg(F.sum("line_item_total")).first()[0] for f in (sf001, first)]
    assert sold[0] == sold[1]
