"""The command-line jobs, run in-process on the regular tables."""

from __future__ import annotations

import os
import tempfile

from salesflow.__main__ import main
from salesflow.operators import warehouse
from salesflow.plans.inputs import Inputs
from salesflow.schemas import BRONZE


def test_init_then_load_then_stream(spark, sf01):
    root = tempfile.mkdtemp(prefix="run-")
    wh = os.path.join(root, "warehouse")
    stores = os.path.join(sf01, "store_dim.parquet")
    products = os.path.join(sf01, "product_dim.parquet")
    lake = os.path.join(sf01, "lake_sales.parquet")
    assert main(["init-warehouse", "--warehouse", wh, "--stores", stores, "--products", products], spark) == 0
    args = ["load-warehouse", "--lake", lake, "--warehouse", wh, "--stores", stores, "--products", products,
            "--load-date", "2026-01-05"]
    assert main(args, spark) == 0
    assert main(args, spark) == 0
    kept = warehouse.dedupe_sale_lines(Inputs(spark, sf01).lake())
    facts = spark.read.parquet(os.path.join(wh, "fact_sales"))
    rejects = spark.read.parquet(os.path.join(wh, "fact_sales_rejects"))
    assert facts.count() + rejects.count() == kept.count()

    topic = os.path.join(sf01, "{pos_messages.parquet}")
    assert main(["stream", "--layer", "bronze", "--topic", topic, "--root", os.path.join(root, "job"),
                 "--available-now"], spark) == 0
    bronze = spark.read.schema(BRONZE).parquet(os.path.join(root, "job", "bronze"))
    assert bronze.count() > 0
