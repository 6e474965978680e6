"""Approximate reports within their stated error, republishing round trips,
and the warehouse load's idempotence and split invariance."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import duck, spark_rows
from salesflow.operators import baskets, messages, warehouse
from salesflow.plans import lake, warehouse_load
from salesflow.plans.inputs import Inputs
from salesflow.sources.lake import write_by_sale_date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_customers_within_bounds(spark, folder):
    got = {
        (r["sale_date"], r["store_id"]): r["approx_customers"]
        for r in lake.lake_approx_daily_distinct_customers(spark, folder).collect()
    }
    exact = duck(folder).execute(
        """SELECT CAST(timezone('UTC', sale_timestamp) AS DATE), store_id, count(DISTINCT customer_id)
           FROM lake_sales WHERE sale_timestamp IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for d, s, n in exact:
        est = got[(d, s)]
        if n == 0:
            assert est == 0
        elif n < 20:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, folder):
    got = {r["store_id"]: r for r in lake.lake_approx_basket_value_quantiles(spark, folder).collect()}
    values = duck(folder).execute(
        f"""WITH kept AS ({lake.KEPT_LINES_SQL})
            SELECT store_id, list(v ORDER BY v) FROM (
              SELECT transaction_id, min(store_id) AS store_id,
                     coalesce(sum(line_item_total), 0) AS v
              FROM kept WHERE transaction_id IS NOT NULL GROUP BY 1) GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(values)
    for store, vs in values:
        row = got[store]
        n = len(vs)
        assert row["n_baskets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vs[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert float(lo) <= row[col] <= float(hi)


def test_republished_messages_decode_to_their_baskets(spark, folder):
    built = lake.lake_baskets(spark, folder).where(F.col("transaction_id").isNotNull())
    published = baskets.encode_transactions(built)
    records = published.select(
        F.lit("republished").alias("topic"),
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("broker_time"),
        F.encode("value", "UTF-8").alias("value"),
    )
    decoded = messages.decode_transactions(records)
    assert decoded.where("is_corrupt").count() == 0
    back = decoded.select(
        "transaction_id",
        F.col("event_time").alias("sale_timestamp"),
        "store_id",
        "customer_id",
        F.col("products").alias("items"),
        "total_amount",
    )
    want = built.select("transaction_id", "sale_timestamp", "store_id", "customer_id", "items", "total_amount")
    assert spark_rows(back) == spark_rows(want)


def _load(spark, store, lake_df, inp):
    return {
        r["table_name"]: (r["rows_read"], r["rows_inserted"], r["rows_rejected"])
        for r in warehouse_load.load_warehouse(
            spark, lake_df, store, inp.stores(), inp.products(), dt.date(2026, 1, 5)
        ).collect()
    }


def _tables(store):
    return {t: spark_rows(store.read(t)) for t in ("dim_date", "dim_customers", "fact_sales")}


def test_load_is_idempotent_and_split_invariant(spark, folder):
    inp = Inputs(spark, folder)
    seed = {"dim_date": inp.wh_dates(), "dim_customers": inp.wh_customers(), "fact_sales": inp.wh_facts()}
    whole = warehouse_load.stage_warehouse(spark, seed)
    first = _load(spark, whole, inp.lake(), inp)
    assert first["fact_sales"][1] > 0
    again = _load(spark, whole, inp.lake(), inp)
    assert all(v[1] == 0 for v in again.values())

    split = warehouse_load.stage_warehouse(spark, seed)
    part = F.coalesce(F.abs(F.hash("transaction_id")) % 2, F.lit(0)) == 0
    _load(spark, split, inp.lake().where(part), inp)
    _load(spark, split, inp.lake().where(~part), inp)
    assert _tables(split) == _tables(whole)


def test_empty_lake_writes_nothing(spark, folder):
    inp = Inputs(spark, folder)
    store = warehouse_load.stage_warehouse(spark, {})
    report = _load(spark, store, inp.lake().limit(0), inp)
    assert report == {t: (0, 0, 0) for t in ("dim_date", "dim_customers", "fact_sales")}
    assert store.read("fact_sales").count() == 0


def test_dedupe_keeps_the_first_row(spark):
    # Made-up lines: one key repeated with different quantities and a NULL time.
    rows = [
        ("t1", None, 1, "S", "C", "c1", 10, "P", "K", 1, "1.00", "1.00"),
        ("t1", dt.datetime(2025, 1, 1, 10), 1, "S", "C", "c1", 10, "P", "K", 3, "1.00", "3.00"),
        ("t1", dt.datetime(2025, 1, 1, 10), 1, "S", "C", "c1", 10, "P", "K", 2, "1.00", "2.00"),
        (None, dt.datetime(2025, 1, 1, 9), 2, None, None, None, None, None, None, None, None, None),
        (None, dt.datetime(2025, 1, 1, 8), 2, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "transaction_id string, sale_timestamp timestamp, store_id int, store_name string, city string, "
        "customer_id string, product_id int, product_name string, category string, quantity int, "
        "unit_price string, line_item_total string",
    ).select(
        *[F.col(c) for c in ("transaction_id", "sale_timestamp", "store_id", "store_name", "city",
                             "customer_id", "product_id", "product_name", "category", "quantity")],
        F.col("unit_price").cast("decimal(10,2)"),
        F.col("line_item_total").cast("decimal(18,2)"),
    )
    kept = {(r["transaction_id"], r["product_id"]): r for r in warehouse.dedupe_sale_lines(df).collect()}
    assert kept[("t1", 10)]["quantity"] == 2
    assert kept[(None, None)]["sale_timestamp"].hour in (8,)


def test_weekly_sketch_union_within_bounds(spark, folder):
    got = {
        (r["week_start"], r["store_id"]): r["approx_customers"]
        for r in lake.lake_weekly_distinct_customers(spark, folder).collect()
    }
    exact = duck(folder).execute(
        """SELECT CAST(date_trunc('week', CAST(timezone('UTC', sale_timestamp) AS DATE)) AS DATE),
                  store_id, count(DISTINCT customer_id)
           FROM lake_sales WHERE sale_timestamp IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for w, s, n in exact:
        est = got[(w, s)]
        assert abs(est - n) <= max(1, 0.05 * n)


def test_published_folder_replays_through_the_decoder(spark, folder):
    import tempfile

    from salesflow.sources.topic import TopicSource, read_topic

    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "messages")
    published = lake.republished_transactions(spark, folder, target)
    records = read_topic(spark, TopicSource("text", path=target))
    assert records.count() == published.count()
    decoded = messages.decode_transactions(records)
    assert decoded.where("is_corrupt").count() == 0
    back = decoded.select(
        "transaction_id", F.col("event_time").alias("sale_timestamp"), "store_id", "customer_id",
        F.col("products").alias("items"), "total_amount",
    )
    want = lake.lake_baskets(spark, folder).where("transaction_id IS NOT NULL").select(
        "transaction_id", "sale_timestamp", "store_id", "customer_id", "items", "total_amount"
    )
    assert spark_rows(back) == spark_rows(want)


def test_lake_files_follow_dates_not_tasks(spark, tmp_path):
    lines = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).lake().repartition(40)
    written = write_by_sale_date(spark, lines, str(tmp_path / "lake"))
    dates = written.select("sale_date").distinct().count()
    assert len(written.inputFiles()) <= dates + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert written.count() == lines.count()
