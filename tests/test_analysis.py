"""Forecast accuracy on held-out weeks, segment properties, warehouse
creation rules and an end-to-end run over a small hand-made topic."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.operators import enrich, forecast, live, messages, prices, segments, warehouse, windows
from salesflow.plans import warehouse as warehouse_plans
from salesflow.plans.inputs import Inputs
from salesflow.schemas import DIM_STORES
from salesflow.sources.warehouse import ParquetWarehouse


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    lines = Inputs(spark, _sf("sf0.1")).lake()
    kept = warehouse.dedupe_sale_lines(lines)
    cutoff = dt.datetime(2025, 12, 3, tzinfo=dt.timezone.utc)
    history = lines.where(F.col("sale_timestamp") < F.lit(cutoff))
    held = (
        kept.where(F.col("sale_timestamp") >= F.lit(cutoff))
        .groupBy("store_id", F.to_date("sale_timestamp").alias("forecast_date"))
        .agg(F.sum("line_item_total").cast("double").alias("actual"))
    )
    stores = Inputs(spark, _sf("sf0.1")).stores()
    fc = forecast.forecast_daily_revenue(history, stores, horizon_days=28)
    series = forecast.daily_store_series(warehouse.dedupe_sale_lines(history))
    flat = series.groupBy("store_id").agg(F.avg("revenue").alias("flat"))
    joined = (
        fc.join(held, ["store_id", "forecast_date"], "left")
        .join(flat, "store_id")
        .withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    )
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err["n"] == fc.count() > 0
    assert err["model"] < err["flat"]
    assert fc.where("lower_bound > forecast_revenue OR upper_bound < forecast_revenue").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_total_is_near_held_out_total(spark, size):
    inp = Inputs(spark, _sf(size))
    lines, cutoff = inp.lake(), F.lit(dt.datetime(2025, 12, 3, tzinfo=dt.timezone.utc))
    history = lines.where(F.col("sale_timestamp") < cutoff)
    total = F.sum("forecast_revenue")
    forecast_total = forecast.forecast_daily_revenue(history, inp.stores()).agg(total).first()[0]
    held_out = prices.with_price_check(warehouse.dedupe_sale_lines(lines)).where("reason IS NULL")
    held_out = held_out.where((F.col("sale_timestamp") >= cutoff) & (F.col("sale_timestamp") < F.lit("2025-12-31")))
    actual = float(held_out.agg(F.sum("line_item_total")).first()[0])
    assert abs(forecast_total / actual - 1) < 0.25, (forecast_total, actual)

    # One made-up sale dated years ahead.
    future = history.limit(1).withColumn("sale_timestamp", F.lit("2030-05-30").cast("timestamp"))
    future = future.withColumn("transaction_id", F.lit("future"))
    again = forecast.forecast_daily_revenue(history.unionByName(future), inp.stores()).agg(total).first()[0]
    assert again == pytest.approx(forecast_total, rel=1e-6)


def test_segments_cover_every_customer_once(spark):
    inp = Inputs(spark, _sf("sf0.01"))
    seg = segments.customer_segments(inp.wh_facts(), inp.wh_customers(), dt.date(2025, 10, 1))
    n_customers = inp.wh_facts().where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert seg.count() == seg.select("customer_id").distinct().count() == n_customers
    assert seg.where("r_score NOT BETWEEN 1 AND 5 OR f_score NOT BETWEEN 1 AND 5 OR m_score NOT BETWEEN 1 AND 5").count() == 0
    names = {r[0] for r in seg.select("segment").distinct().collect()}
    assert names <= {n for n, _ in segments.SEGMENT_RULES} | {segments.OTHER_SEGMENT}
    # Recency scores fall as customers get staler.
    by_score = {r["r_score"]: r["d"] for r in seg.groupBy("r_score").agg(F.avg("recency_days").alias("d")).collect()}
    ordered = [by_score[k] for k in sorted(by_score)]
    assert ordered == sorted(ordered, reverse=True)


def test_init_warehouse_skips_bad_source_rows(spark, tmp_path):
    # Made-up store rows: a repeated key, a NULL key, an over-long name.
    stores = spark.createDataFrame(
        [(1, "A", "X", "G"), (2, "B", "Y", "G"), (2, "B2", "Y", "G"), (None, "N", "Z", "G"),
         (3, "C" * 256, "X", "G"), (4, "Café ", None, None)],
        "store_id int, store_name string, city string, governorate string",
    )
    products = spark.createDataFrame([(10, "P", "Dairy")], "product_id int, product_name string, category string")
    store = ParquetWarehouse(spark, str(tmp_path / "wh"))
    loaded = warehouse_plans.init_warehouse(store, stores, products)
    assert loaded == {"dim_stores": 2, "dim_products": 1, "dim_customers": 0, "dim_date": 0, "fact_sales": 0}
    rows = {r["store_id"]: r for r in store.read("dim_stores").collect()}
    assert set(rows) == {1, 4} and rows[4]["store_name"] == "Café "
    assert [f.name for f in store.read("dim_stores").schema.fields] == DIM_STORES.columns
    facts = store.read("fact_sales")
    assert facts.count() == 0
    assert facts.schema["sale_id"].metadata.get("primary_key") is True
    assert facts.schema["product_id"].metadata.get("references") == "dim_products.product_id"
    assert facts.schema["sale_id"].metadata.get("max_length") == 255


def _records(spark, payloads):
    rows = [("pos", 0, i, dt.datetime(2024, 7, 9, 12), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, topic_partition int, topic_offset bigint, broker_time timestamp, value binary"
    )


def test_hand_made_topic_end_to_end(spark):
    # Made-up baskets for three stores and three products.
    stores = spark.createDataFrame(
        [(1, "Harbor", "Northport"), (2, "Market", "Northport"), (3, "Summit", "Southvale")],
        "store_id int, store_name string, city string",
    )
    products = spark.createDataFrame(
        [(101, "Milk", "Dairy"), (102, "Cheese", "Dairy"), (103, "Tea", "Pantry")],
        "product_id int, product_name string, category string",
    )
    t1 = (b'{"transaction_id":"t1","timestamp_utc":"2024-07-08T10:00:10Z","store_id":1,"customer_id":"c1",'
          b'"products":[{"product_id":101,"quantity":1,"unit_price":75.50},'
          b'{"product_id":102,"quantity":2,"unit_price":45.00}],"total_amount":165.50}')
    payloads = [
        t1,
        b'{"transaction_id":"t2","timestamp_utc":"2024-07-08T10:00:59.999999","store_id":1,"customer_id":"c2",'
        b'"products":[{"product_id":103,"quantity":3,"unit_price":0.10}]}',
        b'{"transaction_id":"t3","timestamp_utc":"2024-07-08T10:01:00","store_id":1,"customer_id":"c1",'
        b'"products":[{"product_id":101,"quantity":1,"unit_price":10.00}]}',
        b'{"transaction_id":"t4","timestamp_utc":"2024-07-08T10:00:30","store_id":2,"customer_id":"c3",'
        b'"products":[{"product_id":999,"quantity":1,"unit_price":20.00}]}',
        b'{"transaction_id":"t5","timestamp_utc":"2024-07-08T10:00:40","store_id":9,"customer_id":"c3",'
        b'"products":[{"product_id":101,"quantity":1,"unit_price":30.00}]}',
        t1,
        b'{"transaction_id":"t6","timestamp_utc":"2024-07-08T10:00:45","store_id":2,"customer_id":"c2","products":[]}',
        b'{broken',
        b'{"transaction_id":"t7","timestamp_utc":"nope","store_id":3,"customer_id":"c4",'
        b'"products":[{"product_id":102,"quantity":1,"unit_price":5.00}]}',
        b'{"transaction_id":"t8","timestamp_utc":"2024-07-09 00:00:00","store_id":3,"customer_id":null,'
        b'"products":[{"product_id":103,"quantity":1,"unit_price":7.25}]}',
    ]
    lines = messages.sale_lines(messages.decode_transactions(_records(spark, payloads)))
    silver = enrich.enrich_sales(lines, stores, products)
    assert silver.count() == 10
    kept = warehouse.dedupe_sale_lines(silver)
    assert kept.count() == 8
    win = {
        (r["window_end"].strftime("%Y-%m-%d %H:%M"), r["store_name"]): r["total_sales"]
        for r in windows.minute_sales(silver).collect()
    }
    assert win == {
        ("2024-07-08 10:01", "Harbor"): Decimal("331.30"),
        ("2024-07-08 10:01", "Market"): Decimal("20.00"),
        ("2024-07-08 10:01", None): Decimal("30.00"),
        ("2024-07-08 10:02", "Harbor"): Decimal("10.00"),
        ("2024-07-09 00:01", "Summit"): Decimal("7.25"),
    }
    serving = live.latest_per_store(windows.minute_sales(silver))
    watch = spark.createDataFrame([("Harbor",), ("Market",), ("Summit",)], "store_name string")
    watched = live.watched_store_metrics(serving.select("key", "last_updated", "total_sales_last_minute"), watch)
    ranking = [(r["rank"], r["store_name"], r["total_sales"]) for r in live.store_ranking(watched).orderBy("rank").collect()]
    assert ranking == [(1, "Market", Decimal("20.00")), (2, "Harbor", Decimal("10.00")), (3, "Summit", Decimal("7.25"))]
    kpis = live.live_kpis(watched).first()
    assert (kpis["total_sales"], kpis["active_stores"], kpis["last_update"]) == (Decimal("37.25"), 3, "00:01:00")
    dates = warehouse.new_dim_dates(kept, spark.createDataFrame([], "date_key int"))
    assert {(r["date_key"], r["day_of_week"]) for r in dates.collect()} == {(20240708, "Monday"), (20240709, "Tuesday")}
    customers = warehouse.new_dim_customers(kept, spark.createDataFrame([], "customer_id string"), dt.date(2026, 1, 5))
    assert {r["customer_id"] for r in customers.collect()} == {"c1", "c2", "c3", "c4"}
    facts = warehouse.with_reject_reason(warehouse.fact_rows(kept), stores, products)
    loadable = warehouse.loadable_facts(facts)
    assert loadable.count() == 6
    assert loadable.agg(F.sum("total_amount")).first()[0] == Decimal("188.05")


def _lower_quantile(values, q):
    """Smallest value with at least a fraction q of values at or below it."""
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


def test_segments_match_plain_python(spark):
    inp = Inputs(spark, _sf("sf0.01"))
    ref = dt.date(2025, 10, 1)
    facts = inp.wh_facts().where("customer_id IS NOT NULL").toPandas()
    facts["day"] = facts["date_key"].map(
        lambda k: None if k is None or k != k else dt.datetime.strptime(str(int(k)), "%Y%m%d").date()
    )
    per = facts.groupby("customer_id").agg(
        n_transactions=("sale_id", "nunique"),
        revenue=("total_amount", lambda s: float(sum(x for x in s if x is not None))),
        last=("day", lambda s: max((d for d in s if d is not None), default=None)),
    )
    per["recency"] = per["last"].map(lambda d: None if d is None else (ref - d).days)

    def scores(col, better_high):
        vals = [v for v in per[col] if v is not None]
        bounds = [_lower_quantile(vals, q) for q in segments.QUANTILES]

        def score(v):
            if v is None:
                return 1
            rank = 1 + sum(v > b for b in bounds)
            return rank if better_high else 6 - rank

        return per[col].map(score)

    per["r"], per["f"], per["m"] = scores("recency", False), scores("n_transactions", True), scores("revenue", True)
    got = {
        r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"])
        for r in segments.customer_segments(inp.wh_facts(), inp.wh_customers(), ref).collect()
    }
    want = {c: (int(r), int(f), int(m)) for c, r, f, m in zip(per.index, per["r"], per["f"], per["m"])}
    assert got == want
