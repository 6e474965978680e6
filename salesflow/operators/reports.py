"""Business reports over the silver lake and the fact table.

All reports are grouped aggregates: each is partially aggregated per task and
shuffled once on its grouping keys, so a dominant store or day is combined
map-side.  Reports that relate a group to its total (shares) use a window
over the already-aggregated rows, which are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.text import normalized_category
from salesflow.functions.times import date_of_key, utc_date, year_month_of_key
from salesflow.operators.star import dimension

REVENUE = "decimal(20,2)"


def _sum_or_zero(c: str, precision: int = 28):
    return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({precision},2)")


# --- silver lake -----------------------------------------------------------


def hourly_sales_profile(kept: DataFrame) -> DataFrame:
    """Transactions, lines and revenue per store and UTC hour of day."""
    timed = kept.where(F.col("sale_timestamp").isNotNull())
    return timed.groupBy("store_id", F.hour("sale_timestamp").cast("int").alias("hour")).agg(
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.count(F.lit(1)).alias("n_lines"),
        _sum_or_zero("line_item_total").alias("revenue"),
    )


def basket_facts(kept: DataFrame) -> DataFrame:
    """Per basket (non-NULL transaction id): store, distinct products, value."""
    return kept.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("store_id").alias("store_id"),
        F.count_distinct("product_id").alias("n_items"),
        _sum_or_zero("line_item_total").alias("value"),
    )


def basket_size_distribution(kept: DataFrame) -> DataFrame:
    """Baskets per store and number of distinct products in the basket."""
    return (
        basket_facts(kept)
        .groupBy("store_id", "n_items")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .select("store_id", F.col("n_items").cast("long").alias("n_items"), "n_baskets")
    )


def approx_basket_value_quantiles(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile basket value per store.

    ``percentile_approx`` keeps a bounded summary per store, so the rank
    error is at most 1/accuracy of the store's baskets; n_baskets is exact.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        basket_facts(kept)
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n_baskets"), q.alias("_q"))
        .select(
            "store_id",
            "n_baskets",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_daily_distinct_customers(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per UTC day and store.

    Uses a HyperLogLog sketch (DataSketches, 2^lg_k buckets, about 0.8%
    standard error at lg_k=14): small groups stay in exact list mode, large
    ones cost a fixed few kilobytes, and no (day, store, customer) shuffle is
    needed.  A group without customers estimates 0.
    """
    timed = lines.where(F.col("sale_timestamp").isNotNull())
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return timed.groupBy(utc_date(F.col("sale_timestamp")).alias("sale_date"), "store_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")
    )


def live_vs_gold_reconciliation(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """Per UTC day and store: all-lines total vs deduplicated total.

    ``kept`` is the deduplicated lake (deduplicated over the whole lake).
    The difference is what redelivered and repeated lines add to live
    totals compared with the warehouse.
    """

    def per_day(df: DataFrame, total: str, rows: str) -> DataFrame:
        timed = df.where(F.col("sale_timestamp").isNotNull())
        return timed.groupBy(
            utc_date(F.col("sale_timestamp")).alias("sale_date"), "store_id"
        ).agg(_sum_or_zero("line_item_total").alias(total), F.count(F.lit(1)).alias(rows))

    raw = per_day(lines, "raw_total", "_raw_rows")
    dedup = per_day(kept, "dedup_total", "_kept_rows").withColumnsRenamed(
        {"sale_date": "_d", "store_id": "_s"}
    )
    cond = F.col("sale_date").eqNullSafe(F.col("_d")) & F.col("store_id").eqNullSafe(F.col("_s"))
    joined = raw.join(dedup, cond, "left")
    dedup_total = F.coalesce(F.col("dedup_total"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "sale_date",
        "store_id",
        "raw_total",
        dedup_total.alias("dedup_total"),
        (F.col("raw_total") - dedup_total).cast("decimal(29,2)").alias("difference"),
        (F.col("_raw_rows") - F.coalesce(F.col("_kept_rows"), F.lit(0))).alias("extra_rows"),
    )


# --- fact table --------------------------------------------------------------


def daily_store_revenue(facts: DataFrame) -> DataFrame:
    """Transactions, lines, units and revenue per date key and store."""
    return facts.groupBy("date_key", "store_id").agg(
        F.count_distinct("sale_id").alias("n_transactions"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity_sold").cast("long").alias("units"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
    )


def monthly_category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and products per month and normalized category."""
    p = dimension(products, "product_id", ["category"])
    joined = facts.join(p, "product_id", "left")
    return joined.groupBy(
        year_month_of_key(F.col("date_key")).alias("year_month"),
        normalized_category(F.col("category")).alias("category"),
    ).agg(
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
        F.sum("quantity_sold").cast("long").alias("units"),
        F.count_distinct("product_id").alias("n_products"),
    )


def _share(revenue: str, *partition: str):
    total = F.sum(revenue).over(Window.partitionBy(*partition))
    return F.when(total != 0, (F.col(revenue) / total).cast("double"))


def governorate_revenue_share(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Each governorate's share of a month's revenue (unmatched: NULL group)."""
    s = dimension(stores, "store_id", ["governorate"])
    dated = facts.where(F.col("date_key").isNotNull()).join(s, "store_id", "left")
    monthly = dated.groupBy(
        year_month_of_key(F.col("date_key")).alias("year_month"), "governorate"
    ).agg(F.sum("total_amount").cast(REVENUE).alias("revenue"))
    return monthly.select("year_month", "governorate", "revenue", _share("revenue", "year_month").alias("share"))


def store_category_mix(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each store's revenue by normalized category, as shares of the store."""
    p = dimension(products, "product_id", ["category"])
    joined = facts.join(p, "product_id", "left")
    mix = joined.groupBy("store_id", normalized_category(F.col("category")).alias("category")).agg(
        F.sum("total_amount").cast(REVENUE).alias("revenue")
    )
    return mix.select("store_id", "category", "revenue", _share("revenue", "store_id").alias("share"))


def top_products_by_revenue(facts: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue per month, ranked.

    Ties go to the lower product id; NULL revenue ranks last.  The rank
    filter lets Spark keep only the top rows per month before the final sort.
    """
    monthly = (
        facts.where(F.col("date_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(year_month_of_key(F.col("date_key")).alias("year_month"), "product_id")
        .agg(F.sum("total_amount").cast(REVENUE).alias("revenue"))
    )
    order = Window.partitionBy("year_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    top = monthly.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    p = dimension(products, "product_id", ["product_name"])
    return top.join(p, "product_id", "left").select(
        "year_month", "rank", "product_id", "product_name", "revenue"
    )


def as_of_date(facts: DataFrame) -> dt.date | None:
    """The day after the newest fact date: the date the fact table is 'as of'."""
    row = facts.agg(F.date_add(F.max(date_of_key(F.col("date_key"))), 1).alias("d")).first()
    return row["d"] if row else None


def customer_purchase_summary(facts: DataFrame, reference_date: dt.date) -> DataFrame:
    """Per customer: transactions, lines, revenue, first/last purchase, recency."""
    known = facts.where(F.col("customer_id").isNotNull())
    summary = known.groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("n_transactions"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
        F.min(date_of_key(F.col("date_key"))).alias("first_purchase"),
        F.max(date_of_key(F.col("date_key"))).alias("last_purchase"),
    )
    return summary.withColumn(
        "recency_days", F.datediff(F.lit(reference_date), F.col("last_purchase")).cast("int")
    )


def weekday_store_revenue(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per store and the date dimension's weekday name."""
    d = dimension(dates, "date_key", ["day_of_week"])
    joined = facts.join(d, "date_key")
    per = joined.groupBy("store_id", "day_of_week").agg(
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
        F.count_distinct("date_key").alias("n_days"),
    )
    return per.withColumn("avg_daily_revenue", (F.col("revenue") / F.col("n_days")).cast("double"))


def join_cohort_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and active customers per sale month and join-month cohort.

    A customer listed more than once takes its earliest join date.
    """
    first_join = customers.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    joined = facts.where(F.col("date_key").isNotNull()).join(first_join, "customer_id")
    return joined.groupBy(
        (F.year("join_date") * 100 + F.month("join_date")).cast("int").alias("cohort_month"),
        year_month_of_key(F.col("date_key")).alias("sale_month"),
    ).agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
    )


def daily_customer_sketches(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of customer ids per UTC day and store.

    Sketches merge: weekly, monthly or chain-wide distinct counts are unions
    of these rows, with no second pass over the lines.
    """
    timed = lines.where(F.col("sale_timestamp").isNotNull())
    return timed.groupBy(utc_date(F.col("sale_timestamp")).alias("sale_date"), "store_id").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("customers_sketch")
    )


def weekly_distinct_customers(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per store and ISO week (Monday start),
    by merging the daily sketches."""
    daily = daily_customer_sketches(lines, lg_k)
    return daily.groupBy(
        F.to_date(F.date_trunc("week", F.col("sale_date"))).alias("week_start"), "store_id"
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers_sketch")).cast("double").alias(
            "approx_customers"
        )
    )
