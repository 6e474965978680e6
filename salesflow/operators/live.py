"""Live serving records and the dashboard's calculations.

The serving table holds one record per store: the newest one-minute window
end and that window's total, as text.  The dashboard reads the records of a
configured watch list, computes three KPIs and ranks the stores.  The watch
list is a short configured list, so ranking and KPI windows run over at most
that many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.money import display_money, money_text, parse_money_text
from salesflow.functions.text import serving_key
from salesflow.functions.times import parse_serving_time, serving_time_text

LATEST_COLUMNS = [
    "key",
    "store_name",
    "window_end",
    "total_sales",
    "last_updated",
    "total_sales_last_minute",
]


def latest_per_store(windows_flat: DataFrame) -> DataFrame:
    """Newest window per store name, as the serving table should hold it.

    Rows with a NULL or empty store name are not served; cities sharing a
    name are added up per window first; NULL totals are not served.  The
    greatest window end wins, so an old window never replaces a newer one.
    """
    named = windows_flat.where(F.col("store_name") != "")
    per_window = (
        named.groupBy("store_name", "window_end")
        .agg(F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    latest = per_window.groupBy("store_name").agg(
        F.max("window_end").alias("window_end"),
        F.max_by("total_sales", "window_end").alias("total_sales"),
    )
    return latest.select(
        serving_key(F.col("store_name")).alias("key"),
        "store_name",
        "window_end",
        "total_sales",
        serving_time_text(F.col("window_end")).alias("last_updated"),
        money_text(F.col("total_sales")).alias("total_sales_last_minute"),
    )


def watched_store_metrics(live_metrics: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Serving records of the watched stores that report a usable total.

    Names match keys exactly (case and white space count).  A total reports
    when it reads as a decimal number that fits decimal(18,2); it is rounded
    half up to cents.  A missing update time shows as 'N/A'.
    """
    names = watch_list.select("store_name").distinct()
    keyed = names.select("store_name", serving_key(F.col("store_name")).alias("key"))
    records = live_metrics.select(
        "key",
        "last_updated",
        parse_money_text(F.col("total_sales_last_minute")).alias("total_sales"),
    ).where(F.col("total_sales").isNotNull())
    joined = keyed.join(records, "key")
    best = joined.groupBy("store_name").agg(
        F.max(F.struct("last_updated", "total_sales")).alias("_best")
    )
    return best.select(
        "store_name",
        F.col("_best.total_sales").alias("total_sales"),
        F.coalesce(F.col("_best.last_updated"), F.lit("N/A")).alias("last_updated"),
    )


def live_kpis(watched: DataFrame) -> DataFrame:
    """One row: total current sales, reporting stores, latest update clock.

    No row when no store reports.  last_update is 'HH:mm:ss' of the latest
    well-formed update time, or 'N/A' when none is well formed.
    """
    agg = watched.agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.count_distinct("store_name").alias("active_stores"),
        F.max(parse_serving_time(F.col("last_updated"))).alias("_latest"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).select(
        "total_sales",
        "active_stores",
        F.coalesce(F.date_format("_latest", "HH:mm:ss"), F.lit("N/A")).alias("last_update"),
    )


def store_ranking(watched: DataFrame) -> DataFrame:
    """Reporting stores by current sales, highest first; ranks 1..n, no ties.

    Equal totals are ordered by store name (binary order).
    """
    order = Window.orderBy(F.col("total_sales").desc(), F.col("store_name").asc())
    return watched.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "store_name",
        "total_sales",
        "last_updated",
    )


def dashboard_view(watched: DataFrame) -> DataFrame:
    """The ranking with display texts, each row carrying the three KPIs."""
    everyone = Window.partitionBy()
    ranked = store_ranking(watched)
    latest = F.max(parse_serving_time(F.col("last_updated"))).over(everyone)
    return ranked.select(
        "rank",
        "store_name",
        "total_sales",
        "last_updated",
        display_money(F.col("total_sales")).alias("total_display"),
        display_money(F.sum("total_sales").over(everyone)).alias("kpi_total_sales"),
        F.count(F.lit(1)).over(everyone).alias("kpi_active_stores"),
        F.coalesce(F.date_format(latest, "HH:mm:ss"), F.lit("N/A")).alias("kpi_last_update"),
    )


STALENESS_COLUMNS = ["key", "store_name", "last_updated", "minutes_behind", "status"]


def serving_staleness(live_metrics: DataFrame, stores: DataFrame, stale_minutes: int = 60) -> DataFrame:
    """How far each store's serving record lags the newest record.

    One row per serving key and per named store without a record.  status is
    'missing' (a store with no record), 'unknown_store' (a key naming no
    store), 'unreadable' (an update time that does not parse), 'stale'
    (more than ``stale_minutes`` behind the newest readable record) or
    'fresh'.  The serving table holds one row per store, so the newest time
    is taken over a bounded set.
    """
    names = (
        stores.select("store_name")
        .where(F.col("store_name").isNotNull() & (F.col("store_name") != ""))
        .distinct()
        .select("store_name", serving_key(F.col("store_name")).alias("key"))
    )
    records = live_metrics.select(
        "key",
        "last_updated",
        parse_serving_time(F.col("last_updated")).alias("_t"),
        F.lit(True).alias("_present"),
    )
    both = records.join(names, "key", "full_outer")
    newest = F.max("_t").over(Window.partitionBy())
    behind = (F.unix_micros(newest) - F.unix_micros(F.col("_t"))) / F.lit(60_000_000)
    status = (
        F.when(F.col("_present").isNull(), F.lit("missing"))
        .when(F.col("store_name").isNull(), F.lit("unknown_store"))
        .when(F.col("_t").isNull(), F.lit("unreadable"))
        .when(F.col("minutes_behind") > stale_minutes, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return (
        both.withColumn("minutes_behind", behind.cast("double"))
        .withColumn("status", status)
        .select(*STALENESS_COLUMNS)
    )
