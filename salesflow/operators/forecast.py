"""Daily revenue forecast per store: a seasonal mean that favours recent weeks.

The forecast for a coming day is the mean revenue of the store's earlier days of
that weekday, days without sales included.  All history counts; a day's weight
halves with every ``HALF_LIFE`` days of age.  Lines with a mistyped price are
left out, as one of 99,999,999.99 would swamp any mean.  The band runs from the
10th to the 90th percentile of those days, widened to hold the forecast.

The history ends with the last day of regular trade, so a few sales with a date
far in the future don't move it.  The calendar grid is stores x days, which
stays small however many sales there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.times import utc_date
from salesflow.operators.prices import with_price_check
from salesflow.operators.star import dimension
from salesflow.operators.warehouse import dedupe_sale_lines

SERIES_SOURCE = ["product_id", "sale_timestamp", "store_id", "unit_price", "line_item_total"]
FORECAST_COLUMNS = [
    "store_id",
    "store_name",
    "forecast_date",
    "day_of_week",
    "forecast_revenue",
    "lower_bound",
    "upper_bound",
]


HALF_LIFE = 56
SLOW_DAY = 4


def last_regular_day(lines: DataFrame):
    """The newest UTC date with at least a quarter of a usual day's sale lines."""
    per_day = lines.groupBy(utc_date(F.col("sale_timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.where("day IS NOT NULL")
    usual = per_day.agg(F.percentile("n", 0.5).alias("usual"))
    regular = per_day.join(F.broadcast(usual)).where(F.col("n") * SLOW_DAY >= F.col("usual"))
    return regular.agg(F.max("day")).first()[0]


def daily_store_series(kept: DataFrame, last=None) -> DataFrame:
    """(store_id, sale_date, age, revenue) for every day from a store's first sale to ``last``.

    ``last`` (default: the last regular day of ``kept``) ends every store's
    series; missing days are filled with 0.  ``age`` counts days before ``last``.
    """
    dated = kept.where(F.col("sale_timestamp").isNotNull()).select(
        "store_id", utc_date(F.col("sale_timestamp")).alias("_date"), "line_item_total"
    )
    if last is None:
        last = last_regular_day(kept)
    daily = dated.where(F.col("_date") <= F.lit(last)).groupBy("store_id", "_date").agg(
        F.coalesce(F.sum("line_item_total"), F.lit(0)).cast("double").alias("revenue")
    )
    stores = daily.groupBy(F.col("store_id").alias("_store")).agg(F.min("_date").alias("_first"))
    grid = stores.select("_store", F.explode(F.sequence("_first", F.lit(last).cast("date"))).alias("sale_date"))
    cond = F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("sale_date") == F.col("_date"))
    return grid.join(daily, cond, "left").select(
        F.col("_store").alias("store_id"),
        "sale_date",
        F.datediff(F.lit(last), "sale_date").alias("age"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def weekday_profile(series: DataFrame) -> DataFrame:
    """Per (store, weekday): weighted mean and 10th and 90th percentile of daily revenue."""
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    profile = series.groupBy("store_id", F.dayofweek("sale_date").alias("dow")).agg(
        (F.sum(weight * F.col("revenue")) / F.sum(weight)).alias("mid"),
        F.percentile_approx("revenue", [0.1, 0.9], 10_000).alias("_band"),
    )
    return profile.select(
        "store_id",
        "dow",
        "mid",
        F.least("mid", F.col("_band")[0]).alias("low"),
        F.greatest("mid", F.col("_band")[1]).alias("high"),
    )


def forecast_daily_revenue(
    lines: DataFrame, stores: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast of each store's daily revenue for the next ``horizon_days``.

    ``lines`` are silver rows; they are deduplicated first.  The days
    forecast are those after the last regular day of trade.
    """
    kept = dedupe_sale_lines(lines, SERIES_SOURCE)
    usual = with_price_check(kept).where("reason IS NULL")
    series = daily_store_series(usual, last_regular_day(lines))
    profile = weekday_profile(series)
    ends = series.groupBy("store_id").agg(F.max("sale_date").alias("end"))
    ahead = ends.select(
        "store_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"), "end"
    ).select("store_id", F.date_add(F.col("end"), F.col("h")).alias("forecast_date"))
    joined = ahead.withColumn("dow", F.dayofweek("forecast_date")).join(
        profile, ["store_id", "dow"], "left"
    )
    names = dimension(stores, "store_id", ["store_name"])
    out = joined.select(
        "store_id",
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("day_of_week"),
        F.coalesce(F.col("mid"), F.lit(0.0)).alias("forecast_revenue"),
        F.coalesce(F.col("low"), F.lit(0.0)).alias("lower_bound"),
        F.coalesce(F.col("high"), F.lit(0.0)).alias("upper_bound"),
    ).join(names, "store_id", "left")
    return out.select(*FORECAST_COLUMNS)
