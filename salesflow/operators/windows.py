"""One-minute event-time sales totals per store.

The same function serves the live stream (with a watermark, in update mode)
and batch backfills over the topic or the silver lake.  Grouping is a
partial-then-final hash aggregate, so a hot store is summed map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_KEYS = ("store_name", "city")


def windowed_sales(
    lines: DataFrame,
    duration: str = "1 minute",
    keys: tuple[str, ...] = WINDOW_KEYS,
    time_column: str = "sale_timestamp",
    watermark: str | None = None,
) -> DataFrame:
    """Sum of line totals per tumbling event-time window and ``keys``.

    Windows are aligned to the epoch, start inclusive and end exclusive.
    Rows without an event time are left out; NULL keys form their own
    groups; total_sales is NULL when every line total is NULL.  Pass
    ``watermark`` (such as ``"10 minutes"``) on a stream to bound state.
    """
    src = lines.where(F.col(time_column).isNotNull())
    if watermark:
        src = src.withWatermark(time_column, watermark)
    return src.groupBy(F.window(time_column, duration).alias("window"), *keys).agg(
        F.sum("line_item_total").alias("total_sales")
    )


def flatten_window(windows: DataFrame, keys: tuple[str, ...] = WINDOW_KEYS) -> DataFrame:
    """window struct to window_start / window_end columns."""
    return windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        "total_sales",
    )


def minute_sales(lines: DataFrame) -> DataFrame:
    """Flat one-minute totals per (store_name, city), as batch reports use."""
    return flatten_window(windowed_sales(lines))
