"""Baskets: nesting silver lines back into one transaction per basket, and
encoding baskets as JSON messages for republishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import AMOUNT

BASKET_HEADER = ("transaction_id", "sale_timestamp", "store_id", "customer_id")
BASKET_COLUMNS = [*BASKET_HEADER, "items", "n_items", "total_amount"]


def assemble_baskets(lines: DataFrame) -> DataFrame:
    """One row per basket header with its items and computed total.

    Identical lines count once.  Items are (product_id, quantity, unit_price)
    sorted ascending with NULLs first; total_amount is the exact sum of
    quantity x price over items having both (0.00 when none).

    One shuffle: ``collect_set`` over each line's non-header columns removes
    identical lines (map-side first), then the set is sorted and projected.
    """
    rest = [c for c in lines.columns if c not in BASKET_HEADER]
    ordered = ["product_id", "quantity", "unit_price"] + [
        c for c in rest if c not in ("product_id", "quantity", "unit_price")
    ]
    baskets = lines.groupBy(*BASKET_HEADER).agg(
        F.sort_array(F.collect_set(F.struct(*ordered))).alias("_lines")
    )
    items = F.transform(
        "_lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
        ),
    )
    total = F.aggregate(
        "_lines",
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: (
            acc + F.coalesce(x["quantity"] * x["unit_price"], F.lit(0).cast("decimal(38,2)"))
        ).cast("decimal(38,2)"),
    )
    return baskets.select(
        *BASKET_HEADER,
        items.alias("items"),
        F.size("_lines").cast("int").alias("n_items"),
        total.cast(AMOUNT).alias("total_amount"),
    )


def wire_time(ts: Column) -> Column:
    """Event time as the terminals send it: ISO, no zone, microseconds if any."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(
        micros != 0, F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(whole)


def encode_transactions(baskets: DataFrame) -> DataFrame:
    """One JSON message per basket with a transaction id: (transaction_id, value).

    Fields in order transaction_id, timestamp_utc, store_id, customer_id,
    products, total_amount; NULL fields are omitted and non-ASCII text is
    written unescaped, so decoding the message gives the basket back.
    """
    message = F.struct(
        F.col("transaction_id"),
        wire_time(F.col("sale_timestamp")).alias("timestamp_utc"),
        F.col("store_id"),
        F.col("customer_id"),
        F.col("items").alias("products"),
        F.col("total_amount"),
    )
    return baskets.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.to_json(message).alias("value")
    )
