"""The star schema as one wide view, and dimension access that never
multiplies facts.

A dimension may hold a key more than once (a concurrent load, a bad seed).
Joining facts to it would then repeat facts, so every fact-to-dimension join
goes through :func:`one_row_per_key`, which keeps the first row per key by
all columns ascending, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import spread_nulls
from salesflow.operators.warehouse import first_per_key

STAR_COLUMNS = [
    "sale_id",
    "date_key",
    "store_id",
    "product_id",
    "customer_id",
    "quantity_sold",
    "unit_price",
    "total_amount",
    "store_name",
    "city",
    "governorate",
    "product_name",
    "category",
    "full_date",
    "day_of_week",
    "month",
    "year",
    "join_date",
]


def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """First row per ``key`` by all columns ascending, NULLs last."""
    others = tuple(c for c in dim.columns if c != key)
    return first_per_key(dim, (key,), others)


def dimension(dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """A dimension's key and ``columns``, one row per key."""
    return one_row_per_key(dim.select(key, *columns), key)


def sales_star(
    facts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Every fact row once, with the attributes of its four dimensions.

    No match (or a NULL key) leaves the attributes NULL.  Customers grow with
    the business and join by shuffle once they are too many to broadcast;
    facts without a customer are spread over all tasks of that join.
    """
    s = dimension(stores, "store_id", ["store_name", "city", "governorate"])
    p = dimension(products, "product_id", ["product_name", "category"])
    d = dimension(dates, "date_key", ["full_date", "day_of_week", "month", "year"])
    c = dimension(customers, "customer_id", ["join_date"]).withColumnRenamed("customer_id", "_customer")
    same_customer = spread_nulls("customer_id", "sale_id", "product_id") == F.col("_customer")
    out = (
        facts.join(s, "store_id", "left")
        .join(p, "product_id", "left")
        .join(d, "date_key", "left")
        .join(c, same_customer & F.col("customer_id").isNotNull(), "left")
    )
    return out.select(*STAR_COLUMNS)
