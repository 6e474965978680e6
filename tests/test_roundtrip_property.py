"""Property: encoding a basket as a message and decoding it gives it back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from salesflow.operators import baskets, messages

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
PRICE = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)
TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(
    lambda t: t.replace(tzinfo=dt.timezone.utc)
)
ITEMS = st.lists(
    st.tuples(st.none() | INT32, st.none() | st.integers(-5, 10_000), st.none() | PRICE), max_size=6
)
# Made-up baskets: ids and customers include quotes, backslashes and non-ASCII text.
BASKET = st.tuples(st.text(min_size=1, max_size=12), TIMES, st.none() | INT32, st.none() | st.text(max_size=10), ITEMS)

SCHEMA = (
    "transaction_id string, sale_timestamp timestamp, store_id int, customer_id string, "
    "items array<struct<product_id:int,quantity:int,unit_price:decimal(10,2)>>, "
    "n_items int, total_amount decimal(18,2)"
)


def _row(b):
    tid, ts, store, customer, items = b
    total = sum((q * p for _, q, p in items if q is not None and p is not None), Decimal(0))
    return (tid, ts, store, customer, [list(i) for i in items], len(items), total.quantize(Decimal("0.01")))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BASKET, min_size=1, max_size=40, unique_by=lambda b: b[0]))
def test_encode_then_decode_gives_the_basket_back(spark, generated):
    built = spark.createDataFrame([_row(b) for b in generated], SCHEMA)
    published = baskets.encode_transactions(built)
    records = published.select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("broker_time"),
        F.encode("value", "UTF-8").alias("value"),
    )
    decoded = messages.decode_transactions(records)
    back = decoded.select(
        "is_corrupt", "transaction_id", F.col("event_time").alias("sale_timestamp"), "store_id",
        "customer_id", F.col("products").alias("items"), "total_amount",
    )
    want = built.select(
        F.lit(False).alias("is_corrupt"), "transaction_id", "sale_timestamp", "store_id",
        "customer_id", "items", "total_amount",
    )
    assert spark_rows(back) == spark_rows(want)
