"""Schemas of the message, the lake layers, the serving table and the warehouse.

Money is decimal from the moment it is parsed: unit prices are
``decimal(10,2)``, line and basket totals ``decimal(18,2)``.  Warehouse string
limits are character counts, kept in column metadata under ``max_length`` and
checked before rows are loaded (``operators.warehouse.conform_facts`` for
facts, ``plans.warehouse.loadable_dimension_rows`` for dimensions).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(18, 2)

# One basket item as the message declares it.
ITEM = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
    ]
)

# The transaction message; every field is optional on the wire.
MESSAGE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("products", T.ArrayType(ITEM)),
        T.StructField("total_amount", AMOUNT),
    ]
)

# Topic records as a Kafka source delivers them, with friendlier names.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Topic records after decoding; see ``operators.messages.decode_transactions``.
DECODED = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("is_corrupt", T.BooleanType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("products", T.ArrayType(ITEM)),
        T.StructField("total_amount", AMOUNT),
        T.StructField("value", T.BinaryType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("sale_timestamp", T.TimestampType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("line_item_total", AMOUNT),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("sale_timestamp", T.TimestampType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("line_item_total", AMOUNT),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
SILVER_COLUMNS = [f.name for f in SILVER.fields]

SERVING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("total_sales_last_minute", T.StringType()),
    ]
)

# Prefix of a store's key in the live serving table.
SERVING_KEY_PREFIX = "live_metrics:store:"


def _varchar(name: str, length: int) -> T.StructField:
    return T.StructField(name, T.StringType(), metadata={"max_length": length})


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns, primary key and foreign keys."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def declared_schema(self) -> T.StructType:
        """The schema with keys in column metadata: ``primary_key`` on key
        columns and ``references`` (``table.column``) on foreign keys."""
        fields = []
        for f in self.schema.fields:
            meta = dict(f.metadata)
            if f.name in self.key:
                meta["primary_key"] = True
            if f.name in self.foreign_keys:
                meta["references"] = f"{self.foreign_keys[f.name]}.{f.name}"
            fields.append(T.StructField(f.name, f.dataType, f.nullable, meta))
        return T.StructType(fields)

    def max_lengths(self) -> dict[str, int]:
        return {
            f.name: f.metadata["max_length"]
            for f in self.schema.fields
            if "max_length" in f.metadata
        }


DIM_STORES = TableSpec(
    "dim_stores",
    T.StructType(
        [
            T.StructField("store_id", T.IntegerType()),
            _varchar("store_name", 255),
            _varchar("city", 255),
            _varchar("governorate", 100),
        ]
    ),
    ("store_id",),
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    T.StructType(
        [
            T.StructField("product_id", T.IntegerType()),
            _varchar("product_name", 255),
            _varchar("category", 100),
        ]
    ),
    ("product_id",),
)

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    T.StructType([_varchar("customer_id", 255), T.StructField("join_date", T.DateType())]),
    ("customer_id",),
)

DIM_DATE = TableSpec(
    "dim_date",
    T.StructType(
        [
            T.StructField("date_key", T.IntegerType()),
            T.StructField("full_date", T.DateType()),
            _varchar("day_of_week", 20),
            _varchar("month", 20),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    ("date_key",),
)

# The fact key is the (transaction, product) pair: one row per basket item.
FACT_SALES = TableSpec(
    "fact_sales",
    T.StructType(
        [
            _varchar("sale_id", 255),
            T.StructField("date_key", T.IntegerType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            _varchar("customer_id", 255),
            T.StructField("quantity_sold", T.IntegerType()),
            T.StructField("unit_price", PRICE),
            T.StructField("total_amount", PRICE),
        ]
    ),
    ("sale_id", "product_id"),
    {
        "date_key": "dim_date",
        "store_id": "dim_stores",
        "product_id": "dim_products",
        "customer_id": "dim_customers",
    },
)

WAREHOUSE_TABLES = (DIM_STORES, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_DATE, FACT_SALES)
