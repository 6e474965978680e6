"""What the topic's payloads really hold, against the message schema.

Payloads are read as variants, which keep the type of every value, so fields
that nobody declared show up as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.messages import decode_transactions

# JSON types that each field of the message may have, besides null.
DECLARED = {
    "transaction_id": ("string",),
    "timestamp_utc": ("string",),
    "customer_id": ("string",),
    "store_id": ("integer",),
    "products": ("array",),
    "products[]": ("object",),
    "products[].product_id": ("integer",),
    "products[].quantity": ("integer",),
    "products[].unit_price": ("integer", "fraction"),
    "total_amount": ("integer", "fraction"),
}


def json_type(value: Column) -> Column:
    """A variant's JSON type; numbers are 'integer' when whole, 2.0 included, else 'fraction'."""
    kind = F.schema_of_variant(value)
    whole = F.when(
        kind.startswith("DECIMAL"), F.to_json(value).rlike(r"^-?[0-9]+(\.0*)?$")
    ).otherwise(F.try_variant_get(value, "$", "double") % 1 == 0)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when((kind == "BIGINT") | whole, "integer")
        .otherwise("fraction")
    )


def payload_fields(fields: Column) -> Column:
    """Each (field, json_type) of a payload once, from its top-level names and variants.

    Elements of ``products`` are opened one level, nothing else is.
    """

    def found(name: Column, value: Column) -> Column:
        return F.struct(name.alias("field"), json_type(value).alias("json_type"))

    entries = F.map_entries(fields)
    lists = F.filter(entries, lambda e: (e.key == "products") & F.schema_of_variant(e.value).startswith("ARRAY"))
    items = F.flatten(F.transform(lists, lambda e: F.try_variant_get(e.value, "$", "array<variant>")))
    objects = F.filter(items, lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    inside = F.flatten(F.transform(objects, lambda v: F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))))
    return F.array_distinct(
        F.concat(
            F.transform(entries, lambda e: found(e.key, e.value)),
            F.transform(items, lambda v: found(F.lit("products[]"), v)),
            F.transform(inside, lambda e: found(F.concat(F.lit("products[]."), e.key), e.value)),
        )
    )


def field_status(field: Column, kind: Column) -> Column:
    """'declared', 'wrong_type' for a declared field of another type, or 'undeclared'."""
    status = F.lit("undeclared")
    for name, kinds in DECLARED.items():
        fits = F.when(kind.isin(*kinds, "null"), "declared").otherwise("wrong_type")
        status = F.when(field == name, fits).otherwise(status)
    return status


def schema_drift(records: DataFrame) -> DataFrame:
    """Every field and JSON type of the usable payloads: how often and when it was seen."""
    usable = decode_transactions(records, carry=("value",)).where(~F.col("is_corrupt"))
    fields = F.from_json(F.col("value").cast("string"), "map<string,variant>")
    seen = usable.select("broker_time", F.explode(payload_fields(fields)).alias("seen"))
    return (
        seen.groupBy("seen.field", "seen.json_type")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .select(
            "field",
            "json_type",
            field_status(F.col("field"), F.col("json_type")).alias("status"),
            "n_records",
            "first_seen",
            "last_seen",
        )
    )
