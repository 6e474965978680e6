"""Decoding topic records into transactions and bronze sale lines, plus the
audits that run over the decoded topic.

Decoding parses each JSON payload once with ``from_json`` against the fixed
message schema (permissive: a field of the wrong JSON type becomes NULL on its
own, the rest of the record survives).  Two extra checks run only on the few
records that need them, inside ``CASE`` branches:

* a payload that did not parse cleanly is checked with ``json_array_length``
  and ``json_object_keys`` to tell a record with one bad field from one that
  is not a single JSON object;
* Spark's readers take quoted numbers as decimals and numbers as text, and give
  up a whole array for one element of another type.  Payloads with such fields
  are read again as variants, which keep every value's own type.

The payload is parsed as the only element of an array, as the parser ignores
whatever follows a complete value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.money import line_total
from salesflow.functions.times import parse_event_time
from salesflow.schemas import BRONZE_COLUMNS, ITEM, MESSAGE

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(
    [T.StructField("m", T.ArrayType(MESSAGE)), T.StructField(_CORRUPT, T.StringType())]
)
_VARIANTS = "transaction_id variant, customer_id variant, products array<variant>, total_amount variant"
_ODD_TYPES = (
    r'"(?:(?:unit_price|total_amount)"\s*:\s*"|(?:transaction_id|customer_id)"\s*:\s*[^"\sn])'
)


def _is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object (parsed = its from_json)."""
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(
        parsed[_CORRUPT].isNull(), (F.size(parsed["m"]) == 1) & F.get(parsed["m"], F.lit(0)).isNotNull()
    ).otherwise(F.coalesce(one_value, F.lit(False)) & F.json_object_keys(text).isNotNull())


def _is_type(value: Column, *names: str) -> Column:
    return F.schema_of_variant(value).rlike(f"^({'|'.join(names)})")


def _number(value: Column, read: Column) -> Column:
    return F.when(_is_type(value, "BIGINT", "DECIMAL", "DOUBLE"), read)


def _strictly_typed(text: Column, parsed: Column, message: Column) -> dict[str, Column]:
    """Fields whose values Spark would convert, with those of another JSON type as NULL."""
    odd = text.rlike(_ODD_TYPES) | (parsed[_CORRUPT].isNotNull() & message["products"].isNull())
    exact = F.from_json(text, _VARIANTS)

    def item(value: Column) -> Column:
        read = F.from_json(F.to_json(value), ITEM)
        price = F.try_variant_get(value, "$.unit_price", "variant")
        return F.when(_is_type(value, "OBJECT"), read.withField("unit_price", _number(price, read["unit_price"])))

    strict = {
        "transaction_id": F.when(_is_type(exact["transaction_id"], "STRING"), message["transaction_id"]),
        "customer_id": F.when(_is_type(exact["customer_id"], "STRING"), message["customer_id"]),
        "products": F.transform(exact["products"], item),
        "total_amount": _number(exact["total_amount"], message["total_amount"]),
    }
    return {name: F.when(odd, value).otherwise(message[name]) for name, value in strict.items()}


def decode_transactions(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One decoded row per topic record.

    ``is_corrupt`` is true when the payload is missing, not valid UTF-8, or
    not exactly one JSON object; all decoded columns are then NULL.  Fields of
    the wrong JSON type are NULL individually; money is rounded half up to
    cents and NULL when too large; ``event_time`` is the parsed
    ``timestamp_utc`` (see :func:`salesflow.functions.parse_event_time`).
    Columns named in ``carry`` are passed through after the decoded ones.
    """
    text = F.col("value").cast("string")
    alone = F.concat(F.lit('{"m":['), text, F.lit("]}"))
    parsed = F.from_json(alone, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    # The parse is evaluated inside a generator.  Catalyst pushes filters
    # through projections by substituting aliases, which would copy the
    # whole from_json into every later filter (for instance the one inferred
    # from exploding the basket) and run it several times per record, below
    # any repartition.  Filters are never pushed beneath a generator's
    # output, so here the payload is parsed exactly once per record.
    parsed_once = F.inline(F.array(F.struct(text.alias("_text"), parsed.alias("_m"))))
    step = records.select("topic_partition", "topic_offset", "broker_time", *carry, parsed_once)
    t, parse = F.col("_text"), F.col("_m")
    m = F.get(parse["m"], F.lit(0))
    usable = t.isNotNull() & F.coalesce(F.is_valid_utf8(t), F.lit(False)) & _is_json_object(t, parse)
    typed = _strictly_typed(t, parse, m)
    step = step.select(
        "topic_partition",
        "topic_offset",
        "broker_time",
        "_text",
        "_m",
        (~F.coalesce(usable, F.lit(False))).alias("is_corrupt"),
        *carry,
    )

    def keep(c: Column, name: str) -> Column:
        return F.when(~F.col("is_corrupt"), c).alias(name)

    return step.select(
        "topic_partition",
        "topic_offset",
        "broker_time",
        "is_corrupt",
        keep(typed["transaction_id"], "transaction_id"),
        keep(parse_event_time(m["timestamp_utc"]), "event_time"),
        keep(m["store_id"], "store_id"),
        keep(typed["customer_id"], "customer_id"),
        keep(typed["products"], "products"),
        keep(typed["total_amount"], "total_amount"),
        *carry,
    )


def sale_lines(decoded: DataFrame) -> DataFrame:
    """Bronze rows: one per basket item of every non-corrupt record.

    A NULL element gives a row with NULL product fields; a NULL or empty
    basket gives none.  Redeliveries, late rows and NULL event times are kept.
    """
    item = F.col("item")
    # Corrupt records carry NULL products, so they explode to nothing.
    exploded = decoded.select(
        "transaction_id",
        F.col("event_time").alias("sale_timestamp"),
        "store_id",
        "customer_id",
        F.explode("products").alias("item"),
    )
    return exploded.select(
        "transaction_id",
        "sale_timestamp",
        "store_id",
        "customer_id",
        item["product_id"].alias("product_id"),
        item["quantity"].alias("quantity"),
        item["unit_price"].alias("unit_price"),
        line_total(item["quantity"], item["unit_price"]).alias("line_item_total"),
    ).select(*BRONZE_COLUMNS)


QUARANTINE_COLUMNS = ["topic_partition", "topic_offset", "reason", "payload"]


def quarantine_reason(decoded: DataFrame) -> Column:
    """The first reason a decoded record cannot give usable sale lines."""
    return (
        F.when(F.col("is_corrupt"), F.lit("corrupt"))
        .when(F.col("transaction_id").isNull(), F.lit("no_transaction_id"))
        .when(F.coalesce(F.size("products"), F.lit(-1)) <= 0, F.lit("no_items"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Topic records that cannot become usable sale lines, with the reason.

    A side output: nothing is removed from the bronze or silver flows.  The
    payload is kept as text with invalid UTF-8 bytes replaced by U+FFFD.
    Works on batch and streaming input alike (a single pass, no join).
    """
    return quarantined(decode_transactions(records, carry=("value",)))


def quarantined(decoded: DataFrame) -> DataFrame:
    """As :func:`quarantine`, from decoded records that carry their ``value``."""
    return (
        decoded.select(
            "topic_partition",
            "topic_offset",
            quarantine_reason(decoded).alias("reason"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        )
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def basket_total_mismatches(decoded: DataFrame) -> DataFrame:
    """Decoded records whose declared basket total is missing or wrong.

    computed_total sums quantity x price over non-NULL items (NULL when such
    an item lacks either, 0 for no items).  Reasons, first that applies:
    ``missing_total``, ``incomplete_items``, ``mismatch`` (off by more than
    0.01).  Every delivery is its own row.
    """
    items = F.filter(F.coalesce(F.col("products"), F.array()), lambda x: x.isNotNull())
    incomplete = F.exists(
        items, lambda x: x["quantity"].isNull() | x["unit_price"].isNull()
    )
    summed = F.aggregate(
        items,
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: (acc + F.coalesce(x["quantity"] * x["unit_price"], F.lit(0))).cast(
            "decimal(38,2)"
        ),
    )
    computed = F.when(~incomplete, summed.try_cast("decimal(18,2)"))
    out = decoded.where(~F.col("is_corrupt")).select(
        "topic_partition",
        "topic_offset",
        "transaction_id",
        F.col("total_amount").alias("declared_total"),
        computed.alias("computed_total"),
        incomplete.alias("_incomplete"),
    )
    reason = (
        F.when(F.col("declared_total").isNull(), F.lit("missing_total"))
        .when(F.col("_incomplete") | F.col("computed_total").isNull(), F.lit("incomplete_items"))
        .when(
            F.abs(F.col("declared_total") - F.col("computed_total")) > F.lit(Decimal("0.01")), F.lit("mismatch")
        )
    )
    return (
        out.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "topic_partition",
            "topic_offset",
            "transaction_id",
            "declared_total",
            "computed_total",
            "reason",
        )
    )


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Transactions delivered more than once, and whether copies are identical.

    Over non-corrupt records with a transaction id.  n_versions counts the
    distinct payload byte strings among the deliveries (compared by SHA-256,
    so only a 32-byte digest per record is shuffled).
    """
    decoded = decode_transactions(records, carry=("value",))
    usable = decoded.where(~F.col("is_corrupt") & F.col("transaction_id").isNotNull())
    return (
        usable.select("transaction_id", "broker_time", F.sha2(F.col("value"), 256).alias("_digest"))
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct("_digest").alias("n_versions"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("n_deliveries") > 1)
    )


LATENESS_BUCKETS = [
    ("negative", None, 0),
    ("0-10s", 0, 10),
    ("10s-1m", 10, 60),
    ("1m-10m", 60, 600),
    ("10m-1h", 600, 3600),
    ("1h-1d", 3600, 86400),
    (">1d", 86400, None),
]


def lateness_bucket(delay_micros: Column) -> Column:
    """Name of the arrival-delay bucket of a delay in microseconds."""
    expr = None
    for name, lo, hi in LATENESS_BUCKETS:
        lo_us = None if lo is None else F.lit(lo * 1_000_000)
        hi_us = None if hi is None else F.lit(hi * 1_000_000)
        if lo_us is None:
            cond = delay_micros < hi_us
        elif hi_us is None:
            cond = delay_micros >= lo_us
        else:
            cond = (delay_micros >= lo_us) & (delay_micros < hi_us)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def late_arrival_audit(decoded: DataFrame) -> DataFrame:
    """How late records reach the topic: broker time minus event time.

    Per bucket: records, product elements (NULL elements included) and the
    bucket's share of all records with an event time.
    """
    delay = F.unix_micros("broker_time") - F.unix_micros("event_time")
    timed = decoded.where(~F.col("is_corrupt") & F.col("event_time").isNotNull()).select(
        lateness_bucket(delay).alias("bucket"),
        F.coalesce(F.size("products"), F.lit(0)).cast("long").alias("_n"),
    ).withColumn("_n", F.greatest(F.col("_n"), F.lit(0)))
    per_bucket = timed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("_n").alias("n_lines")
    )
    # At most seven bucket rows reach this window.
    total = F.sum("n_records").over(Window.partitionBy())
    return per_bucket.select(
        "bucket",
        "n_records",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        (F.col("n_records") / total).cast("double").alias("share"),
    )


def quarantine_daily_summary(records: DataFrame) -> DataFrame:
    """Quarantined records per broker day (UTC) and reason, for alerting.

    n_partitions counts the topic partitions the rejects came from, which
    tells one broken producer from a general problem.
    """
    decoded = decode_transactions(records)
    flagged = decoded.select(
        F.to_date("broker_time").alias("broker_date"),
        quarantine_reason(decoded).alias("reason"),
        "topic_partition",
    ).where(F.col("reason").isNotNull())
    return flagged.groupBy("broker_date", "reason").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("topic_partition").alias("n_partitions"),
    )
