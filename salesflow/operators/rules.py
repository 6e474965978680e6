"""Data rules of the silver lake, checked on every row at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.warehouse import KEEP_ORDER, LINE_KEY, flag_known
from salesflow.schemas import SILVER_COLUMNS

RULES = (
    "null_transaction_id",
    "null_sale_timestamp",
    "unknown_store",
    "unknown_product",
    "bad_quantity",
    "bad_unit_price",
    "wrong_line_total",
    "repeated_line",
)


def check_lines(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The silver rows, each with ``failed_rules``, the names of all rules it breaks.

    A line is repeated when deduplication doesn't keep it.  Equal rows are
    counted before the rows of a key are compared, and spread out again after
    it, so a line repeated a million times is one row in between.
    """
    distinct = lines.select(*SILVER_COLUMNS).groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    order = F.struct(*[c for name in KEEP_ORDER for c in (F.col(name).isNull().alias(f"_null_{name}"), F.col(name).alias(name))])
    kept = distinct.groupBy(*[F.col(c).alias(f"_{c}") for c in LINE_KEY]).agg(F.min(order).alias("_kept"))
    same = F.lit(True)
    for c in LINE_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    rows = distinct.join(kept, same).withColumn("_first", order.eqNullSafe(F.col("_kept")))
    rows = flag_known(flag_known(rows, stores, "store_id", "_store_known"), products, "product_id", "_product_known")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    total = (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)")
    fails = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_sale_timestamp": F.col("sale_timestamp").isNull(),
        "unknown_store": F.col("store_id").isNull() | F.col("_store_known").isNull(),
        "unknown_product": F.col("product_id").isNull() | F.col("_product_known").isNull(),
        "bad_quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "bad_unit_price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
        "wrong_line_total": ~F.col("line_item_total").eqNullSafe(total),
        "repeated_line": ~F.col("_first") | (F.col("_copy") > 1),
    }
    failed = F.array_compact(F.array(*[F.when(fails[rule], rule) for rule in RULES]))
    return rows.select(*SILVER_COLUMNS, failed.alias("failed_rules"))


def rule_report(checked: DataFrame) -> DataFrame:
    """Failing rows per rule, and of rows that fail any; every rule has a row."""
    failures = {rule: F.array_contains("failed_rules", rule) for rule in RULES} | {"any_rule": F.size("failed_rules") > 0}
    counts = checked.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(c).alias(rule) for rule, c in failures.items()])
    per_rule = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n_failed")) for rule in failures])
    share = F.when(F.col("n_rows") > 0, F.col("n_failed") / F.col("n_rows"))
    return counts.select("n_rows", F.inline(per_rule)).select("rule", "n_rows", "n_failed", share.alias("share"))
