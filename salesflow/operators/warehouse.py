"""From silver sale lines to warehouse rows: deduplication, new dimension
rows, fact rows, new facts, and the checks a fact must pass to be loaded.

Deduplication is a grouped ``min`` over a struct that encodes the tie-break
order, so it is partially aggregated before the shuffle: a hot key (or a
flood of NULL keys) collapses map-side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.times import date_key, date_of_key, month_name, utc_date, weekday_name
from salesflow.schemas import FACT_SALES, PRICE, SILVER_COLUMNS

LINE_KEY = ("transaction_id", "product_id")
# Tie-break of the kept row among lines sharing a key: ascending, NULLs last.
KEEP_ORDER = (
    "sale_timestamp",
    "quantity",
    "unit_price",
    "store_id",
    "customer_id",
    "line_item_total",
    "store_name",
    "city",
    "product_name",
    "category",
)

# What a fact row is made of.
FACT_SOURCE = (*LINE_KEY, *KEEP_ORDER[:6])

FACT_COLUMNS = [
    "sale_id",
    "date_key",
    "store_id",
    "product_id",
    "customer_id",
    "quantity_sold",
    "unit_price",
    "total_amount",
]
DATE_COLUMNS = ["date_key", "full_date", "day_of_week", "month", "year"]
MAX_PRICE = Decimal("99999999.99")


def first_per_key(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, NULLs last).

    ``keys`` plus ``order`` must cover every column of ``df``; the kept row
    is returned unchanged, columns in their original order.
    """
    parts: list[Column] = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_kept"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def dedupe_sale_lines(lines: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """One silver row per (transaction_id, product_id), chosen deterministically.

    A NULL in either key counts as one value.  Redelivered copies collapse to
    one row, and so does a product listed twice in one basket.  Only
    ``columns`` are returned; ties are broken no further than the last of
    them, which gives the same values and reads and shuffles less.
    """
    order = KEEP_ORDER[: max((KEEP_ORDER.index(c) + 1 for c in columns if c in KEEP_ORDER), default=1)]
    needed = [c for c in SILVER_COLUMNS if c in LINE_KEY or c in order]
    return first_per_key(lines.select(*needed), LINE_KEY, order).select(*columns)


def lake_facts(lines: DataFrame) -> DataFrame:
    """Fact rows of the deduplicated silver rows ``lines``."""
    return fact_rows(dedupe_sale_lines(lines, FACT_SOURCE))


def fact_rows(deduped: DataFrame) -> DataFrame:
    """Fact-shaped rows: sale_id, integer date key, line total as the amount."""
    return deduped.select(
        F.col("transaction_id").alias("sale_id"),
        date_key(F.col("sale_timestamp")).alias("date_key"),
        "store_id",
        "product_id",
        "customer_id",
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        F.col("line_item_total").alias("total_amount"),
    )


def calendar_rows(dates: DataFrame, column: str = "full_date") -> DataFrame:
    """dim_date rows for a column of dates."""
    d = F.col(column)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        weekday_name(d).alias("day_of_week"),
        month_name(d).alias("month"),
        F.year(d).alias("year"),
    )


def new_dim_dates(deduped: DataFrame, existing_dates: DataFrame) -> DataFrame:
    """Sale dates whose key is not yet in dim_date, with calendar names.

    Only dates seen in sales are added.  Names are computed after the anti
    join, on the few new dates only.
    """
    sale_dates = (
        deduped.select(utc_date(F.col("sale_timestamp")).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
        .withColumn("date_key", date_key(F.col("full_date")))
    )
    known = existing_dates.select("date_key").distinct()
    return calendar_rows(sale_dates.join(known, "date_key", "left_anti"))


def new_dim_dates_of_facts(facts: DataFrame, existing_dates: DataFrame) -> DataFrame:
    """As :func:`new_dim_dates`, from fact rows (dates read from date_key)."""
    sale_dates = (
        facts.select("date_key")
        .where(F.col("date_key").isNotNull())
        .distinct()
        .withColumn("full_date", date_of_key(F.col("date_key")))
    )
    known = existing_dates.select("date_key").distinct()
    return calendar_rows(sale_dates.join(known, "date_key", "left_anti"))


def new_dim_customers(
    deduped: DataFrame, existing_customers: DataFrame, load_date: dt.date
) -> DataFrame:
    """Customers seen in sales but not in dim_customers, joined on the load date.

    Ids compare exactly (case and white space count).  join_date is the load
    date, not the first purchase.
    """
    seen = deduped.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = existing_customers.select("customer_id").distinct()
    return seen.join(known, "customer_id", "left_anti").select(
        "customer_id", F.lit(load_date).cast("date").alias("join_date")
    )


def _fact_keys(existing_facts: DataFrame) -> DataFrame:
    """Distinct loaded keys; the partial aggregate collapses hot keys map-side."""
    return existing_facts.select(
        F.col("sale_id").alias("_sale_id"), F.col("product_id").alias("_product_id")
    ).distinct()


def new_fact_rows(facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Facts whose (sale_id, product_id) is not yet loaded; NULLs match NULLs.

    Part-loaded baskets contribute only their missing lines; a rerun after a
    load finds nothing.  One NULL-safe join reads both sides once.
    """
    loaded = F.col("sale_id").eqNullSafe(F.col("_sale_id")) & F.col("product_id").eqNullSafe(F.col("_product_id"))
    return facts.join(_fact_keys(existing_facts), loaded, "left_anti")


def new_facts_by_sale_id(facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Facts whose sale_id appears nowhere in the fact table.

    This is matching on the transaction alone: a basket with any line loaded
    contributes nothing, and a NULL sale_id is always listed.
    """
    known = existing_facts.select(F.col("sale_id").alias("_sale_id")).distinct()
    return facts.join(known, F.col("sale_id") == F.col("_sale_id"), "left_anti")


def _too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))


def _out_of_range(c: str) -> Column:
    return F.coalesce(F.abs(F.col(c)) > F.lit(MAX_PRICE), F.lit(False))


def conform_reason() -> Column:
    """First column limit of fact_sales a fact row breaks, or NULL."""
    limits = FACT_SALES.max_lengths()
    return (
        F.when(_too_long("sale_id", limits["sale_id"]), F.lit("sale_id_length"))
        .when(_too_long("customer_id", limits["customer_id"]), F.lit("customer_id_length"))
        .when(_out_of_range("unit_price"), F.lit("unit_price_range"))
        .when(_out_of_range("total_amount"), F.lit("total_amount_range"))
    )


def conform_facts(facts: DataFrame) -> DataFrame:
    """Each fact row's first failure against the table limits (NULL if none).

    total_amount is shown as decimal(10,2), NULL when it does not fit.
    """
    return facts.select(
        "sale_id",
        "product_id",
        F.col("total_amount").try_cast(PRICE).alias("total_amount"),
        conform_reason().alias("reason"),
    )


def flag_known(facts: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    ids = dim.select(key).distinct().withColumn(flag, F.lit(True))
    return facts.join(ids, key, "left")


def reject_reason() -> Column:
    """Why a new fact row must not be inserted, or NULL when it may be."""
    return (
        F.when(F.col("sale_id").isNull(), F.lit("null_sale_id"))
        .when(F.col("store_id").isNotNull() & F.col("_store_known").isNull(), F.lit("unknown_store"))
        .when(
            F.col("product_id").isNotNull() & F.col("_product_known").isNull(),
            F.lit("unknown_product"),
        )
        .otherwise(conform_reason())
    )


def with_reject_reason(new_facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """New fact rows with a ``reason`` column (NULL for loadable rows).

    NULL store, product, date and customer keys are allowed: dates and
    customers resolve because the same load adds them first.
    """
    flagged = flag_known(new_facts, stores, "store_id", "_store_known")
    flagged = flag_known(flagged, products, "product_id", "_product_known")
    return flagged.withColumn("reason", reject_reason()).drop("_store_known", "_product_known")


def fact_load_rejects(new_facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """New fact rows the load keeps out, each with its reason."""
    return (
        with_reject_reason(new_facts, stores, products)
        .where(F.col("reason").isNotNull())
        .select("sale_id", "product_id", "store_id", "reason")
    )


def loadable_facts(flagged: DataFrame) -> DataFrame:
    """Rows of :func:`with_reject_reason` without a reason, as fact_sales rows."""
    return flagged.where(F.col("reason").isNull()).select(
        *[
            F.col(c).cast(PRICE).alias(c) if c == "total_amount" else F.col(c)
            for c in FACT_COLUMNS
        ]
    )
