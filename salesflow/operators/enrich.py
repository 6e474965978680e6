"""Enriching sale lines with store and product attributes (bronze to silver).

Dimensions are plain left joins: Spark broadcasts one whose size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import SILVER_COLUMNS


class DuplicateDimensionKeys(ValueError):
    """A dimension holds the same id in more than one row."""


def require_unique_ids(dim: DataFrame, key: str, name: str) -> None:
    """Fail, naming all ids that repeat, when ``key`` isn't unique in ``dim``.

    A repeated id would multiply every sale line of that id in the join.
    """
    repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(key).collect()
    if repeated:
        ids = ", ".join(f"{r[key]} ({r['n']} rows)" for r in repeated)
        raise DuplicateDimensionKeys(f"{name} repeats {key}: {ids}")


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join adding product_name and category; unknown ids stay, NULLs."""
    dim = products.select("product_id", "product_name", "category")
    return lines.join(dim, "product_id", "left")


def with_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join adding store_name and city; unknown ids stay, NULLs."""
    dim = stores.select("store_id", "store_name", "city")
    return lines.join(dim, "store_id", "left")


def prepare_dimensions(
    stores: DataFrame, products: DataFrame, check_unique: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The columns of the two dimensions that enrichment adds, ids checked for repeats."""
    if check_unique:
        require_unique_ids(stores, "store_id", "store dimension")
        require_unique_ids(products, "product_id", "product dimension")
    return (
        stores.select("store_id", "store_name", "city"),
        products.select("product_id", "product_name", "category"),
    )


def enrich_sales(
    lines: DataFrame, stores: DataFrame, products: DataFrame, check_unique: bool = True
) -> DataFrame:
    """Silver rows: every bronze line once, with store and product attributes.

    Attributes are copied exactly.  Fails with :class:`DuplicateDimensionKeys`
    when a dimension repeats an id (unless the caller already checked).
    """
    s, p = prepare_dimensions(stores, products, check_unique)
    return with_stores(with_products(lines, p), s).select(*SILVER_COLUMNS)


UNKNOWN_KEY_COLUMNS = ["dimension", "key_value", "n_lines", "n_transactions", "line_total"]


def _flag_ids(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with ``flag`` true where ``key`` has a ``dim`` row (no row multiplied)."""
    ids = dim.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left")


def unknown_dimension_keys(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines whose store or product id has no dimension row, per id.

    A NULL id counts as unmatched and forms one group.  Every delivery counts.
    One pass over the lines: both ids are flagged by left joins,
    each line yields its findings, and one aggregate groups them.
    """
    flagged = _flag_ids(
        _flag_ids(
            lines.select("transaction_id", "store_id", "product_id", "line_item_total"),
            stores,
            "store_id",
            "_store_known",
        ),
        products,
        "product_id",
        "_product_known",
    )
    findings = F.filter(
        F.array(
            F.when(
                F.col("_store_known").isNull(),
                F.struct(F.lit("store").alias("dimension"), F.col("store_id").alias("key_value")),
            ),
            F.when(
                F.col("_product_known").isNull(),
                F.struct(F.lit("product").alias("dimension"), F.col("product_id").alias("key_value")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = flagged.select(
        "transaction_id", "line_item_total", F.explode(findings).alias("_f")
    ).select("_f.dimension", "_f.key_value", "transaction_id", "line_item_total")
    return exploded.groupBy("dimension", "key_value").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.sum("line_item_total").alias("line_total"),
    )
