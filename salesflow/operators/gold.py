"""Aggregated tables for dashboards and buyers, computed from the facts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.text import normalized_category
from salesflow.functions.times import year_month_of_key
from salesflow.operators.star import dimension

ATTRIBUTES = {"year_month": "all_months", "governorate": "all_governorates", "category": "all_categories"}
MONEY = "decimal(28,2)"


def _cells(attributes: Column) -> Column:
    """The eight cells of the cube that a combination of attributes counts in."""

    def cell(totals: tuple[bool, ...]) -> Column:
        kept = [F.when(F.lit(not total), attributes[a]).alias(a) for a, total in zip(ATTRIBUTES, totals, strict=True)]
        flags = [F.lit(total).alias(flag) for flag, total in zip(ATTRIBUTES.values(), totals, strict=True)]
        return F.struct(*kept, *flags)

    return F.array(*[cell(totals) for totals in product((False, True), repeat=len(ATTRIBUTES))])


def sales_cube(facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, baskets and customers by month, governorate and category, with all subtotals.

    A total over an attribute leaves it NULL and sets its flag; a NULL without
    the flag is an unknown value.  Baskets and customers are distinct ids.  Each
    id is reduced to its few combinations of attributes before these are
    spread over the cube, so facts aren't multiplied by the subtotals.
    """
    attributes = F.struct(
        year_month_of_key(F.col("date_key")).alias("year_month"),
        "governorate",
        normalized_category(F.col("category")).alias("category"),
    )
    placed = (
        facts.join(dimension(stores, "store_id", ["governorate"]), "store_id", "left")
        .join(dimension(products, "product_id", ["category"]), "product_id", "left")
        .select(attributes.alias("at"), "sale_id", "customer_id", "total_amount", "quantity_sold")
    )
    none = F.lit(None).cast("long")
    sums = (
        placed.groupBy("at")
        .agg(F.sum(F.col("total_amount").cast(MONEY)).alias("revenue"), F.sum(F.col("quantity_sold").cast("long")).alias("units"))
        .select(F.explode(_cells(F.col("at"))).alias("cell"), "revenue", "units", none.alias("sale"), none.alias("customer"))
    )
    ids = F.array(
        F.struct(F.lit(True).alias("is_sale"), F.col("sale_id").alias("id")),
        F.struct(F.lit(False).alias("is_sale"), F.col("customer_id").alias("id")),
    )
    distinct = (
        placed.select("at", F.inline(ids))
        .where(F.col("id").isNotNull())
        .groupBy("is_sale", "id")
        .agg(F.collect_set("at").alias("places"))
        .select("is_sale", F.explode(F.array_distinct(F.flatten(F.transform("places", _cells)))).alias("cell"))
        .groupBy("cell")
        .agg(F.count_if("is_sale").alias("sale"), F.count_if(~F.col("is_sale")).alias("customer"))
        .select("cell", F.lit(None).cast("decimal(38,2)").alias("revenue"), none.alias("units"), "sale", "customer")
    )
    return (
        sums.unionByName(distinct)
        .groupBy("cell")
        .agg(
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("units").alias("units"),
            F.coalesce(F.sum("sale"), F.lit(0)).alias("n_baskets"),
            F.coalesce(F.sum("customer"), F.lit(0)).alias("n_customers"),
        )
        .select("cell.*", "revenue", "units", "n_baskets", "n_customers")
    )


def product_classes(facts: DataFrame) -> DataFrame:
    """Each store's products ranked by revenue, in classes A, B and C, with their last sale.

    A holds the products that begin within the first 80 % of the store's
    revenue, B those up to 95 %, C the rest.  Windows run over one row
    for each product of a store.
    """
    known = facts.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    zero = F.lit(0)
    sold = known.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum("total_amount"), zero).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity_sold").cast("long")), zero).alias("units"),
        F.max("date_key").alias("last_date_key"),
    )
    store = Window.partitionBy("store_id")
    ranked = store.orderBy(F.desc("revenue"), "product_id")
    until = F.sum("revenue").over(ranked.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    total, before = F.col("total"), F.col("until") - F.col("revenue")
    abc = (
        F.when(total <= 0, "C")
        .when(before * 100 < total * 80, "A")
        .when(before * 100 < total * 95, "B")
        .otherwise("C")
    )
    return sold.select(
        "*", F.row_number().over(ranked).alias("rank"), until.alias("until"),
        F.sum("revenue").over(store).cast(MONEY).alias("total"),
    ).select(
        "store_id", "product_id", F.col("revenue").cast("decimal(20,2)").alias("revenue"), "units", "last_date_key", "rank",
        F.when(total > 0, F.col("until").cast("double") / total.cast("double")).alias("cumulative_share"),
        abc.alias("abc_class"),
    )
