"""Set-based key checks for tables that Parquet and Spark do not constrain.

A relational warehouse rejects a bad row at insert time; a lake does not.
These checks find the rows a database would have rejected, as DataFrames a
data team can inspect, alert on or repair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesflow.functions.text import key_text, spread_nulls


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in any part or held by more than one row.

    One row per offending key value (NULLs grouped as one value) with
    n_rows and reason 'null_key' or 'duplicate'.  Identical repeated rows
    count as duplicates.  The count is partially aggregated before the
    shuffle, so a hot key costs no more than any other.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    reason = F.when(any_null, F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("duplicate"))
    return (
        counted.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*keys, "n_rows", "reason")
    )


def dimension_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Primary-key violations of several single-key tables, stacked.

    ``tables`` maps a table name to (frame, key column).  key_value is the
    key as text (integers in plain digits), NULL for a NULL key.
    """
    parts = [
        key_violations(df.select(key), [key]).select(
            F.lit(name).alias("table_name"),
            key_text(F.col(key)).alias("key_value"),
            "n_rows",
            "reason",
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphans(facts: DataFrame, fk_dims: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key findings: fact rows whose non-NULL key matches no dimension row.

    ``fk_dims`` maps a fact column to the dimension frame holding that column
    as its key.  Equal findings are grouped per (sale_id, product_id,
    fk_column, fk_value) with n_rows the number of fact rows behind them.
    The facts are read once: each key is flagged by a left join against the
    dimension's distinct keys, and each fact row yields one finding per
    unmatched key.  NULL text keys are spread over the tasks of a join.
    """
    flagged = facts.select("sale_id", "product_id", *[c for c in fk_dims if c != "product_id"])
    for column, dim in fk_dims.items():
        known = dim.select(F.col(column).alias(f"_known_{column}")).dropna().distinct()
        key = F.col(column)
        if facts.schema[column].dataType == StringType():
            key = spread_nulls(column, "sale_id", "product_id")
        same = (key == F.col(f"_known_{column}")) & F.col(column).isNotNull()
        flagged = flagged.join(known, same, "left")
    candidates = [
        F.when(
            F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(),
            F.struct(F.lit(column).alias("fk_column"), key_text(F.col(column)).alias("fk_value")),
        )
        for column in fk_dims
    ]
    found = flagged.select(
        "sale_id",
        "product_id",
        F.explode(F.filter(F.array(*candidates), lambda x: x.isNotNull())).alias("_f"),
    ).select("sale_id", "product_id", "_f.fk_column", "_f.fk_value")
    return found.groupBy("sale_id", "product_id", "fk_column", "fk_value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
