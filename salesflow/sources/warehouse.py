"""Warehouse storage: the five star tables as Parquet folders or over JDBC.

Both stores offer the same three operations (read a table, append rows,
create the declared tables), so the load job does not know which one it
writes to.  Parquet tables keep the declared schema, including each string
column's ``max_length`` metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import WAREHOUSE_TABLES, TableSpec

SPECS = {t.name: t for t in WAREHOUSE_TABLES}


class ParquetWarehouse:
    """Star tables as Parquet folders ``<root>/<table>``, append-only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def read(self, table: str) -> DataFrame:
        """The table; an empty frame with the declared schema if absent."""
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            spec = SPECS.get(table)
            if spec is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], spec.schema)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def create(self, spec: TableSpec) -> None:
        """Declare a table with its schema.

        Appends an empty frame: the folder then exists with the declared
        schema, and calling it on an existing table adds no rows.
        """
        self.spark.createDataFrame([], spec.declared_schema()).write.mode("append").parquet(
            self.path(spec.name)
        )


def range_options(column: str, low: int | None, high: int | None, partitions: int) -> dict[str, str]:
    """Options that read a table in ranges of ``column``; none where there is nothing to split."""
    if low is None or low == high or partitions < 2:
        return {}
    bounds = {"lowerBound": low, "upperBound": high, "numPartitions": partitions}
    return {"partitionColumn": column} | {name: str(value) for name, value in bounds.items()}


def key_statements(spec: TableSpec) -> list[str]:
    """SQL that declares a table's keys.

    The fact key is unique but not primary, as facts without a product are allowed.
    """
    kind = "PRIMARY KEY" if len(spec.key) == 1 else "UNIQUE"
    own = f"ALTER TABLE {spec.name} ADD {kind} ({', '.join(spec.key)})"
    foreign = [f"ADD FOREIGN KEY ({c}) REFERENCES {other} ({c})" for c, other in spec.foreign_keys.items()]
    return [own, *[f"ALTER TABLE {spec.name} {clause}" for clause in foreign]]


@dataclass
class JdbcWarehouse:
    """Star tables in a relational database reached over JDBC.

    ``properties`` carries user, password and driver.  Tables with a whole-number
    column in ``SPLIT_BY`` are read in ``partitions`` ranges between its least and
    greatest value; NULLs belong to the first.
    """

    SPLIT_BY = {"fact_sales": "date_key", "dim_date": "date_key", "dim_products": "product_id"}

    spark: SparkSession
    url: str
    properties: dict[str, str]
    partitions: int = 8

    def _load(self, table: str, options: dict[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        return reader.options(**self.properties, **(options or {})).load()

    def exists(self, table: str) -> bool:
        named = f"(SELECT table_name FROM information_schema.tables WHERE lower(table_name) = '{table}') t"
        return not self._load(named).isEmpty()

    def read(self, table: str) -> DataFrame:
        column = self.SPLIT_BY.get(table)
        if column is None:
            return self._load(table)
        low, high = self._load(f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) b").first()
        return self._load(table, range_options(column, low, high, self.partitions))

    def append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=self.properties)

    def create(self, spec: TableSpec) -> None:
        """Create the table with its keys, unless it exists; string limits become VARCHAR(n)."""
        if self.exists(spec.name):
            return
        types = ", ".join(
            f"{f.name} VARCHAR({f.metadata['max_length']})"
            for f in spec.schema.fields
            if "max_length" in f.metadata
        )
        writer = self.spark.createDataFrame([], spec.schema).write
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(self.url, spec.name, mode="append", properties=self.properties)
        self._execute(key_statements(spec))

    def _execute(self, statements: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        finally:
            connection.close()
