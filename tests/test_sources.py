"""Connector mappings that can be checked without a broker or object store,
and the serving table's versioning."""

from __future__ import annotations

import datetime as dt
import tempfile

from salesflow.sources.object_store import s3a_settings
from salesflow.schemas import DIM_DATE, FACT_SALES
from salesflow.sources.warehouse import key_statements, range_options
from salesflow.sources.topic import TOPIC_COLUMNS, _normalize, spread


def test_kafka_columns_are_renamed(spark):
    # A frame shaped like Spark's Kafka source output; the values are made up.
    kafka = spark.createDataFrame(
        [(b"k", b"{}", "pos_transactions", 3, 42, dt.datetime(2025, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int",
    )
    out = _normalize(kafka, "kafka")
    assert out.columns == TOPIC_COLUMNS
    row = out.first()
    assert (row["topic_partition"], row["topic_offset"], row["value"]) == (3, 42, bytearray(b"{}"))


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4).rdd.getNumPartitions() == 6


def test_s3a_settings():
    conf = s3a_settings("http://minio:9000", "user", "secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://minio:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "spark.hadoop.fs.s3a.access.key" in s3a_settings("http://x", "a", "b")
    assert "spark.hadoop.fs.s3a.access.key" not in s3a_settings("http://x")


def test_database_tables_are_read_in_ranges_of_their_own_bounds():
    options = range_options("date_key", 20250101, 20251231, 8)
    assert options == {"partitionColumn": "date_key", "lowerBound": "20250101", "upperBound": "20251231", "numPartitions": "8"}
    # An empty table has no bounds, and one value needs no ranges.
    assert range_options("date_key", None, None, 8) == range_options("date_key", 7, 7, 8) == {}


def test_key_statements_declare_primary_and_foreign_keys():
    assert key_statements(DIM_DATE) == ["ALTER TABLE dim_date ADD PRIMARY KEY (date_key)"]
    assert key_statements(FACT_SALES) == [
        "ALTER TABLE fact_sales ADD UNIQUE (sale_id, product_id)",
        "ALTER TABLE fact_sales ADD FOREIGN KEY (date_key) REFERENCES dim_date (date_key)",
        "ALTER TABLE fact_sales ADD FOREIGN KEY (store_id) REFERENCES dim_stores (store_id)",
        "ALTER TABLE fact_sales ADD FOREIGN KEY (product_id) REFERENCES dim_products (product_id)",
        "ALTER TABLE fact_sales ADD FOREIGN KEY (customer_id) REFERENCES dim_customers (customer_id)",
    ]
