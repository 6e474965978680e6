"""Session helpers shared by every job.

All event times in this system are UTC.  Jobs pin the session time zone so
that date extraction (``to_date``, ``hour``, window alignment) is done in UTC
regardless of how the cluster is configured.

Intermediate results and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir`` or, where that is unset, under the
session's warehouse folder, which Spark also expects all executors to share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data: the checkpoint folder, else the warehouse."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/salesflow/{name}-{uuid.uuid4().hex[:12]}"
