"""Settings for keeping the lake on S3-compatible object storage.

Spark reads and writes any Hadoop URI, so the lake, sinks and checkpoints
can live on ``s3a://`` paths once the session carries these settings (and
the ``hadoop-aws`` jars are on the classpath).  Credentials come from the
caller; none are stored here.
"""

from __future__ import annotations


def s3a_settings(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
) -> dict[str, str]:
    """Spark configuration for an S3-compatible endpoint (such as MinIO).

    Pass each pair to ``SparkSession.builder.config``.  Without keys, the
    default AWS credential chain is used.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return conf
