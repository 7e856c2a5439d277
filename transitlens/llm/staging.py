"""Intermediate tables in the folder that all executors share.

Long jobs write what several later steps read, so that a lost executor costs only its own
tasks and nothing is computed twice. The folder is ``spark.checkpoint.dir``; where a session
has none, the library's output folder takes its place, which on a cluster must be shared too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources.layers import output_root


def shared_dir(spark: SparkSession) -> str:
    """The shared scratch folder of the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or output_root(spark)).rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and return the written copy."""
    path = f"{shared_dir(df.sparkSession)}/transitlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """As ``staged``, but dealt into buckets by ``key``: grouping the written copy by it shuffles none of its rows.

    There are at least as many buckets as shuffle partitions, since Spark shuffles a table with fewer.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    writer = df.write.format("parquet").option("compression", "zstd").option("path", f"{shared_dir(spark)}/transitlens-llm/{table}")
    writer.bucketBy(buckets, key).saveAsTable(table)
    written = spark.table(table)
    # Only the name goes; the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {table}")
    return written
