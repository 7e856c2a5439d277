"""Writing and loading the processed, final, report, model and dashboard layers.

Outputs go under one root folder. Unless the caller names it, the root is the session
setting ``spark.transitlens.outputDir``, else a ``transitlens`` folder inside the shared
``spark.checkpoint.dir``, else inside the SQL warehouse. Every write replaces the table
folder it owns, so rerunning a stopped job leaves identical content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.schemas import STAR_TABLES, conform

OUTPUT_DIR_CONF = "spark.transitlens.outputDir"

# Headered CSV that keeps text exactly: no trimming on either side, an empty string
# written as "" and read back as empty, a missing value written as nothing and read as null.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "multiLine": "true",
}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root folder of all written layers (see module docstring for the lookup order)."""
    if output_dir:
        return output_dir.rstrip("/")
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    shared = _conf(spark, "spark.checkpoint.dir")
    if shared:
        return shared.rstrip("/") + "/transitlens"
    warehouse = _conf(spark, "spark.sql.warehouse.dir").rstrip("/")
    master = spark.sparkContext.master
    if warehouse.startswith(("file:", "/")) and (not master.startswith("local") or "cluster" in master):
        raise ValueError(f"the warehouse {warehouse} may be a folder of one machine; set {OUTPUT_DIR_CONF} "
                         "or spark.checkpoint.dir to a folder that all executors share")
    return warehouse + "/transitlens"


def run_root(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> str:
    """Output folder for one feeds folder, so runs over different inputs never mix."""
    if output_dir:
        return output_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", feeds_dir.rstrip("/").split("/")[-1]) or "feeds"
    digest = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{tail}-{digest}"


def file_system(spark: SparkSession, path: str):
    """A path and its file system, wherever it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in Spark's storage."""
    place, files = file_system(spark, path)
    return files.exists(place)


# Partitions that a task writes side by side; beyond them it sorts the rest of its rows.
OPEN_PARTITIONS = 100


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting each task's rows by partition first.

    The sort holds all rows of a task in memory. Tables with a few dozen partitions do without
    it: a task keeps one file open for each.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df`` (conformed to ``schema`` when given)."""
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Load a written table with its declared schema; FileNotFoundError names a missing table.

    ``fmt`` is 'parquet' or 'csv' (headered); CSV values are read under the declared types,
    so dates come back as dates without inference.
    """
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            return reader.options(**_CSV_OPTIONS).csv(path)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"missing table '{name or path}' at {path}") from None
        raise


def load_star_schema(spark: SparkSession, final_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load the six final tables with declared types (dates as dates, no inference)."""
    return {n: read_table(spark, f"{final_dir}/{n}", s, n, fmt) for n, s in STAR_TABLES.items()}


def table_listing(spark: SparkSession, tables: dict[str, DataFrame], name_col: str = "table_name",
                  with_columns: bool = True) -> DataFrame:
    """One row per table: name, row_count and (optionally) column_count, counted by Spark."""
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias(name_col), F.col("row_count")]
        if with_columns:
            cols.append(F.lit(len(df.columns)).cast("long").alias("column_count"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
