"""Reading the eight raw feeds.

A feed is found under ``feeds_dir`` as ``<name>.parquet`` (file or folder of files) or
``<name>.csv`` / ``<name>`` (headered CSV). Every feed column is read as text under its
header name (trimmed, lower case, '_' for each space); extra columns are kept as text and
absent ones stay absent, so that cleaning can look for other spellings or fail. Nothing is parsed, filtered or deduplicated here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.parsing import normalize_header
from transitlens.schemas import FEED_NAMES, RAW_FEEDS


def _exists_error(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def conform_feed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Feed columns under their normalised header names: declared ones first, typed as declared, then the others."""
    df = df.toDF(*[normalize_header(c) for c in df.columns])
    declared = {f.name for f in schema.fields}
    present = {c: df.schema[c].dataType for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    for c, dtype in present.items():
        if c not in declared:
            keep = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
            cols.append(F.col(f"`{c}`") if keep else F.col(f"`{c}`").cast("string").alias(c))
    return df.select(*cols)


def read_feed(spark: SparkSession, feeds_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw feed by header name with a declared all-text schema.

    Raises FileNotFoundError naming the feed when neither a Parquet nor a CSV copy exists.
    """
    schema = schema if schema is not None else RAW_FEEDS[name]
    base = feeds_dir.rstrip("/")
    try:
        df = spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as exc:
        if not _exists_error(exc):
            raise
        df = None
    if df is None:
        for path in (f"{base}/{name}.csv", f"{base}/{name}"):
            try:
                raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
            except AnalysisException as exc:
                if not _exists_error(exc):
                    raise
                continue
            df = raw
            break
    if df is None:
        raise FileNotFoundError(f"missing raw feed '{name}' under {feeds_dir}")
    return conform_feed(df, schema)


def require_columns(df: DataFrame, feed: str, columns: Iterable[str]) -> DataFrame:
    """The feed itself, or a ValueError that names the feed and its missing columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feed '{feed}' has no column {', '.join(missing)}; it has {df.columns}")
    return df


def read_raw_feeds(spark: SparkSession, feeds_dir: str, names=FEED_NAMES) -> dict[str, DataFrame]:
    """Read the named feeds (default all eight) into a dict of lazy DataFrames."""
    return {n: read_feed(spark, feeds_dir, n) for n in names}


def raw_feed_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed: feed, row_count, column_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "row_count", F.lit(len(df.columns)).cast("long").alias("column_count")
        )
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
