"""Streaming jobs that keep aggregate tables current while feed rows arrive.

The raw feed is read with Structured Streaming's file source, cleaned by the same
operators as the batch jobs and aggregated in Spark's state store. Each micro-batch
replaces the output table with the complete aggregate, so the sink is idempotent: a
query stopped between a write and its commit rewrites the same content on restart, and
the checkpoint makes every source file count exactly once. Late or republished rows are
added like any other row; nothing is dropped for arriving late.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import cleaning, star
from transitlens.schemas import RAW_FEEDS
from transitlens.sources.feeds import conform_feed, require_columns
from transitlens.sources.layers import run_root

EVERY_FILE = "36500d"


def read_feed_stream(spark: SparkSession, feeds_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream of appended Parquet files, under its own headers and with the declared types.

    The feed may be a folder that receives new files or a single file. The file source
    needs a folder or a glob, so the path is given as a glob that matches exactly the
    feed's own name ('trip_counts.parque[t]'), which covers both cases.
    """
    pattern = f"{feeds_dir.rstrip('/')}/{name}.parque[t]"
    # Without an age limit of its own, the source skips files a week older than the newest one.
    present = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(present).option("maxFileAge", EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_feed(reader.parquet(pattern), RAW_FEEDS[name])


def checkpoint_location(spark: SparkSession, root: str, query: str) -> str:
    """State of one query over one feeds folder; ``root`` tells the folders apart."""
    shared = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if shared:
        return f"{shared.rstrip('/')}/{root.split('/')[-1]}-{hashlib.sha1(root.encode()).hexdigest()[:10]}/{query}"
    return f"{root}/streams/_checkpoints/{query}"


def run_complete_aggregate(spark: SparkSession, aggregate: DataFrame, query: str, output: str,
                           checkpoint: str) -> None:
    """Run a streaming aggregate over all available input, replacing ``output`` each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    handle = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(query)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    handle.awaitTermination()


def _stream_job(spark: SparkSession, feeds_dir: str, feed: str, query: str,
                build: Callable[[DataFrame], DataFrame], output_dir: str | None) -> DataFrame:
    root = run_root(spark, feeds_dir, output_dir)
    output = f"{root}/streams/{query}"
    aggregate = build(read_feed_stream(spark, feeds_dir, feed))
    run_complete_aggregate(spark, aggregate, query, output, checkpoint_location(spark, root, query))
    return spark.read.parquet(output)


def monthly_trend_aggregate(trip_rows: DataFrame) -> DataFrame:
    """Streaming monthly demand trend over raw trip rows (cleaned as in the batch fact)."""
    trip_rows = require_columns(trip_rows, "trip_counts", cleaning.TRIP_COLUMNS)
    fact = star.fact_trips(cleaning.clean_trips(trip_rows))
    return fact.groupBy("year", "month", "month_name").agg(F.sum("trip_count").alias("total_trips"))


def station_totals_aggregate(gate_rows: DataFrame) -> DataFrame:
    """Streaming yearly totals per station slug over raw gate-count rows."""
    flow = cleaning.clean_station_counts(gate_rows)
    return flow.groupBy("year", "station_id").agg(
        F.sum("total_entries").alias("total_entries"),
        F.sum("total_exits").alias("total_exits"),
        F.sum("total_flow").alias("total_flow"),
        F.count(F.lit(1)).alias("row_count"),
    )


def monthly_demand_stream(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep the monthly demand trend current from the trips feed read as a stream."""
    out = _stream_job(spark, feeds_dir, "trip_counts", "monthly_demand_stream", monthly_trend_aggregate, output_dir)
    return out.orderBy("year", "month")


def station_flow_stream_totals(spark: SparkSession, feeds_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep yearly entries, exits and flow per station slug current from the gate counts read as a stream."""
    out = _stream_job(spark, feeds_dir, "gate_counts", "station_flow_stream_totals", station_totals_aggregate,
                      output_dir)
    return out.orderBy("year", F.asc_nulls_last("station_id"))
