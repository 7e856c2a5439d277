"""A live table of current gate counts, kept up to date while deliveries arrive.

The written table is the only state: it holds the latest row and the number of deliveries of
every key, so no memory has to hold all keys. A micro-batch is reduced to one row per key and
merged with the months that it touches; only these are rewritten.

A batch is merged in two steps: the new content of its months is written aside first and then
takes the place of the old, and the batch is noted as merged. If a run stops in between, the
restarted batch finds the finished copy and puts it in place again; a batch noted as merged is
skipped. So a restart neither loses nor double-counts a delivery. The notes belong to the stream's
checkpoint: to start over, remove the table, its notes and the checkpoint together.

A batch that finds the table empty has nothing to merge with and is written straight into it. It is
noted as begun before that, so that a restart replaces whatever the stopped run had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import gate_counts
from transitlens.schemas import CURRENT_GATE_COUNTS, RAW_FEEDS
from transitlens.sources.feeds import require_columns
from transitlens.sources.layers import exists, file_system, run_root, unsorted_partitions
from transitlens.streaming.totals import checkpoint_location, read_feed_stream

MONTH = ["year", "month"]
FILES_A_MONTH = 8


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_GATE_COUNTS).parquet(path).select(*CURRENT_GATE_COUNTS.names)


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows dealt by month and ``part``, so that a month is reduced and written by a few tasks."""
    part = F.pmod(F.hash("station_id"), F.lit(FILES_A_MONTH))
    return rows.withColumn("part", part).repartition(*MONTH, "part")


def _write(rows: DataFrame, path: str) -> None:
    """Write rows by month, replacing just the months that they hold."""
    with unsorted_partitions(rows.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*MONTH).parquet(path))


def _note(spark: SparkSession, path: str) -> None:
    place, files = file_system(spark, path)
    files.create(place).close()


def merge_changes(changed: DataFrame, batch_id: int, table: str) -> None:
    """Merge one batch, reduced to a row per key, into the table."""
    spark = changed.sparkSession
    aside, changes, begun, merged = (f"{table}_pending/{batch_id}{part}" for part in ("", "_changes", "_begun", "_merged"))
    if exists(spark, merged):
        return
    own, made = not exists(spark, f"{aside}/_SUCCESS"), [aside]
    if own and (exists(spark, begun) or _read(spark, table).isEmpty()):
        _note(spark, begun)
        _write(changed, table)
        _note(spark, merged)
        return
    if own:
        changed.write.mode("overwrite").parquet(changes)  # a batch should be computed only once
        made.append(changes)
        changed = _read(spark, changes)
        number = F.col("year") * 12 + F.col("month")
        months = [row[0] for row in changed.select(number).distinct().collect()]  # months of the analysis period
        rows = _read(spark, table).where(number.isin(months)).unionByName(changed)
        merged_rows = gate_counts.latest_counts(_dealt(rows), F.sum("delivery_count"), ("part",))
        with unsorted_partitions(spark):
            merged_rows.write.mode("overwrite").partitionBy(*MONTH).parquet(aside)
    _write(_read(spark, aside), table)
    _note(spark, merged)
    if own:
        for path in made:
            place, files = file_system(spark, path)
            files.delete(place, True)


def current_gate_counts(spark: SparkSession, feeds_dir: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all deliveries that have arrived since the last run and return the current table.

    Rows without a readable month, station, gate or day type go to ``unmatched_gate_counts`` beside it.
    """
    root = run_root(spark, feeds_dir, output_dir)
    table, aside = f"{root}/streams/current_gate_counts", f"{root}/streams/unmatched_gate_counts"
    if not exists(spark, table):
        spark.createDataFrame([], CURRENT_GATE_COUNTS).write.mode("ignore").parquet(table)
    feed = read_feed_stream(spark, feeds_dir, "gate_counts", max_files_per_trigger)
    rows = gate_counts.deliveries(require_columns(feed, "gate_counts", RAW_FEEDS["gate_counts"].names))
    changes = gate_counts.matched(rows).writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: merge_changes(gate_counts.current_counts(_dealt(batch), ("part",)), batch_id, table))
    quarantine = gate_counts.unmatched(rows).writeStream.outputMode("append").format("parquet").option("path", aside)
    running = [
        stream.option("checkpointLocation", checkpoint_location(spark, root, name)).trigger(availableNow=True).start()
        for name, stream in (("current_gate_counts", changes), ("unmatched_gate_counts", quarantine))
    ]
    for query in running:
        query.awaitTermination()
    return _read(spark, table)
