"""Gate counts as they stand now: late, restated and repeated deliveries never count twice.

The functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.parsing import parse_number
from transitlens.operators.cleaning import STATION_COUNT_HEADERS, clean_station_counts

COUNT_KEY = ("year", "month", "station_id", "gate", "day_type")
COUNTS = tuple(STATION_COUNT_HEADERS)


def deliveries(raw: DataFrame) -> DataFrame:
    """Every delivered row of the period with clean counts and a whole month number (null if unreadable).

    ``month_text`` keeps the month as delivered; gate and day type stay exactly as written.
    """
    rows = clean_station_counts(raw, carry=("month", "gate", "day_type", "loaded_at"))
    number = parse_number("month")
    whole = F.when(number.between(1, 12) & (number == F.floor(number)), number.cast("int"))
    return rows.select("year", whole.alias("month"), F.col("month").alias("month_text"), "station_id", "station_name",
                       "gate", "day_type", *COUNTS, "loaded_at")


def _unmatched() -> Column:
    """Whether a part of the key is missing. The name stands for its slug, which costs more to work out."""
    missing = F.lit(False)
    for name in COUNT_KEY:
        missing = missing | F.col("station_name" if name == "station_id" else name).isNull()
    return missing


def matched(rows: DataFrame) -> DataFrame:
    """Deliveries that name their station, gate, month and day type."""
    return rows.where(~_unmatched())


def unmatched(rows: DataFrame) -> DataFrame:
    """Deliveries that lack a part of the key and so can't replace or be replaced."""
    return rows.where(_unmatched())


def latest_counts(rows: DataFrame, deliveries: Column, beside: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the counts delivered last and the aggregate ``deliveries``.

    Columns named in ``beside`` follow from the key. Rows that already lie by them stay in their
    tasks. Of rows delivered at the same time the one with the larger counts wins, so the order of
    arrival never matters.
    """
    latest = F.max(F.struct("loaded_at", *COUNTS)).alias("latest")
    grouped = rows.groupBy(*COUNT_KEY, *beside).agg(latest, deliveries.alias("delivery_count"))
    return grouped.select(*COUNT_KEY, *[f"latest.{c}" for c in COUNTS], "latest.loaded_at", "delivery_count")


def current_counts(rows: DataFrame, beside: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the counts delivered last and the number of deliveries."""
    return latest_counts(matched(rows), F.count(F.lit(1)), beside)


def monthly_station_flow(current: DataFrame) -> DataFrame:
    """Entries plus exits of every station and month, over all its gates and day types."""
    month = F.make_date("year", "month", F.lit(1)).alias("year_month")
    return current.groupBy(month, "station_id").agg(F.sum(F.col("total_entries") + F.col("total_exits")).alias("flow"))


def station_flow_anomalies(monthly_flow: DataFrame, months: int = 12, limit: float = 3.0) -> DataFrame:
    """Months whose flow lies more than ``limit`` standard deviations from the station's usual flow.

    Usual is the mean of the ``months`` previous months present, and the deviation is their sample
    standard deviation. Only earlier months are looked at, so a verdict never changes later. After
    constant months any difference is reported, with a null ``deviation``.
    """
    past = Window.partitionBy("station_id").orderBy("year_month").rowsBetween(-months, -1)
    flow = F.col("flow")
    judged = monthly_flow.select(
        "station_id", "year_month", "flow", F.count("flow").over(past).alias("n"), F.avg("flow").over(past).alias("mean"),
        F.min("flow").over(past).alias("lowest"), F.max("flow").over(past).alias("highest"),
        F.stddev_samp("flow").over(past).alias("spread"),
    ).where(F.col("n") == months)
    constant = F.col("lowest") == F.col("highest")
    usual = F.when(constant, F.col("lowest")).otherwise(F.col("mean"))
    spread = F.when(constant, F.lit(0.0)).otherwise(F.col("spread"))
    return judged.where(F.abs(flow - usual) > limit * spread).select(
        "station_id", "year_month", "flow", usual.alias("usual_flow"),
        F.when(spread > 0, (flow - usual) / spread).alias("deviation"))
