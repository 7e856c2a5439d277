"""Refresh of the fact and dashboard tables after a delivery, one period at a time.

The four tables are partitioned by period: months for trips, years for station flow. Only the
periods that received rows are written anew, each from all of its feed rows. So a refresh that
stops half-way is simply run again, and nothing can be added twice. Tables that the same run has
just written hold nothing of the delivery yet, so they get its rows appended instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.operators import cleaning, demand, star, stations
from transitlens.plans.forecasting import cut_lineage
from transitlens.plans.star import StarSchema, counted_locations
from transitlens.schemas import FACT_STATION_FLOW, FACT_TRIPS, REFRESHED_PERIODS
from transitlens.sources.layers import exists, file_system, run_root, unsorted_partitions


def _write(rows: DataFrame, period: Column, path: str, mode: str = "overwrite", replaced: str = "static") -> None:
    """Write a table partitioned by period; ``replaced`` 'dynamic' replaces just the periods that ``rows`` hold."""
    with unsorted_partitions(rows.sparkSession):
        (rows.withColumn("period", period).write.mode(mode).option("partitionOverwriteMode", replaced)
         .partitionBy("period").parquet(path))


def refresh_fact(rows: DataFrame, period: Column, total: str, columns: list[str], fact: str, dashboard: str,
                 build: Callable[[DataFrame], DataFrame], row_by_row: bool = False) -> list[tuple]:
    """Bring one fact table and the dashboard table built from it up to date.

    ``rows`` are all fact rows, with ``delivered`` true for those since the last run. Tables that
    don't exist yet are first written as the last run left them. ``row_by_row`` says that ``build``
    makes each dashboard row from one fact row alone. Returns one tuple for each period with
    delivered rows: period, and its rows and total before and after.
    """
    spark = rows.sparkSession
    new_fact, new_dashboard = (not exists(spark, f"{path}/_SUCCESS") for path in (fact, dashboard))
    known, aside = rows, f"{fact}_delivery"
    if new_fact:
        _write(rows.where(~F.col("delivered")).select(columns), period, fact)
        rows.where("delivered").write.mode("overwrite").parquet(aside)  # the feed's rows are parsed only once
        delivery = spark.read.parquet(aside)
        known = spark.read.parquet(fact).select(*columns, F.lit(False).alias("delivered")).unionByName(delivery)
    old = ~F.col("delivered")
    value = F.coalesce(F.col(total), F.lit(0.0))
    changed = known.groupBy(period.alias("period")).agg(
        F.count_if(old).alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum(F.when(old, value)), F.lit(0.0)).alias("total_before"), F.sum(value).alias("total_after"),
    ).where("rows_after > rows_before").orderBy("period").collect()  # periods of the analysis at most
    if new_dashboard:
        _write(build(spark.read.parquet(fact).select(columns)), period, dashboard)
    touched = [row["period"] for row in changed]
    if touched:
        if new_fact:
            _write(delivery.select(columns), period, fact, "append")
        else:
            _write(rows.where(period.isin(touched)).select(columns), period, fact, replaced="dynamic")
        if new_fact and new_dashboard and row_by_row:
            _write(build(delivery.select(columns)), period, dashboard, "append")
        else:
            fresh = spark.read.parquet(fact).where(F.col("period").cast("string").isin(touched)).select(columns)
            _write(build(fresh), period, dashboard, replaced="dynamic")
    if new_fact:
        place, files = file_system(spark, aside)
        files.delete(place, True)
    return [tuple(row) for row in changed]


def dashboard_refresh(spark: SparkSession, feeds_dir: str, since: dt.datetime = C.DELIVERY_START,
                      output_dir: str | None = None) -> DataFrame:
    """Refresh both fact tables, the demand overview and the station mart with the rows loaded from ``since`` on.

    Returns the periods that received rows, with their rows and totals before and after. The
    timetable's stops are taken as unchanged.
    """
    root = f"{run_root(spark, feeds_dir, output_dir)}/refreshed"
    schema = StarSchema(spark, feeds_dir)
    loaded = F.col("loaded_at")
    delivered = (loaded.isNotNull() & (loaded >= F.lit(since))).alias("delivered")  # scans can skip row groups by it
    trips = star.fact_trips(schema.trip_deliveries).select(*FACT_TRIPS.names, delivered)
    flow = star.fact_station_flow(cleaning.clean_station_counts(schema.feed("gate_counts"), carry=("loaded_at",)))
    flow = flow.select(*FACT_STATION_FLOW.names, delivered)
    locations = cache(lambda: cut_lineage(stations.station_locations(schema.dim_station)))
    month, year = F.date_format("year_month", "yyyy-MM"), F.col("year").cast("string")
    changes = [("fact_trips", *row) for row in refresh_fact(
        trips, month, "trip_count", FACT_TRIPS.names, f"{root}/fact_trips", f"{root}/demand_overview", demand.demand_overview)]
    changes += [("fact_station_flow", *row) for row in refresh_fact(
        flow, year, "total_flow", FACT_STATION_FLOW.names, f"{root}/fact_station_flow", f"{root}/station_mart",
        lambda rows: stations.station_mart(rows, counted_locations(rows, locations())), row_by_row=True)]
    return spark.createDataFrame(changes, REFRESHED_PERIODS)
