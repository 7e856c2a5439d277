"""What republished figures and several route versions do to the trip totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.parsing import normalize_headers, strip_ws


def trip_figures(trip_deliveries: DataFrame) -> DataFrame:
    """Published figures with their first and current value, versions and delivered trips.

    Rows are versions of one figure if they agree in month, line, card type and mode, the last two
    without case and outer white space. A figure's first and current value are those delivered first
    and last, the larger one if several came at once. A row without a line is a figure of its own;
    those of one month, card type and mode are summed into one row, which ``figures`` counts. All
    versions of a figure are combined before rows are shuffled.
    """
    trips = F.coalesce(F.col("trip_count"), F.lit(0.0))
    label = lambda name: F.lower(strip_ws(name)).alias(name)
    rows = trip_deliveries.select("year_month", "line", label("card_type"), label("transport_mode"), "loaded_at",
                                  trips.alias("trips"))
    figures = rows.groupBy("year_month", "line", "card_type", "transport_mode").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("trips").alias("delivered"),
        F.min_by("trips", F.struct("loaded_at", -F.col("trips"))).alias("first"),
        F.max_by("trips", F.struct("loaded_at", "trips")).alias("current"))
    value = lambda known, alone: F.when(F.col("line").isNull(), F.col(alone)).otherwise(known)
    return figures.select("year_month", "transport_mode", value(F.lit(1), "rows").alias("figures"), "delivered",
                          value(F.col("first"), "delivered").alias("first"), value(F.col("current"), "delivered").alias("current"))


def demand_revisions(trip_deliveries: DataFrame) -> DataFrame:
    """Per month, how far the figures moved after their first publication (see ``trip_figures``)."""
    months = trip_figures(trip_deliveries).groupBy("year_month").agg(
        F.sum("figures").alias("figure_count"), F.count_if(F.col("current") != F.col("first")).alias("revised_count"),
        F.sum("first").alias("first_trips"), F.sum("current").alias("current_trips"),
        F.sum("delivered").alias("delivered_trips"))
    first, current = F.col("first_trips"), F.col("current_trips")
    return months.withColumn("revision_pct", F.when(first != 0, 100 * (current - first) / first)).orderBy("year_month")


def operator_demand(trip_deliveries: DataFrame, routes: DataFrame, unmatched: str = C.OPERATOR_UNMATCHED,
                    several: str = C.OPERATOR_SEVERAL) -> DataFrame:
    """Yearly trips and lines of each operator.

    A line belongs to the agency of the routes that bear its name, whatever number of versions
    they have. Lines of several agencies and lines without a route are reported under labels of
    their own. Trips are summed by year and line before the join, so no row is multiplied.
    """
    named = normalize_headers(routes).select(strip_ws("route_short_name").alias("line"), "agency_id")
    agencies = named.where("line is not null and agency_id is not null").groupBy("line").agg(
        F.min("agency_id").alias("agency_id"), (F.min("agency_id") != F.max("agency_id")).alias("several"))
    lines = trip_deliveries.groupBy("year", strip_ws("line").alias("line")).agg(
        F.sum(F.coalesce(F.col("trip_count"), F.lit(0.0))).alias("trips"))
    agency: Column = F.when(F.col("several"), several).otherwise(F.coalesce("agency_id", F.lit(unmatched)))
    return (lines.join(agencies, "line", "left").groupBy("year", agency.alias("agency_id"))
            .agg(F.count("line").alias("line_count"), F.sum("trips").alias("total_trips")).orderBy("year", "agency_id"))


def train_trips_vs_gate_entries(trip_deliveries: DataFrame, current_counts: DataFrame, mode: str = "train") -> DataFrame:
    """Monthly train trips next to the entries counted at station gates.

    ``deviation_pct`` tells how far a month's entries per trip lie from the median month. A month
    that one feed lacks has nulls on that side.
    """
    trips = trip_figures(trip_deliveries).where(F.col("transport_mode") == mode).groupBy("year_month").agg(
        F.sum("current").alias("train_trips"))
    entries = current_counts.groupBy(F.make_date("year", "month", F.lit(1)).alias("year_month")).agg(
        F.sum("total_entries").alias("gate_entries"))
    ratio = F.when(F.col("train_trips") != 0, F.col("gate_entries") / F.col("train_trips"))
    months = trips.join(entries, "year_month", "full").withColumn("entries_per_trip", ratio)
    usual = F.median("entries_per_trip").over(Window.partitionBy(F.lit(1)))  # a row per month, so one task is enough
    deviation = F.when(usual != 0, 100 * (F.col("entries_per_trip") / usual - 1))
    return months.withColumn("deviation_pct", deviation).orderBy("year_month")
