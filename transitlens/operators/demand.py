"""Demand reports over the monthly trips fact.

All aggregates follow SQL rules unless a docstring says otherwise: a null group key forms
its own group and a group whose counts are all null sums to null. Averages are taken over
fact rows (month x card x line), not over monthly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import canonical_mode, guarded_ratio

_TRIPS = "trip_count"


def monthly_demand_trend(fact_trips: DataFrame) -> DataFrame:
    """Total trips per calendar month, in time order."""
    return (
        fact_trips.groupBy("year", "month", "month_name")
        .agg(F.sum(_TRIPS).alias("total_trips"))
        .orderBy("year", "month")
    )


def _label_demand(fact_trips: DataFrame, label: str) -> DataFrame:
    return (
        fact_trips.groupBy(label)
        .agg(F.sum(_TRIPS).alias("total_trips"), F.avg(_TRIPS).alias("avg_monthly_trips"))
        .orderBy(F.desc_nulls_last("total_trips"), F.asc_nulls_last(label))
    )


def transport_mode_demand(fact_trips: DataFrame) -> DataFrame:
    """Total and per-row average trips per raw mode label, largest total first."""
    return _label_demand(fact_trips, "transport_mode")


def card_type_demand(fact_trips: DataFrame) -> DataFrame:
    """Total and per-row average trips per raw card type, largest total first."""
    return _label_demand(fact_trips, "card_type")


def canonical_mode_demand(fact_trips: DataFrame) -> DataFrame:
    """Total and per-row average trips per standard mode, labels matched case-insensitively."""
    return (
        fact_trips.select(canonical_mode("transport_mode").alias("transport_mode"), "trip_count")
        .groupBy("transport_mode")
        .agg(F.sum(_TRIPS).alias("total_trips"), F.avg(_TRIPS).alias("avg_monthly_trips"))
        .orderBy(F.desc_nulls_last("total_trips"), "transport_mode")
    )


def yearly_mode_demand(fact_trips: DataFrame) -> DataFrame:
    """Total trips per year and raw mode label; by year, then largest total."""
    return (
        fact_trips.groupBy("year", "transport_mode")
        .agg(F.sum(_TRIPS).alias("total_trips"))
        .orderBy("year", F.desc_nulls_last("total_trips"), F.asc_nulls_last("transport_mode"))
    )


def monthly_seasonality(fact_trips: DataFrame) -> DataFrame:
    """Per-row average trips per calendar month and raw mode across all years."""
    return (
        fact_trips.groupBy("month", "month_name", "transport_mode")
        .agg(F.avg(_TRIPS).alias("avg_monthly_trips"))
        .orderBy(F.asc_nulls_last("transport_mode"), "month")
    )


def yearly_demand(fact_trips: DataFrame) -> DataFrame:
    """Total trips per year, nulls counted as 0."""
    return (
        fact_trips.groupBy("year")
        .agg(F.coalesce(F.sum(_TRIPS), F.lit(0.0)).alias("trip_count"))
        .orderBy("year")
    )


def yearly_mode_pivot(fact_trips: DataFrame) -> DataFrame:
    """One row per year and one column per raw mode label, gaps filled with 0.

    Rows without a mode label have no column to go to and are left out. The distinct labels
    are a short list. Where labels differ only in case ('Bus', 'bus'), the later ones in
    binary order get a number ('bus_2'), since a table can't hold both names.
    """
    labelled = fact_trips.where(F.col("transport_mode").isNotNull())
    labels = [row[0] for row in labelled.select("transport_mode").distinct().orderBy("transport_mode").collect()]
    names = ["year"]
    for label in labels:
        taken, name, n = {x.lower() for x in names}, label, 2
        while name.lower() in taken:
            name, n = f"{label}_{n}", n + 1
        names.append(name)
    wide = labelled.groupBy("year").pivot("transport_mode", labels).agg(F.coalesce(F.sum(_TRIPS), F.lit(0.0)))
    return wide.toDF(*names).na.fill(0.0).orderBy("year")


def yoy_mode_demand(fact_trips: DataFrame) -> DataFrame:
    """Year-to-date comparable trips per standard mode, with previous-year change and growth.

    The cutoff is the latest month of the latest year, found over every row ('Other'
    included); every year keeps only months up to it. The previous year is the nearest
    earlier year present for the mode. 'Other' rows are removed last.
    """
    monthly = (
        fact_trips.select("year", "month", canonical_mode("transport_mode").alias("transport_mode"), "trip_count")
        .groupBy("year", "month", "transport_mode")
        .agg(F.sum(_TRIPS).alias("trips"))
    )
    # One row per month and standard mode is left, few enough for a window over all of them.
    latest = F.max(F.struct("year", "month")).over(Window.partitionBy())
    totals = (
        monthly.withColumn("latest", latest)
        .where(F.col("month") <= F.col("latest.month"))
        .groupBy("year", "transport_mode")
        .agg(F.sum("trips").alias("total_trips"))
    )
    prev = F.lag("total_trips").over(Window.partitionBy("transport_mode").orderBy("year"))
    with_prev = totals.withColumn("previous_year_trips", prev)
    change = F.col("total_trips") - F.col("previous_year_trips")
    return (
        with_prev.select(
            "year",
            "transport_mode",
            "total_trips",
            "previous_year_trips",
            change.alias("yoy_change"),
            guarded_ratio(change * 100.0, F.col("previous_year_trips"), "nonzero", None).alias("yoy_growth_pct"),
        )
        .where(F.col("transport_mode") != "Other")
        .orderBy("year", "transport_mode")
    )


def demand_overview(fact_trips: DataFrame) -> DataFrame:
    """Trips per month and raw mode with the month's total over all modes and each mode's share.

    Rows with a null month or mode are left out and null counts add 0. The share is 0
    unless the month's total is positive. Months are aggregated before the window, so the
    window only sees one row per month and mode.
    """
    keys = ["year_month", "year", "month", "month_name", "transport_mode"]
    per_mode = (
        fact_trips.where(F.col("year_month").isNotNull() & F.col("transport_mode").isNotNull())
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(_TRIPS), F.lit(0.0)).alias("total_trips"))
    )
    month_total = F.sum("total_trips").over(Window.partitionBy("year_month"))
    return (
        per_mode.withColumn("monthly_total_trips", month_total)
        .withColumn("mode_share", guarded_ratio("total_trips", "monthly_total_trips", "positive", 0.0))
        .orderBy("year_month", "transport_mode")
    )


def monthly_holidays(dim_date: DataFrame) -> DataFrame:
    """Calendar days and distinct public-holiday days per month of the calendar.

    The calendar repeats a day once per holiday of that day, so days are counted
    distinctly. Its size is fixed by the date range, not by the data volume.
    """
    return dim_date.groupBy("year", "month").agg(
        F.count_distinct("date").alias("calendar_days"),
        F.count_distinct(F.when(F.col("is_holiday"), F.col("date"))).alias("holiday_days"),
    )


def holiday_month_demand(fact_trips: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly trips per raw mode with the month's number of public-holiday days.

    Trips are summed per month and mode first; the per-month calendar (one row per month
    of the period) is then broadcast onto that. Months outside the calendar get null day
    counts. Average daily trips divide by the calendar days of the month.
    """
    trips = fact_trips.groupBy("month_id", "year", "month", "month_name", "transport_mode").agg(
        F.sum(_TRIPS).alias("total_trips")
    )
    joined = trips.join(F.broadcast(monthly_holidays(dim_date)), ["year", "month"], "left")
    return joined.select(
        "month_id", "year", "month", "month_name", "transport_mode", "total_trips",
        "holiday_days", "calendar_days",
        guarded_ratio("total_trips", "calendar_days", "positive", None).alias("avg_daily_trips"),
    ).orderBy("year", "month", F.asc_nulls_last("transport_mode"))


def canonical_mode_share_trend(fact_trips: DataFrame) -> DataFrame:
    """Each standard mode's trips per year and its share of the year's trips.

    Modes are matched without regard to case into the five standard modes plus 'Other'.
    Trips are summed per year and mode first, so the share window runs over at most six
    rows per year. The share is null when the year's total is not positive.
    """
    totals = (
        fact_trips.select("year", canonical_mode("transport_mode").alias("transport_mode"), _TRIPS)
        .groupBy("year", "transport_mode")
        .agg(F.sum(_TRIPS).alias("total_trips"))
    )
    year_total = F.sum("total_trips").over(Window.partitionBy("year"))
    return (
        totals.withColumn("year_total_trips", year_total)
        .withColumn("mode_share_pct", guarded_ratio(F.col("total_trips") * 100.0, "year_total_trips", "positive", None))
        .orderBy(F.asc_nulls_last("year"), "transport_mode")
    )


def seasonally_adjusted_demand(fact_trips: DataFrame) -> DataFrame:
    """Monthly trips of every standard mode split into trend and season.

    The trend is a centred twelve-month mean, with half weight for the two outer months, and needs
    a row in all thirteen. A calendar month's factor is its mean ratio to the trend, scaled so that the
    twelve factors of a mode average 1; a mode that lacks one of them has none.
    """
    months = fact_trips.groupBy("year_month", canonical_mode("transport_mode").alias("transport_mode")).agg(
        F.sum(F.coalesce(_TRIPS, F.lit(0.0))).alias("total_trips"))
    number = F.year("year_month") * 12 + F.month("year_month")
    near = Window.partitionBy("transport_mode").orderBy("number").rangeBetween(-6, 6)
    outer = [F.sum("total_trips").over(near.rangeBetween(i, i)) for i in (-6, 6)]
    trend = F.when(F.count("total_trips").over(near) == 13, (F.sum("total_trips").over(near) - (outer[0] + outer[1]) / 2) / 12)
    months = months.withColumn("number", number).withColumn("trend_trips", trend).withColumn("month", F.month("year_month"))
    ratio = F.when(F.col("trend_trips") > 0, F.col("total_trips") / F.col("trend_trips"))
    factors = months.groupBy("transport_mode", "month").agg(F.avg(ratio).alias("ratio"))
    mode = Window.partitionBy("transport_mode")
    whole = (F.count("ratio").over(mode) == 12) & (F.avg("ratio").over(mode) > 0)
    factors = factors.select("transport_mode", "month",
                             F.when(whole, F.col("ratio") / F.avg("ratio").over(mode)).alias("seasonal_factor"))
    adjusted = F.when(F.col("seasonal_factor") != 0, F.col("total_trips") / F.col("seasonal_factor"))
    return months.join(factors, ["transport_mode", "month"]).select(
        "year_month", "transport_mode", "total_trips", "trend_trips", "seasonal_factor",
        adjusted.alias("adjusted_trips")).orderBy("year_month", "transport_mode")
