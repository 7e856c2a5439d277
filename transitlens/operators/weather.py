"""Weather features, demand-weather joins, weather statistics and holiday counts.

Monthly weather has one row per month of the analysis period, so its size is bounded by
the calendar, not by the data volume; joins against it are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import rainfall_month_category
from transitlens.functions.parsing import month_key_from_parts

_MEASURES = ["avg_rainfall_mm", "total_rainfall_mm", "rainy_days", "avg_max_temp", "avg_min_temp"]


def _weather_aggs():
    return [
        F.avg("rainfall_mm").alias("avg_rainfall_mm"),
        F.sum("rainfall_mm").alias("total_rainfall_mm"),
        F.count_if(F.col("is_rainy")).alias("rainy_days"),
        F.avg("max_temp").alias("avg_max_temp"),
        F.avg("min_temp").alias("avg_min_temp"),
    ]


def monthly_weather(dim_weather: DataFrame) -> DataFrame:
    """Mean and total rainfall, rainy days and mean temperatures per month (repeated days count per row)."""
    return (
        dim_weather.select(F.year("date").alias("year"), F.month("date").alias("month"), "*")
        .groupBy("year", "month")
        .agg(*_weather_aggs())
        .select("year", "month", month_key_from_parts("year", "month").alias("month_id"), *_MEASURES)
        .orderBy("year", "month")
    )


def demand_with_weather(monthly_trend: DataFrame, monthly: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly total trips with that month's weather; months without weather get nulls.

    ``ordered=False`` skips the final time ordering, for callers that aggregate further.
    """
    trend = monthly_trend.withColumn("month_id", month_key_from_parts("year", "month"))
    joined = trend.join(F.broadcast(monthly), ["year", "month", "month_id"], "left")
    out = joined.select("year", "month", "month_name", "total_trips", "month_id", *_MEASURES)
    return out.orderBy("year", "month") if ordered else out


def monthly_demand_weather(fact_trips: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Monthly trips joined to every daily weather row of the month, with the join's inflation.

    Equal to joining each fact row to each weather row of its month and aggregating, but
    computed without the fan-out: with n fact rows and d weather rows in a month, trips are
    multiplied by max(d, 1), rainfall sums and rainy days by n, and means are unchanged.
    """
    facts = fact_trips.groupBy("year", "month", "month_name").agg(
        F.sum("trip_count").alias("trips"), F.count(F.lit(1)).alias("n")
    )
    days = (
        dim_weather.select(F.year("date").alias("year"), F.month("date").alias("month"), "*")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("d"), *_weather_aggs())
    )
    j = facts.join(F.broadcast(days), ["year", "month"], "left")
    d = F.coalesce(F.col("d"), F.lit(0))
    return j.select(
        "year",
        "month",
        "month_name",
        month_key_from_parts("year", "month").alias("month_id"),
        (F.col("trips") * F.greatest(d, F.lit(1))).alias("total_trips"),
        "avg_rainfall_mm",
        (F.col("total_rainfall_mm") * F.col("n")).alias("total_rainfall_mm"),
        F.coalesce(F.col("rainy_days") * F.col("n"), F.lit(0)).cast("long").alias("rainy_days"),
        "avg_max_temp",
        "avg_min_temp",
    ).orderBy("year", "month")


def weather_demand_relationship(fact_trips: DataFrame, monthly: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly trips per raw mode with the month's weather and a rainfall category.

    ``ordered=False`` skips the final ordering, for callers that aggregate further: a sort
    under an aggregate of doubles is kept by the optimizer and costs a range shuffle.
    """
    trips = fact_trips.groupBy("month_id", "year", "month", "month_name", "transport_mode").agg(
        F.sum("trip_count").alias("total_trips")
    )
    j = trips.join(F.broadcast(monthly.select("month_id", *_MEASURES)), "month_id", "left")
    out = j.select(
        "month_id",
        "year",
        "month",
        "month_name",
        "transport_mode",
        "total_trips",
        *_MEASURES,
        rainfall_month_category("rainy_days").alias("rainfall_month_category"),
    )
    return out.orderBy("year", "month", F.asc_nulls_last("transport_mode")) if ordered else out


def weather_demand_correlation(demand_weather: DataFrame, target: str = "total_trips") -> DataFrame:
    """Pearson correlation and least-squares line of monthly trips against each weather measure.

    One aggregate over the monthly demand-with-weather table gives, per measure, the
    number of months where both values are present, the correlation, and the slope and
    intercept of ``trips = intercept + slope * measure``; months missing either value are
    left out of that measure only. A measure (or demand) without variation has no
    correlation or line (null). The strongest relationship (largest absolute correlation)
    comes first.
    """
    aggs = []
    for m in _MEASURES:
        # Only months where both values are present count, for every moment.
        x = F.when(F.col(target).isNotNull(), F.col(m).cast("double"))
        y = F.when(F.col(m).isNotNull(), F.col(target).cast("double"))
        cov, var_x, var_y = F.covar_pop(y, x), F.var_pop(x), F.var_pop(y)
        slope = F.try_divide(cov, var_x)
        aggs += [
            F.count(x).alias(f"{m}__months"),
            F.try_divide(cov, F.sqrt(var_x * var_y)).alias(f"{m}__corr"),
            slope.alias(f"{m}__slope"),
            (F.avg(y) - slope * F.avg(x)).alias(f"{m}__intercept"),
        ]
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("weather_feature"),
            F.col(f"{m}__months").cast("long").alias("months"),
            F.col(f"{m}__corr").alias("correlation"),
            F.col(f"{m}__slope").alias("slope"),
            F.col(f"{m}__intercept").alias("intercept"),
        )
        for m in _MEASURES
    ]))
    return (
        demand_weather.agg(*aggs)
        .select(rows.alias("r"))
        .select("r.*")
        .orderBy(F.desc_nulls_last(F.abs("correlation")), "weather_feature")
    )


def weather_numeric_summary(clean_weather: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per weather measure.

    Exact quartiles buffer a measure's values in one aggregate; daily weather is bounded
    by the number of days in the period, so the buffer is too.
    """
    def summary(measure: str) -> Column:
        value = F.col(measure)
        quartiles = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        return F.struct(
            F.lit(measure).alias("measure"), F.count(value).alias("count"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"), F.min(value).alias("min"), quartiles[0].alias("p25"),
            quartiles[1].alias("p50"), quartiles[2].alias("p75"), F.max(value).alias("max"),
        )

    # One aggregate without groups gives its row, and so all measures, also for an empty table.
    measures = clean_weather.agg(F.array(*map(summary, ("rainfall_mm", "max_temp", "min_temp"))).alias("m"))
    return measures.select(F.inline("m"))


def holidays_per_year(clean_holidays: DataFrame) -> DataFrame:
    """Holiday rows per year (a date with two names counts twice)."""
    return (
        clean_holidays.groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("holiday_count"))
        .orderBy("year")
    )


def rainfall_category_demand(relationship: DataFrame) -> DataFrame:
    """Average monthly trips per raw mode within each rainfall month category.

    Reads the month x mode rows of ``weather_demand_relationship`` (one row per month and
    mode, so already summed), and per category and mode gives the number of months, the
    total and the average monthly trips. Categories run from wet to dry: high, moderate,
    then low rainfall (which also holds months without weather).
    """
    category = F.col("rainfall_month_category")
    order = F.when(category == "High Rainfall Month", 0).when(category == "Moderate Rainfall Month", 1).otherwise(2)
    return (
        relationship.groupBy("rainfall_month_category", "transport_mode")
        .agg(
            F.count(F.lit(1)).alias("month_count"),
            F.sum("total_trips").alias("total_trips"),
            F.avg("total_trips").alias("avg_monthly_trips"),
        )
        .orderBy(order, F.asc_nulls_last("transport_mode"))
    )
