"""The six star-schema tables: two facts at different grains and four dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens.functions.calendar import calendar_parts
from transitlens.functions.labels import region, route_type_label
from transitlens.functions.parsing import (
    month_key,
    normalize_headers,
    parse_integer,
    parse_number,
    station_slug,
    strip_ws,
)


def fact_trips(clean_trips: DataFrame) -> DataFrame:
    """Clean trips with a 'yyyy-MM' month key in front; the intended key is not enforced."""
    return clean_trips.select(month_key("year_month").alias("month_id"), *clean_trips.columns)


def fact_station_flow(clean_station_counts: DataFrame) -> DataFrame:
    """Clean station counts with a '<year>_<slug>' identifier in front (null without a slug)."""
    sid = F.concat(F.col("year").cast("string"), F.lit("_"), F.col("station_id"))
    return clean_station_counts.select(sid.alias("station_flow_id"), *clean_station_counts.columns)


def dim_weather(clean_weather: DataFrame) -> DataFrame:
    """Clean daily weather without its quality flags."""
    return clean_weather.select("date", "rainfall_mm", "max_temp", "min_temp", "is_rainy", "weather_category")


def dim_date(holidays: DataFrame, start: dt.date = C.PERIOD_START, end: dt.date = C.PERIOD_END) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` (both included) with public holidays.

    The calendar is generated from the two bounds, so its size is fixed by the date range.
    Each day is repeated once per holiday row of that day; other days are not holidays
    and are named 'Non-Holiday'.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    hol = holidays.select("date", "holiday_name", "is_holiday").where(
        F.col("date").between(F.lit(start), F.lit(end))
    )
    joined = days.join(hol, "date", "left")
    parts = calendar_parts("date")
    return joined.select(
        "date",
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        parts["month_name"].alias("month_name"),
        parts["day"].alias("day"),
        parts["weekday"].alias("weekday"),
        parts["weekday_name"].alias("weekday_name"),
        parts["is_weekend"].alias("is_weekend"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
        F.coalesce(F.col("holiday_name"), F.lit(C.NON_HOLIDAY_NAME)).alias("holiday_name"),
        parts["season"].alias("season"),
        parts["year_month"].alias("year_month"),
    )


def located_stops(stops: DataFrame, lat_range=C.STATE_LAT_RANGE, lon_range=C.STATE_LON_RANGE,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Stops with readable coordinates inside the state box; feed columns named in ``carry`` follow unchanged."""
    df = normalize_headers(stops)
    lat, lon = parse_number("stop_lat"), parse_number("stop_lon")
    return df.select(
        F.col("stop_id").alias("station_id_gtfs"),
        strip_ws("stop_name").alias("station_name"),
        lat.alias("stop_lat"),
        lon.alias("stop_lon"),
        *carry,
    ).where(
        F.col("stop_lat").between(float(lat_range[0]), float(lat_range[1]))
        & F.col("stop_lon").between(float(lon_range[0]), float(lon_range[1]))
    )


def dim_station(stops: DataFrame, lat_range=C.STATE_LAT_RANGE, lon_range=C.STATE_LON_RANGE,
                rules=C.REGION_RULES) -> DataFrame:
    """Located stops of every location type inside the state box, with slug and region."""
    return located_stops(stops, lat_range, lon_range).select(
        station_slug("station_name").alias("station_id"),
        "station_id_gtfs",
        "station_name",
        "stop_lat",
        "stop_lon",
        region("stop_lat", "stop_lon", rules).alias("region"),
    ).distinct()


def dim_route(routes: DataFrame, labels=C.ROUTE_TYPE_LABELS) -> DataFrame:
    """Distinct routes with an integer route type and its readable mode label."""
    df = normalize_headers(routes)
    rtype = parse_integer("route_type")
    return df.select(
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        rtype.alias("route_type"),
        route_type_label(rtype, labels).alias("transport_mode"),
    ).distinct()
