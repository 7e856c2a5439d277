"""Declared schemas of the raw feeds and of every table the jobs write.

Raw feeds are read as text under their header names (only load stamps are typed),
so no job depends on schema inference. Output tables carry fixed column order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _ddl(spec: str) -> T.StructType:
    """'name type, ...' with simple types to a StructType (no JVM needed at import time)."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


LOADED_AT = T.StructField("loaded_at", T.TimestampType(), True)

# Raw feeds: header name -> text, as a headered CSV export delivers them.
RAW_FEEDS: dict[str, T.StructType] = {
    "trip_counts": T.StructType(_text("year_month", "card_type", "travel_mode", "line", "trip") + [LOADED_AT]),
    "gate_counts": T.StructType(
        _text(
            "year", "month", "station", "gate", "day_type",
            "entries_06_10", "exits_06_10", "entries_10_15", "exits_10_15",
            "entries_15_19", "exits_15_19", "entries_19_06", "exits_19_06",
            "entries_24h", "exits_24h",
        )
        + [LOADED_AT]
    ),
    "gtfs_stops": T.StructType(
        _text("stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon",
              "location_type", "parent_station", "wheelchair_boarding")
    ),
    "gtfs_routes": T.StructType(
        _text("route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_color")
    ),
    "rain_daily": T.StructType(
        _text("product_code", "station_number", "year", "month", "day",
              "rainfall_amount_mm", "rainfall_period_days", "quality")
    ),
    "temp_max_daily": T.StructType(
        _text("product_code", "station_number", "year", "month", "day",
              "max_temperature_c", "max_temperature_days", "quality")
    ),
    "temp_min_daily": T.StructType(
        _text("product_code", "station_number", "year", "month", "day",
              "min_temperature_c", "min_temperature_days", "quality")
    ),
    "holiday_list": T.StructType(_text("date", "holiday_name", "information")),
}

FEED_NAMES = tuple(RAW_FEEDS)

_STATION_COUNTS = (
    "year int, station_id string, station_name string, "
    "morning_entries double, morning_exits double, midday_entries double, midday_exits double, "
    "evening_entries double, evening_exits double, night_entries double, night_exits double, "
    "total_entries double, total_exits double, total_flow double, "
    "morning_total_flow double, midday_total_flow double, evening_total_flow double, night_total_flow double, "
    "peak_total_flow double, entry_exit_imbalance double, bottleneck_score double"
)
_CLEAN_TRIPS = (
    "year_month date, year int, month int, month_name string, "
    "card_type string, transport_mode string, trip_count double"
)
_DIM_WEATHER = (
    "date date, rainfall_mm double, max_temp double, min_temp double, "
    "is_rainy boolean, weather_category string"
)

CLEAN_TRIPS = _ddl(_CLEAN_TRIPS)
CLEAN_STATION_COUNTS = _ddl(_STATION_COUNTS)
CLEAN_WEATHER = _ddl(_DIM_WEATHER + ", rainfall_quality string, max_temp_quality string, min_temp_quality string")
CLEAN_HOLIDAYS = _ddl("date date, holiday_name string, is_holiday boolean")

FACT_TRIPS = _ddl("month_id string, " + _CLEAN_TRIPS)
FACT_STATION_FLOW = _ddl("station_flow_id string, " + _STATION_COUNTS)
DIM_DATE = _ddl(
    "date date, year int, quarter int, month int, month_name string, day int, weekday int, "
    "weekday_name string, is_weekend boolean, is_holiday boolean, holiday_name string, "
    "season string, year_month string"
)
DIM_STATION = _ddl(
    "station_id string, station_id_gtfs string, station_name string, "
    "stop_lat double, stop_lon double, region string"
)
DIM_ROUTE = _ddl(
    "route_id string, agency_id string, route_short_name string, route_long_name string, "
    "route_type int, transport_mode string"
)
DIM_WEATHER = _ddl(_DIM_WEATHER)

# The six star-schema tables of the final layer, in publishing order.
STAR_TABLES: dict[str, T.StructType] = {
    "fact_trips": FACT_TRIPS,
    "fact_station_flow": FACT_STATION_FLOW,
    "dim_date": DIM_DATE,
    "dim_station": DIM_STATION,
    "dim_route": DIM_ROUTE,
    "dim_weather": DIM_WEATHER,
}

# The processed layer keeps the clean feeds next to three dimensions for traceability.
CLEAN_LAYER: dict[str, T.StructType] = {
    "clean_trips": CLEAN_TRIPS,
    "clean_station_counts": CLEAN_STATION_COUNTS,
    "clean_weather": CLEAN_WEATHER,
    "dim_date": DIM_DATE,
    "dim_station": DIM_STATION,
    "dim_route": DIM_ROUTE,
}

CURRENT_GATE_COUNTS = _ddl(
    "year int, month int, station_id string, gate string, day_type string, "
    "morning_entries double, morning_exits double, midday_entries double, midday_exits double, "
    "evening_entries double, evening_exits double, night_entries double, night_exits double, "
    "total_entries double, total_exits double, loaded_at timestamp, delivery_count bigint"
)

REFRESHED_PERIODS = _ddl(
    "table_name string, period string, rows_before bigint, rows_after bigint, total_before double, total_after double"
)

FORECAST_RESULTS = _ddl(
    "year_month date, month_id string, transport_mode string, actual_demand double, "
    "baseline_prediction double, linear_regression_prediction double, random_forest_prediction double, "
    "rf_error double, rf_abs_error double, rf_abs_percentage_error double"
)
_PREDICTIONS = "baseline_prediction double, linear_regression_prediction double, random_forest_prediction double"
NEXT_MONTH_FORECAST = _ddl("year_month date, transport_mode string, " + _PREDICTIONS)
FORECAST_BACKTEST = _ddl("year_month date, transport_mode string, actual_demand double, " + _PREDICTIONS)
STATION_FLOW_FORECAST = _ddl("year_month date, station_id string, actual_flow double, " + _PREDICTIONS)
MODEL_METRICS = _ddl("model string, MAE double, RMSE double, Adjusted_MAPE double, WMAPE double, R2 double")
FEATURE_IMPORTANCE = _ddl("feature string, importance double")


def conform(df, schema: T.StructType):
    """Project ``df`` onto ``schema``: fixed column order, declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
