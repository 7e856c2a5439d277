"""Query entry points: each takes a SparkSession and the folder holding the raw feeds.

These are the functions a scheduler calls. Each builds the lazy star schema from the
feeds, applies one operator and returns the result DataFrame without collecting it.
Jobs that write layers put them under ``transitlens.sources.layers.run_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.functions.parsing import station_slug
from transitlens.operators import (
    cleaning, demand, forecast, gate_counts, profile_clusters, quality, rejects, revisions, stations,
    stop_search, weather,
)
from transitlens.plans import forecasting
from transitlens.plans.forecasting import ForecastRun, cut_lineage, forecast_run
from transitlens.plans.star import StarSchema
from transitlens.sources.feeds import raw_feed_summary, read_raw_feeds
from transitlens.sources.layers import read_table, run_root, write_table


def _star(spark: SparkSession, feeds_dir: str) -> StarSchema:
    return StarSchema(spark, feeds_dir)


def _written(spark: SparkSession, feeds_dir: str, layer: str, name: str, df: DataFrame,
             schema=None) -> DataFrame:
    """Replace ``<run root>/<layer>/<name>`` with ``df`` and return the table as written."""
    path = write_table(df, f"{run_root(spark, feeds_dir)}/{layer}/{name}", schema)
    return read_table(spark, path, schema, name) if schema is not None else spark.read.parquet(path)


def _run(spark: SparkSession, feeds_dir: str) -> ForecastRun:
    return forecast_run(_star(spark, feeds_dir).tables())


# Clean tables and the star schema.

def clean_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed monthly trip rows of the analysis period."""
    return _written(spark, feeds_dir, "processed", "clean_trips", _star(spark, feeds_dir).clean_trips,
                    schemas.CLEAN_TRIPS)


def clean_station_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Numeric station indicators per gate-count row."""
    return _written(spark, feeds_dir, "processed", "clean_station_counts",
                    _star(spark, feeds_dir).clean_station_counts, schemas.CLEAN_STATION_COUNTS)


def clean_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily weather aligned from the three weather feeds."""
    return _written(spark, feeds_dir, "processed", "clean_weather", _star(spark, feeds_dir).clean_weather,
                    schemas.CLEAN_WEATHER)


def clean_holidays(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct (date, name) public holidays of the period, with the built-in supplement."""
    return _written(spark, feeds_dir, "processed", "clean_holidays", _star(spark, feeds_dir).clean_holidays,
                    schemas.CLEAN_HOLIDAYS)


def fact_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly trips fact with its 'yyyy-MM' key."""
    return _written(spark, feeds_dir, "final", "fact_trips", _star(spark, feeds_dir).fact_trips, schemas.STAR_TABLES["fact_trips"])


def fact_station_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Station flow fact with its year-and-slug identifier."""
    return _written(spark, feeds_dir, "final", "fact_station_flow", _star(spark, feeds_dir).fact_station_flow, schemas.STAR_TABLES["fact_station_flow"])


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily calendar with public holidays."""
    return _written(spark, feeds_dir, "final", "dim_date", _star(spark, feeds_dir).dim_date, schemas.STAR_TABLES["dim_date"])


def dim_station(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Located stops with slug and region."""
    return _written(spark, feeds_dir, "final", "dim_station", _star(spark, feeds_dir).dim_station, schemas.STAR_TABLES["dim_station"])


def dim_route(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct routes with their mode label."""
    return _written(spark, feeds_dir, "final", "dim_route", _star(spark, feeds_dir).dim_route, schemas.STAR_TABLES["dim_route"])


def dim_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily weather without quality flags."""
    return _written(spark, feeds_dir, "final", "dim_weather", _star(spark, feeds_dir).dim_weather, schemas.STAR_TABLES["dim_weather"])


def raw_feed_read(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows and columns read from each of the eight raw feeds."""
    return raw_feed_summary(read_raw_feeds(spark, feeds_dir))


# Demand reports.

def monthly_demand_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total trips per calendar month in time order."""
    return demand.monthly_demand_trend(_star(spark, feeds_dir).fact_trips)


def transport_mode_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total and average trips per raw mode label."""
    return demand.transport_mode_demand(_star(spark, feeds_dir).fact_trips)


def card_type_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total and average trips per raw card type."""
    return demand.card_type_demand(_star(spark, feeds_dir).fact_trips)


def yearly_mode_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total trips per year and raw mode label."""
    return demand.yearly_mode_demand(_star(spark, feeds_dir).fact_trips)


def monthly_seasonality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Average trips per fact row per calendar month and raw mode."""
    return demand.monthly_seasonality(_star(spark, feeds_dir).fact_trips)


def yearly_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total trips per year."""
    return demand.yearly_demand(_star(spark, feeds_dir).fact_trips)


def yearly_mode_pivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly trips with one column per raw mode label."""
    return demand.yearly_mode_pivot(_star(spark, feeds_dir).fact_trips)


def canonical_mode_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total and average trips per standard mode."""
    return demand.canonical_mode_demand(_star(spark, feeds_dir).fact_trips)


def yoy_mode_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Year-to-date comparable trips per standard mode with year-on-year growth."""
    return demand.yoy_mode_demand(_star(spark, feeds_dir).fact_trips)


def canonical_mode_share_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly trips and share of the year's trips per standard mode."""
    return demand.canonical_mode_share_trend(_star(spark, feeds_dir).fact_trips)


def demand_overview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips per month and raw mode with the month's total and each mode's share (dashboard table)."""
    out = _written(spark, feeds_dir, "dashboard", "demand_overview", demand.demand_overview(_star(spark, feeds_dir).fact_trips))
    return out.orderBy("year_month", "transport_mode")


# Station reports.

def yearly_station_flow_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly entries, exits, flow and mean bottleneck score."""
    return stations.yearly_station_flow_trend(_star(spark, feeds_dir).fact_station_flow)


def top_station_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 busiest stations by summed flow."""
    return stations.top_station_flow(_star(spark, feeds_dir).fact_station_flow)


def peak_station_pressure(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 stations with the highest peak share of flow."""
    return stations.peak_station_pressure(_star(spark, feeds_dir).fact_station_flow)


def entry_exit_imbalance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 stations with the largest absolute net entries minus exits."""
    return stations.entry_exit_imbalance(_star(spark, feeds_dir).fact_station_flow)


def top_bottleneck_stations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 10 stations with the highest mean bottleneck score."""
    return stations.top_bottleneck_stations(_star(spark, feeds_dir).fact_station_flow)


def station_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One location and region per station slug."""
    return stations.station_locations(_star(spark, feeds_dir).dim_station)


def station_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Station flow rows with location, region and pressure category."""
    s = _star(spark, feeds_dir)
    mart = stations.station_mart(s.fact_station_flow, stations.station_locations(s.dim_station))
    return _written(spark, feeds_dir, "dashboard", "station_mart", mart)


def stations_per_region(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The first three stops of each region."""
    return stations.stations_per_region(_star(spark, feeds_dir).dim_station)


def station_region_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly entries, exits and flow per stop region, unmatched stations as their own region."""
    s = _star(spark, feeds_dir)
    return stations.station_region_flow(s.fact_station_flow, stations.station_locations(s.dim_station))


def station_day_type_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly entries, exits and flow per station and day type (weekday, Saturday, Sunday)."""
    s = _star(spark, feeds_dir)
    return stations.station_day_type_flow(cleaning.clean_station_counts(s.feed("gate_counts"), keep=("day_type",)))


def time_band_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly flow per time-of-day band with its share of the 24-hour flow."""
    return stations.time_band_flow(_star(spark, feeds_dir).fact_station_flow)


def routes_per_mode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct routes and agencies per readable route mode of the route dimension."""
    return stations.routes_per_mode(_star(spark, feeds_dir).dim_route)


def station_name_slugs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cleaned station names with their slugs and row counts."""
    return stations.station_name_slugs(_star(spark, feeds_dir).clean_station_counts)


def station_flow_yoy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each station's yearly flow with the previous year's flow, change and growth."""
    return stations.station_flow_yoy(_star(spark, feeds_dir).fact_station_flow)


def station_flow_quartiles_approx(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate quartiles of row-level station flow per year."""
    return stations.station_flow_quartiles_approx(_star(spark, feeds_dir).fact_station_flow)


def approx_station_cardinality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate distinct station slugs per year."""
    return stations.approx_station_cardinality(_star(spark, feeds_dir).fact_station_flow)


# Weather reports.

def monthly_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly weather features."""
    return weather.monthly_weather(_star(spark, feeds_dir).dim_weather)


def demand_with_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly total trips with the month's weather features."""
    s = _star(spark, feeds_dir)
    return weather.demand_with_weather(demand.monthly_demand_trend(s.fact_trips), weather.monthly_weather(s.dim_weather))


def monthly_demand_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly trips joined to daily weather rows, with the join's inflated sums."""
    s = _star(spark, feeds_dir)
    return weather.monthly_demand_weather(s.fact_trips, s.dim_weather)


def weather_demand_relationship(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly trips per raw mode with weather and a rainfall category."""
    s = _star(spark, feeds_dir)
    return weather.weather_demand_relationship(s.fact_trips, weather.monthly_weather(s.dim_weather))


def weather_demand_correlation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Correlation and fitted line of monthly trips against each monthly weather measure."""
    s = _star(spark, feeds_dir)
    monthly = weather.monthly_weather(s.dim_weather)
    return weather.weather_demand_correlation(
        weather.demand_with_weather(demand.monthly_demand_trend(s.fact_trips), monthly, ordered=False)
    )


def rainfall_category_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Average monthly trips per raw mode in high, moderate and low rainfall months."""
    s = _star(spark, feeds_dir)
    rows = weather.weather_demand_relationship(s.fact_trips, weather.monthly_weather(s.dim_weather), ordered=False)
    return weather.rainfall_category_demand(rows)


def holiday_month_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly trips per raw mode with the month's public-holiday days from the calendar."""
    s = _star(spark, feeds_dir)
    return demand.holiday_month_demand(s.fact_trips, s.dim_date)


def weather_numeric_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Descriptive statistics of the three daily weather measures."""
    return weather.weather_numeric_summary(_star(spark, feeds_dir).clean_weather)


def holidays_per_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Holiday rows per year after cleaning."""
    return weather.holidays_per_year(_star(spark, feeds_dir).clean_holidays)


# Quality profiles.

def table_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of each final table."""
    return quality.table_row_counts(_star(spark, feeds_dir).tables())


def duplicate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows beyond the first per intended key of each final table."""
    return quality.duplicate_keys(_star(spark, feeds_dir).tables())


def data_quality_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, duplicate keys and missing key metrics per final table."""
    return quality.data_quality_summary(_star(spark, feeds_dir).tables())


def null_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Null count of every column of every final table."""
    return quality.null_counts(_star(spark, feeds_dir).tables())


def value_frequencies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Value counts of the main categorical columns."""
    return quality.value_frequencies(_star(spark, feeds_dir).tables())


def range_and_cardinality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Coverage bounds and the exact number of distinct station names."""
    s = _star(spark, feeds_dir)
    return quality.range_and_cardinality(s.fact_trips, s.fact_station_flow, s.dim_weather)


def data_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Period covered by each source, as dashboard text."""
    s = _star(spark, feeds_dir)
    coverage = quality.data_coverage(s.fact_trips, s.fact_station_flow, s.dim_weather, s.dim_date)
    return _written(spark, feeds_dir, "dashboard", "data_coverage", coverage)


# Demand forecast. Each job fits what it needs once; the workflow jobs in
# ``transitlens.plans.workflows`` fit everything once and write all model tables.

def forecast_dataset(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly demand per raw mode with the month's weather features."""
    return _run(spark, feeds_dir).dataset


def forecast_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Forecast rows with calendar, season, lag and trailing-mean features."""
    return _run(spark, feeds_dir).features


def time_split(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Forecast rows labelled train (before the test year) or test (the test year)."""
    return _run(spark, feeds_dir).split


def encoded_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Encoded feature vector (as an array) per split row."""
    return _run(spark, feeds_dir).encoded_features


def naive_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Naive previous-row forecast of each test month."""
    return _run(spark, feeds_dir).naive


def linear_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled least-squares forecast of each test month."""
    return _run(spark, feeds_dir).linear_predictions


def forest_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled random forest forecast of each test month."""
    return _run(spark, feeds_dir).forest_predictions


def naive_forecast_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accuracy metrics of the naive forecast on the test year."""
    return forecast.forecast_metrics(_run(spark, feeds_dir).naive, "baseline_prediction")


def forecast_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Actuals, the three predictions and the forest's errors per test row (model table)."""
    return _written(spark, feeds_dir, "models", "forecast_results", _run(spark, feeds_dir).results,
                    schemas.FORECAST_RESULTS)


def model_leaderboard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Metrics of the three forecasts, best RMSE first (model table and dashboard copy)."""
    board = _run(spark, feeds_dir).leaderboard
    written = _written(spark, feeds_dir, "models", "model_metrics", board, schemas.MODEL_METRICS)
    _written(spark, feeds_dir, "dashboard", "model_leaderboard", written, schemas.MODEL_METRICS)
    return written.orderBy("RMSE", "model")


def feature_importance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Forest feature importances, largest first (model table and dashboard copy)."""
    imp = _run(spark, feeds_dir).importance
    written = _written(spark, feeds_dir, "models", "feature_importance", imp, schemas.FEATURE_IMPORTANCE)
    _written(spark, feeds_dir, "dashboard", "feature_importance", written, schemas.FEATURE_IMPORTANCE)
    return written.orderBy(F.desc("importance"), "feature")


def top_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fifteen most important forest features, least important first."""
    return forecast.top_features(_run(spark, feeds_dir).importance)


def forecast_monthly_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Actual demand and each prediction summed per test month."""
    return forecast.forecast_monthly_totals(_run(spark, feeds_dir).results)


def forecast_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Forecast results with calendar labels and error category (dashboard table)."""
    mart = forecast.forecast_mart(_run(spark, feeds_dir).results)
    return _written(spark, feeds_dir, "dashboard", "forecast_mart", mart)


# Deliveries, revisions and repairs.

def demand_revisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How far each month's demand moved after its first publication."""
    return revisions.demand_revisions(_star(spark, feeds_dir).trip_deliveries)


def operator_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly trips and lines of each operator in the timetable."""
    star = _star(spark, feeds_dir)
    return revisions.operator_demand(star.trip_deliveries, star.feed("gtfs_routes"))


def cleaning_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write every raw row that cleaning drops, with its reason, and count them."""
    star = _star(spark, feeds_dir)
    rejected = rejects.all_rejected_rows({name: star.feed(name) for name in rejects.CHECKS})
    return rejects.reject_summary(_written(spark, feeds_dir, "processed", "rejected_rows", rejected))


def station_flow_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Months in which a station's flow breaks sharply from its own recent level."""
    return gate_counts.station_flow_anomalies(gate_counts.monthly_station_flow(_star(spark, feeds_dir).current_gate_counts))


def station_interchanges(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Street stops within walking distance of every station."""
    return stop_search.station_interchanges(_star(spark, feeds_dir).typed_stops)


def station_match_candidates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The most similarly named timetable stations for counted stations without a stop."""
    star = _star(spark, feeds_dir)
    stations = star.typed_stops.where(F.col("location_type") == stop_search.STATION_TYPE)
    return stop_search.station_match_candidates(
        star.fact_station_flow, star.dim_station, stations.select(station_slug("station_name").alias("known")), cut_lineage)


def next_month_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write and return the coming month's demand per transport mode."""
    star = _star(spark, feeds_dir)
    return _written(spark, feeds_dir, "models", "next_month_forecast",
                    forecasting.next_month_forecast(star.fact_trips, star.dim_weather), schemas.NEXT_MONTH_FORECAST)


def station_flow_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the station forecasts of the test year and the metrics of their models; return the forecasts."""
    star = _star(spark, feeds_dir)
    flow = gate_counts.monthly_station_flow(star.current_gate_counts)
    forecasts = _written(spark, feeds_dir, "models", "station_flow_forecast",
                         forecasting.station_flow_forecast(flow, star.dim_weather), schemas.STATION_FLOW_FORECAST)
    _written(spark, feeds_dir, "models", "station_model_metrics",
             forecast.model_leaderboard(forecasts.withColumnRenamed("actual_flow", "actual_demand")), schemas.MODEL_METRICS)
    return forecasts


def station_profile_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stations grouped by when and in which direction people pass their gates."""
    profiles = profile_clusters.station_profiles(_star(spark, feeds_dir).clean_station_counts)
    return profile_clusters.cluster_profiles(cut_lineage(profiles))


def ordered_preview(spark: SparkSession, feeds_dir: str, n: int = 5) -> DataFrame:
    """The first and last days of the cleaned weather."""
    return quality.ordered_preview(_star(spark, feeds_dir).clean_weather, schemas.CLEAN_WEATHER.names, n)


def forecast_backtest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the replayed next-month forecasts of the test year and their metrics; return the forecasts."""
    star = _star(spark, feeds_dir)
    results = _written(spark, feeds_dir, "models", "forecast_backtest",
                       forecasting.forecast_backtest(star.fact_trips, star.dim_weather), schemas.FORECAST_BACKTEST)
    _written(spark, feeds_dir, "models", "backtest_metrics", forecast.model_leaderboard(results), schemas.MODEL_METRICS)
    return results


def seasonally_adjusted_demand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trend, season and adjusted trips of every standard mode."""
    return demand.seasonally_adjusted_demand(_star(spark, feeds_dir).fact_trips)


def step_free_access(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flow of every station with the number of its step-free platforms."""
    star = _star(spark, feeds_dir)
    return stations.step_free_access(star.fact_station_flow, star.feed("gtfs_stops"))


def train_trips_vs_gate_entries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly train trips against the entries at station gates."""
    star = _star(spark, feeds_dir)
    return revisions.train_trips_vs_gate_entries(star.trip_deliveries, star.current_gate_counts)
