"""The thirteen named reports over the star schema, run by name or exported together."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import demand, quality, stations, weather
from transitlens.sources.layers import table_listing, write_table

Tables = Mapping[str, DataFrame]

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "monthly_demand_trend": lambda t: demand.monthly_demand_trend(t["fact_trips"]),
    "transport_mode_demand": lambda t: demand.transport_mode_demand(t["fact_trips"]),
    "card_type_demand": lambda t: demand.card_type_demand(t["fact_trips"]),
    "yearly_mode_demand": lambda t: demand.yearly_mode_demand(t["fact_trips"]),
    "top_station_flow": lambda t: stations.top_station_flow(t["fact_station_flow"]),
    "peak_station_pressure": lambda t: stations.peak_station_pressure(t["fact_station_flow"]),
    "entry_exit_imbalance": lambda t: stations.entry_exit_imbalance(t["fact_station_flow"]),
    "yearly_station_flow_trend": lambda t: stations.yearly_station_flow_trend(t["fact_station_flow"]),
    "monthly_demand_weather": lambda t: weather.monthly_demand_weather(t["fact_trips"], t["dim_weather"]),
    "weather_demand_relationship": lambda t: weather.weather_demand_relationship(
        t["fact_trips"], weather.monthly_weather(t["dim_weather"])
    ),
    "data_quality_summary": lambda t: quality.data_quality_summary(t),
    "yoy_mode_demand": lambda t: demand.yoy_mode_demand(t["fact_trips"]),
    "monthly_seasonality": lambda t: demand.monthly_seasonality(t["fact_trips"]),
}

REPORT_NAMES = tuple(REPORTS)


def _check_names(names: Sequence[str]) -> None:
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown report(s) {unknown}; valid reports are: {', '.join(REPORT_NAMES)}")


def named_report(tables: Tables, name: str) -> DataFrame:
    """Run one named report; an unknown name raises ValueError listing the valid ones."""
    _check_names([name])
    return REPORTS[name](tables)


def export_reports(spark: SparkSession, tables: Tables, reports_dir: str,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Write each listed report (default all) under its name and list report_name, row_count.

    Names are checked before anything is written. Each write replaces the report's own
    folder, so a rerun after a stop leaves identical content.
    """
    names = list(names) if names is not None else list(REPORT_NAMES)
    _check_names(names)
    written = {}
    for n in names:
        path = write_table(REPORTS[n](tables), f"{reports_dir}/{n}")
        written[n] = spark.read.parquet(path)
    return table_listing(spark, written, name_col="report_name", with_columns=False)
