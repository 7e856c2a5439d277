"""Lazy star schema: raw feeds -> clean tables -> six final tables.

Every table is a lazy DataFrame built on first use, so a report only plans the feeds and
columns it needs and Catalyst prunes the rest down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import cleaning, gate_counts, star
from transitlens.plans.forecasting import cut_lineage
from transitlens.schemas import RAW_FEEDS
from transitlens.sources.feeds import read_feed, require_columns
from transitlens.sources.layers import load_star_schema

STAR_TABLE_NAMES = ("fact_trips", "fact_station_flow", "dim_date", "dim_station", "dim_route", "dim_weather")

# Locations are small rows: so many of them take some 50 MB in a task.
BROADCAST_LOCATIONS = 500_000


def counted_locations(fact_station_flow: DataFrame, locations: DataFrame) -> DataFrame:
    """The locations of the stations that the fact counts, worked out once.

    The timetable names far more stops than have gates. The few that matter are usually small
    enough to broadcast, and then the fact joins them where it lies, without a shuffle or sort.
    """
    counted = fact_station_flow.select("station_id").distinct()
    found = cut_lineage(locations.join(counted, "station_id", "left_semi"))
    return F.broadcast(found) if found.count() <= BROADCAST_LOCATIONS else found


class StarSchema:
    """The clean tables and the six final tables derived from one folder of raw feeds."""

    def __init__(self, spark: SparkSession, feeds_dir: str | None = None,
                 feeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self._feeds = dict(feeds or {})

    def feed(self, name: str) -> DataFrame:
        """One raw feed, read by header name with its declared all-text schema."""
        if name not in self._feeds:
            if self.feeds_dir is None:
                raise FileNotFoundError(f"missing raw feed '{name}'")
            self._feeds[name] = read_feed(self.spark, self.feeds_dir, name)
        return self._feeds[name]

    def _complete(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """A feed that has the given columns (default: all declared ones)."""
        return require_columns(self.feed(name), name, columns or RAW_FEEDS[name].fieldNames())

    @cached_property
    def clean_trips(self) -> DataFrame:
        return cleaning.clean_trips(self._complete("trip_counts", cleaning.TRIP_COLUMNS))

    @cached_property
    def clean_station_counts(self) -> DataFrame:
        return cleaning.clean_station_counts(self.feed("gate_counts"))

    @cached_property
    def trip_deliveries(self) -> DataFrame:
        """Clean trips with the line and load time of each delivered row."""
        carry = ("line", "loaded_at")
        feed = self._complete("trip_counts", (*cleaning.TRIP_COLUMNS, *carry))
        return cleaning.clean_trips(feed, carry=carry)

    @cached_property
    def current_gate_counts(self) -> DataFrame:
        """The latest count of every station, gate, month and day type."""
        return gate_counts.current_counts(gate_counts.deliveries(self._complete("gate_counts")))

    @cached_property
    def clean_weather(self) -> DataFrame:
        return cleaning.clean_weather(self.feed("rain_daily"), self.feed("temp_max_daily"), self.feed("temp_min_daily"))

    @cached_property
    def clean_holidays(self) -> DataFrame:
        return cleaning.clean_holidays(self.feed("holiday_list"))

    @cached_property
    def fact_trips(self) -> DataFrame:
        return star.fact_trips(self.clean_trips)

    @cached_property
    def fact_station_flow(self) -> DataFrame:
        return star.fact_station_flow(self.clean_station_counts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_holidays)

    @cached_property
    def dim_station(self) -> DataFrame:
        return star.dim_station(self._complete("gtfs_stops"))

    @cached_property
    def typed_stops(self) -> DataFrame:
        """Located stops with their type and parent station."""
        return star.located_stops(self._complete("gtfs_stops"), carry=("location_type", "parent_station"))

    @cached_property
    def dim_route(self) -> DataFrame:
        return star.dim_route(self._complete("gtfs_routes"))

    @cached_property
    def dim_weather(self) -> DataFrame:
        return star.dim_weather(self.clean_weather)

    def tables(self) -> dict[str, DataFrame]:
        """The six final tables by name."""
        return {n: getattr(self, n) for n in STAR_TABLE_NAMES}

    def clean_layer(self) -> dict[str, DataFrame]:
        """The processed layer: three clean feeds and three dimensions."""
        return {
            "clean_trips": self.clean_trips,
            "clean_station_counts": self.clean_station_counts,
            "clean_weather": self.clean_weather,
            "dim_date": self.dim_date,
            "dim_station": self.dim_station,
            "dim_route": self.dim_route,
        }


class LoadedStar(StarSchema):
    """A star schema read back from a written final layer instead of built from feeds."""

    def __init__(self, spark: SparkSession, final_dir: str):
        super().__init__(spark)
        loaded = load_star_schema(spark, final_dir)
        for name, df in loaded.items():
            self.__dict__[name] = df
