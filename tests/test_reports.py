"""Report operators on small hand-made tables with the edge cases spelled out."""

from __future__ import annotations

import pytest

import datetime as dt

from transitlens.operators import demand, quality, stations, weather


def test_station_flow_yoy_gaps_and_zero_flow(spark):
    rows = [
        ("A", 2020, 10.0), ("A", 2020, 5.0), ("A", 2021, 30.0), ("A", 2023, 60.0),
        ("B", 2020, 0.0), ("B", 2021, 7.0), (None, 2021, 1.0), (None, 2022, 2.0),
    ]
    df = spark.createDataFrame(rows, "station_name string, year int, total_flow double")
    got = [tuple(r) for r in stations.station_flow_yoy(df).collect()]
    assert got == [
        ("A", 2020, 2, 15.0, None, None, None),
        ("A", 2021, 1, 30.0, 15.0, 15.0, 100.0),
        ("A", 2023, 1, 60.0, None, None, None),  # no 2022 row: no previous year
        ("B", 2020, 1, 0.0, None, None, None),
        ("B", 2021, 1, 7.0, 0.0, 7.0, None),  # growth from zero is undefined
        (None, 2021, 1, 1.0, None, None, None),
        (None, 2022, 1, 2.0, 1.0, 1.0, 100.0),
    ]


def test_weather_demand_correlation_edges(spark):
    cols = ["total_trips", "avg_rainfall_mm", "total_rainfall_mm", "rainy_days", "avg_max_temp", "avg_min_temp"]
    rows = [
        (100.0, 1.0, 5.0, 3, 20.0, None),
        (200.0, 2.0, 5.0, 1, 25.0, 10.0),
        (300.0, 3.0, 5.0, 2, 22.0, None),
        (None, 9.0, 5.0, 9, 99.0, 12.0),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'rainy_days' else 'double'}" for c in cols))
    got = {r.weather_feature: r for r in weather.weather_demand_correlation(df).collect()}
    line = got["avg_rainfall_mm"]
    assert line.months == 3 and line.correlation == pytest.approx(1.0)
    assert line.slope == pytest.approx(100.0) and line.intercept == pytest.approx(0.0, abs=1e-9)
    flat = got["total_rainfall_mm"]
    assert flat.months == 3 and flat.correlation is None and flat.slope is None
    one = got["avg_min_temp"]
    assert one.months == 1 and one.correlation is None
    order = [r.weather_feature for r in weather.weather_demand_correlation(df).collect()]
    assert order[0] == "avg_rainfall_mm"


def test_rainfall_category_demand_groups_and_order(spark):
    rows = [
        ("2020-01", "Bus", 10.0, "Low Rainfall Month"),
        ("2020-02", "Bus", 30.0, "Low Rainfall Month"),
        ("2020-03", "Bus", 50.0, "High Rainfall Month"),
        ("2020-03", None, 4.0, "High Rainfall Month"),
        ("2020-04", "Bus", None, "Moderate Rainfall Month"),  # a month whose counts are all missing
        ("2020-04", "Ferry", 8.0, "Moderate Rainfall Month"),
    ]
    df = spark.createDataFrame(rows, "month_id string, transport_mode string, total_trips double, "
                                     "rainfall_month_category string")
    got = [tuple(r) for r in weather.rainfall_category_demand(df).collect()]
    assert got == [
        ("High Rainfall Month", "Bus", 1, 50.0, 50.0),
        ("High Rainfall Month", None, 1, 4.0, 4.0),
        ("Moderate Rainfall Month", "Bus", 1, None, None),
        ("Moderate Rainfall Month", "Ferry", 1, 8.0, 8.0),
        ("Low Rainfall Month", "Bus", 2, 40.0, 20.0),
    ]


def test_holiday_month_demand_counts_days_once(spark):
    d = dt.date
    calendar = [
        (d(2020, 1, 1), 2020, 1, True), (d(2020, 1, 1), 2020, 1, True),  # two holidays on one day
        (d(2020, 1, 2), 2020, 1, False), (d(2020, 1, 26), 2020, 1, True),
        (d(2020, 2, 1), 2020, 2, False),
    ]
    dim_date = spark.createDataFrame(calendar, "date date, year int, month int, is_holiday boolean")
    trips = [
        ("2020-01", 2020, 1, "January", "Bus", 6.0), ("2020-01", 2020, 1, "January", "Bus", 3.0),
        ("2020-02", 2020, 2, "February", "Bus", 2.0), ("2026-01", 2026, 1, "January", "Bus", 5.0),
    ]
    fact = spark.createDataFrame(trips, "month_id string, year int, month int, month_name string, "
                                        "transport_mode string, trip_count double")
    got = [tuple(r) for r in demand.holiday_month_demand(fact, dim_date).collect()]
    assert got == [
        ("2020-01", 2020, 1, "January", "Bus", 9.0, 2, 3, 3.0),
        ("2020-02", 2020, 2, "February", "Bus", 2.0, 0, 1, 2.0),
        ("2026-01", 2026, 1, "January", "Bus", 5.0, None, None, None),  # outside the calendar
    ]


def test_station_region_flow_unmatched_and_share(spark):
    rows = [
        (2020, "a", 10.0, 10.0, 20.0), (2020, "a", 5.0, 5.0, 10.0), (2020, "b", 1.0, 9.0, 10.0), (2020, "c", 30.0, 30.0, 60.0),
        (2021, "a", 0.0, 0.0, 0.0), (2021, None, 0.0, 0.0, 0.0),
    ]
    flow = spark.createDataFrame(rows, "year int, station_id string, total_entries double, total_exits double, total_flow double")
    locations = spark.createDataFrame([("a", "CBD"), ("b", "CBD")], "station_id string, region string")
    got = [tuple(r) for r in stations.station_region_flow(flow, locations).collect()]
    assert got == [
        (2020, "Unmatched / Unknown", 1, 1, 30.0, 30.0, 60.0, 60.0),
        (2020, "CBD", 2, 3, 16.0, 24.0, 40.0, 40.0),
        (2021, "CBD", 1, 1, 0.0, 0.0, 0.0, None),  # a year without flow has no shares
        (2021, "Unmatched / Unknown", 0, 1, 0.0, 0.0, 0.0, None),
    ]


def test_station_day_type_flow_keeps_day_type(spark):
    from transitlens.operators import cleaning

    header = ["year", "station", "day_type", "entries_06_10", "exits_06_10", "entries_10_15", "exits_10_15",
              "entries_15_19", "exits_15_19", "entries_19_06", "exits_19_06", "entries_24h", "exits_24h"]
    rows = [
        ("2021", "Alpha Station", "Weekday", "1", "1", "0", "0", "1", "1", "0", "0", "10", "10"),
        ("2021", " Alpha Station", " Weekday ", "2", "2", "0", "0", "0", "0", "0", "0", "1,000", "-"),
        ("2021", "Alpha Station", "Sunday", "0", "0", "0", "0", "0", "0", "0", "0", "0", "0"),
        ("2021", "Alpha Station", None, "0", "0", "0", "0", "0", "0", "0", "0", "5", "5"),
        ("n/a", "Alpha Station", "Weekday", "0", "0", "0", "0", "0", "0", "0", "0", "9", "9"),  # year unreadable
        ("2019", "Alpha Station", "Weekday", "0", "0", "0", "0", "0", "0", "0", "0", "9", "9"),  # before the period
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header))
    counts = cleaning.clean_station_counts(raw, keep=("day_type",))
    assert counts.columns[-1] == "day_type"
    assert cleaning.clean_station_counts(raw).columns == counts.columns[:-1]
    got = [tuple(r) for r in stations.station_day_type_flow(counts).collect()]
    assert got == [
        ("Alpha Station", 2021, "Sunday", 1, 0.0, 0.0, 0.0, 0.0),
        ("Alpha Station", 2021, "Weekday", 2, 1010.0, 10.0, 1020.0, pytest.approx((4 / 20 + 4 / 1000) / 2)),
        ("Alpha Station", 2021, None, 1, 5.0, 5.0, 10.0, 0.0),
    ]


def test_routes_per_mode_distinct_counts(spark):
    rows = [
        ("r1", "a1", "Bus"), ("r1", "a1", "Bus"), ("r2", "a1", "Bus"), ("r3", None, "Bus"),
        (None, "a2", "Ferry"), ("r4", "a2", "Ferry"), ("r5", "a3", "Other"), ("r6", "a3", "Other"),
    ]
    df = spark.createDataFrame(rows, "route_id string, agency_id string, transport_mode string")
    got = [tuple(r) for r in stations.routes_per_mode(df).collect()]
    assert got == [("Bus", 4, 3, 1), ("Other", 2, 2, 1), ("Ferry", 2, 1, 1)]


def test_station_mart_splits_the_rows_of_a_busy_station(spark):
    flow = spark.range(40000).selectExpr("if(id % 4 > 0, 'hub', concat('s', id)) station_id", "rand(1) bottleneck_score")
    stops = spark.range(40000).selectExpr(
        "if(id = 1, 'hub', concat('s', id)) station_id", "cast(id as string) station_id_gtfs",
        "cast(id as double) stop_lat", "0D stop_lon", "'North' region")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        mart = stations.station_mart(flow.repartition(8), stations.station_locations(stops))
        rows = mart.collect()
        plan = mart._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(rows) == 40000 and {r.stop_lat for r in rows if r.station_id == "hub"} == {1.0}
    assert "skew=true" in plan


def test_table_profile_tells_rows_apart_by_short_keys(spark):
    rows = [(None, 1, 0.0), (1, None, 0.0), (1, None, -0.0), (None, None, 1.0), (None, None, 1.0), (1, 1, None)]
    table = spark.createDataFrame(rows, "a int, b int, c double")
    profile = quality.table_profile({"t": table})
    got = profile.first()
    assert (got.row_count, got.missing_cells, got.duplicate_rows) == (6, 8, 2)
    assert "struct(" not in profile._jdf.queryExecution().optimizedPlan().toString()
