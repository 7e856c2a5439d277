"""Feeds as they may arrive: other headers, missing columns, late files, labels that clash."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from table_folders import feeds_dir
from transitlens.operators import demand, weather
from transitlens.plans import jobs, workflows
from transitlens.streaming import totals

TRIPS = "year_month string, card_type string, travel_mode string, trip string"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_holidays_under_other_headers(spark, tmp_path):
    folder = write(spark, tmp_path, "holiday_list", [("05/04/2021", "Test Day")], "day string, significance string")
    names = {r.holiday_name for r in jobs.clean_holidays(spark, folder).collect()}
    assert "Test Day" in names


def test_holidays_without_a_name_column(spark, tmp_path):
    folder = write(spark, tmp_path, "holiday_list", [("05/04/2021",)], "Date string")
    rows = jobs.clean_holidays(spark, folder).where("date = '2021-04-05'").collect()
    assert [r.holiday_name for r in rows] == ["Public Holiday"]


def test_holidays_without_a_date_column_fail(spark, tmp_path):
    folder = write(spark, tmp_path, "holiday_list", [("Test Day",)], "holiday_name string")
    with pytest.raises(ValueError, match="holiday date"):
        jobs.clean_holidays(spark, folder)


def test_trip_headers_are_normalised(spark, tmp_path):
    folder = write(spark, tmp_path, "trip_counts", [("Jul-2021", "Adult", "Bus", "1,200")],
                   "`Year Month` string, `Card Type` string, `Travel Mode ` string, Trip string")
    assert jobs.clean_trips(spark, folder).first().trip_count == 1200.0


def test_missing_columns_and_feeds_are_named(spark, tmp_path):
    folder = write(spark, tmp_path, "trip_counts", [("Jul-2021", "Adult", "Bus")],
                   "year_month string, card_type string, travel_mode string")
    with pytest.raises(ValueError, match="trip_counts.*trip"):
        jobs.clean_trips(spark, folder)
    with pytest.raises(FileNotFoundError, match="gate_counts"):
        jobs.clean_station_counts(spark, folder)


def test_numbers_out_of_range_are_unreadable(spark, tmp_path):
    columns = "year string, month string, day string, {} string"
    for name, measure in (("rain_daily", "rainfall_amount_mm"), ("temp_max_daily", "max_temperature_c"), ("temp_min_daily", "min_temperature_c")):
        write(spark, tmp_path, name, [("2021", "99999999999", "1", "1.0"), ("2021", "1", "1", "2.0")], columns.format(measure))
    assert jobs.clean_weather(spark, str(tmp_path)).count() == 1


def test_mode_labels_that_differ_in_case_can_be_written(spark, tmp_path):
    trips = spark.createDataFrame([(2021, "Bus", 1.0), (2021, "bus", 2.0), (2022, "year", 3.0)],
                                  "year int, transport_mode string, trip_count double")
    demand.yearly_mode_pivot(trips).write.parquet(str(tmp_path / "pivot"))
    rows = [tuple(r) for r in spark.read.parquet(str(tmp_path / "pivot")).orderBy("year").collect()]
    assert rows == [(2021, 1.0, 2.0, 0.0), (2022, 0.0, 0.0, 3.0)]


def test_weather_summary_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "rainfall_mm double, max_temp double, min_temp double")
    rows = weather.weather_numeric_summary(empty).collect()
    assert [(r["measure"], r["count"], r["mean"]) for r in rows] == [
        ("rainfall_mm", 0, None), ("max_temp", 0, None), ("min_temp", 0, None)]


def test_streams_count_old_files_once_and_keep_folders_apart(spark, tmp_path):
    spark.conf.set("spark.sql.streaming.checkpointLocation", str(tmp_path / "state"))
    try:
        first, second = (str(tmp_path / name / "feeds") for name in "ab")
        total = lambda folder: totals.monthly_demand_stream(spark, folder).agg(F.sum("total_trips")).first()[0]
        write(spark, first, "trip_counts", [("Jul-2021", "Adult", "Bus", "10")], TRIPS)
        assert total(first) == 10
        old = str(tmp_path / "old")
        write(spark, old, "trip_counts", [("Jul-2021", "Adult", "Bus", "5")], TRIPS)
        part = next(f for f in os.listdir(f"{old}/trip_counts.parquet") if f.endswith(".parquet"))
        arrived = shutil.copy(f"{old}/trip_counts.parquet/{part}", f"{first}/trip_counts.parquet/{part}")
        month_ago = os.stat(arrived).st_mtime - 30 * 86400
        os.utime(arrived, (month_ago, month_ago))
        assert total(first) == 15
        assert total(first) == 15
        write(spark, second, "trip_counts", [("Jul-2021", "Adult", "Bus", "7")], TRIPS)
        assert total(second) == 7
    finally:
        spark.conf.unset("spark.sql.streaming.checkpointLocation")


def test_publishing_before_and_after_ad_hoc_sql(spark, out_dir):
    folder = feeds_dir("sf0.001")
    before = workflows.catalog_publish(spark, folder, out_dir).collect()
    totals_of = {(r.year, r.transport_mode): r.total_trips for r in workflows.adhoc_sql(spark, folder).collect()}
    expected = {(r.year, r.transport_mode): r.total_trips for r in jobs.yearly_mode_demand(spark, folder).collect()}
    assert totals_of == pytest.approx(expected)
    assert sorted(workflows.catalog_publish(spark, folder, out_dir).collect()) == sorted(before)
