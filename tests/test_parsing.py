"""Column parsers and labels against plain-Python statements of the same rules.

Inputs are small hand-made values, many of them malformed on purpose.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException

from transitlens import config as C
from transitlens.functions import labels as L
from transitlens.functions import parsing as P
from transitlens.operators import cleaning, star

NUMBER = re.compile(P.NUMBER_PATTERN)

ODD_TEXT = [
    None, "", " ", "0", "12", " 1,234 ", "1,234.5", "-", "-5", "1-2", "<50", "n/a", "nan", "NaN",
    "Infinity", "5d", "1e3", "+7", ".5", "5.", "　 42 ", "\x1c9\x1f", "​3", "12 34",
    "999999999999999", "1234567890123456789",
]


def lenient_py(v):
    if v is None:
        return 0.0
    t = v.replace(",", "").replace("-", "0").strip()
    return float(t) if NUMBER.match(t) else 0.0


def number_py(v):
    if v is None:
        return None
    t = v.strip()
    return float(t) if NUMBER.match(t) else None


def slug_py(v):
    if v is None:
        return None
    s = v.lower().replace(" station", "")
    s = re.sub("[^a-z0-9]+", "_", s)
    return re.sub("^_+|_+$", "", s)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_strip_ws_matches_python_strip(spark):
    rows = _one_col(spark, ODD_TEXT).select("v", P.strip_ws("v").alias("s")).collect()
    for r in rows:
        assert r.s == (None if r.v is None else r.v.strip()), repr(r.v)


def test_parse_count_lenient(spark):
    rows = _one_col(spark, ODD_TEXT).select("v", P.parse_count_lenient("v").alias("n")).collect()
    for r in rows:
        assert r.n == lenient_py(r.v), repr(r.v)
    got = {r.v: r.n for r in rows}
    assert got["-"] == 0.0 and got["1-2"] == 102.0 and got["-5"] == 5.0 and got["<50"] == 0.0


def test_parse_number(spark):
    rows = _one_col(spark, ODD_TEXT).select("v", P.parse_number("v").alias("n")).collect()
    for r in rows:
        assert r.n == number_py(r.v), repr(r.v)


def test_parse_count_strict_reads_separators_and_empty_text(spark):
    rows = _one_col(spark, [None, "", "1,234", " 7 ", "2.5"]).select(
        P.parse_count_strict("v").alias("n")).collect()
    assert [r.n for r in rows] == [None, None, 1234.0, 7.0, 2.5]


def test_parse_count_strict_fails_on_text(spark):
    with pytest.raises(PySparkException, match="non-numeric trip count"):
        _one_col(spark, ["12", "twelve"]).select(P.parse_count_strict("v")).collect()
    with pytest.raises(Exception, match="non-numeric"):
        _one_col(spark, ["12", "  "]).select(P.parse_count_strict("v")).collect()


def test_parse_month_label(spark):
    values = ["Jul-2020", "Jan-2025", "2020-07", "July-2020", None, "Foo-2020"]
    rows = _one_col(spark, values).select(P.parse_month_label("v").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2020, 7, 1), dt.date(2025, 1, 1), None, None, None, None]


def test_date_from_parts(spark):
    df = spark.createDataFrame(
        [("2024", "2", "29"), ("2023", "2", "29"), (" 2021", "12 ", "1"), ("x", "1", "1"), (None, "1", "1"),
         ("2020", "13", "1"), ("2020", "1", "0")],
        "y string, m string, d string",
    )
    got = [r.x for r in df.select(P.date_from_parts("y", "m", "d").alias("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2021, 12, 1), None, None, None, None]


def test_parse_day_first(spark):
    values = ["1/2/2024", "01-02-2024", "1 Feb 2024", "1 February 2024", "2024-02-01", " 1/2/2024 ", "31/2/2024",
              "not a date", None]
    rows = _one_col(spark, values).select(P.parse_day_first("v", C.HOLIDAY_DATE_FORMATS).alias("d")).collect()
    feb1 = dt.date(2024, 2, 1)
    assert [r.d for r in rows] == [feb1] * 6 + [None, None, None]


def test_station_slug(spark):
    names = ["St. Ann's Station", "Central Station", "central", "  Wynyard  ", "Town Hall station", "Kings-Cross",
             "__x__", "Station", None, "Ünïcode Station"]
    rows = _one_col(spark, names).select("v", P.station_slug("v").alias("s")).collect()
    for r in rows:
        assert r.s == slug_py(r.v), repr(r.v)
    assert slug_py("St. Ann's Station") == "st_ann_s"


def test_month_keys(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 9), 2021, 3), (None, None, 3)], "d date, y int, m int")
    rows = df.select(P.month_key("d").alias("a"), P.month_key_from_parts("y", "m").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("2021-03", "2021-03"), (None, None)]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`Travel Mode ` int, ` Year` int")
    assert P.normalize_headers(df).columns == ["travel_mode", "year"]


def test_sql_string_quotes():
    assert P.sql_string("King's \\ Day") == "'King\\'s \\\\ Day'"


def test_canonical_mode_and_route_labels(spark):
    df = spark.createDataFrame([("BUS", 3), ("Light Rail", 0), (" bus", 714), (None, None), ("Coach", 5)],
                               "m string, c int")
    rows = df.select(L.canonical_mode("m").alias("a"), L.route_type_label("c").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        ("Bus", "Bus"), ("Light Rail", "Tram / Light Rail"), ("Other", "Rail Replacement Bus"),
        ("Other", "Other"), ("Other", "Other"),
    ]


def test_season_and_weather_category(spark):
    months = list(range(1, 13))
    rows = spark.createDataFrame([(m,) for m in months], "m int").select(L.season("m").alias("s")).collect()
    expect = {**{m: s for s, ms in C.SEASON_MONTHS.items() for m in ms}}
    assert [r.s for r in rows] == [expect.get(m, C.SEASON_FALLBACK) for m in months]
    w = spark.createDataFrame(
        [(12.0, 20.0), (10.0, None), (0.2, 35.0), (0.0, 30.0), (0.0, 15.0), (0.0, 22.0), (0.0, None)],
        "r double, t double",
    )
    got = [r.c for r in w.select(L.weather_category("r", "t").alias("c")).collect()]
    assert got == ["Heavy Rain", "Heavy Rain", "Rainy", "Hot", "Cool", "Clear / Mild", "Clear / Mild"]


def test_region_rules_first_match_wins(spark):
    pts = [(-33.87, 151.20), (-33.80, 151.00), (-33.80, 151.30), (-33.90, 151.10), (-33.98, 151.10), (None, 151.0),
           (-33.80, 151.10)]
    rows = spark.createDataFrame(pts, "lat double, lon double").select(L.region("lat", "lon").alias("r")).collect()
    assert [r.r for r in rows] == [
        "Sydney CBD", "Western Sydney", "Eastern Sydney", "Northern Sydney", "Northern Sydney", "Unknown",
        "Southern Sydney",
    ]


def test_bands(spark):
    df = spark.createDataFrame([(0.7, 20.0, 15), (0.5, 10.0, 8), (0.49, 9.9, 7), (None, None, None)],
                               "s double, p double, d int")
    rows = df.select(L.pressure_category("s").alias("a"), L.forecast_error_category("p").alias("b"),
                     L.rainfall_month_category("d").alias("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("High Peak Pressure", "High Forecast Error", "High Rainfall Month"),
        ("Medium Peak Pressure", "Medium Forecast Error", "Moderate Rainfall Month"),
        ("Low Peak Pressure", "Low Forecast Error", "Low Rainfall Month"),
        ("Low Peak Pressure", "Unknown", "Low Rainfall Month"),
    ]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, -2.0), (1.0, None)], "n double, d double")
    rows = df.select(L.guarded_ratio("n", "d").alias("a"), L.guarded_ratio("n", "d", "nonzero", None).alias("b"))
    assert [tuple(r) for r in rows.collect()] == [(0.5, 0.5), (0.0, None), (0.0, -0.5), (0.0, None)]


def test_parsers_stay_in_codegen(spark):
    plan = _one_col(spark, ["1"]).select(P.parse_count_lenient("v"), P.station_slug("v"))
    assert "PythonUDF" not in plan._jdf.queryExecution().executedPlan().toString()


def test_station_counts_are_parsed_in_methods_that_the_jvm_compiles(spark):
    counts = [names[0] for names in cleaning.STATION_COUNT_HEADERS.values()]
    raw = spark.createDataFrame([("2022", "Ash Station", *["1,204", "-"] * 5)], ["year", "station", *counts])
    flow = star.fact_station_flow(cleaning.clean_station_counts(raw))
    assert [flow.first()[c] for c in ("morning_entries", "morning_exits", "total_flow")] == [1204.0, 0.0, 1204.0]
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", flow._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000  # longer methods are never compiled


def test_a_count_is_mapped_only_once(spark):
    plan = _one_col(spark, ["1"]).select(P.parse_count_lenient("v").alias("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(") == 2  # one for '-', one for ','
