"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each query runs over the raw feeds registered as views under their feed names. The
clean and star-schema tables are restated as common table expressions in ``STAR_CTES``,
written from the table definitions rather than from the Spark code, so comparing a
Spark job with its SQL checks both. Model-dependent and approximate queries have no
reference SQL.
"""

from __future__ import annotations

from transitlens import config as C
from transitlens.schemas import STAR_TABLES


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _lenient(x: str) -> str:
    return f"COALESCE(TRY_CAST(trim(replace(replace({x}, ',', ''), '-', '0')) AS DOUBLE), 0.0)"


def _slug(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace(replace(lower({x}), ' station', ''), '[^a-z0-9]+', '_', 'g'), "
        "'^_+|_+$', '', 'g')"
    )


def _date_parts() -> str:
    parts = ", ".join(f"TRY_CAST(trim({c}) AS INTEGER)" for c in ("year", "month", "day"))
    return f"TRY_CAST(printf('%04d-%02d-%02d', {parts}) AS DATE)"


def _season(m: str) -> str:
    return (f"CASE WHEN {m} IN (12, 1, 2) THEN 'Summer' WHEN {m} IN (3, 4, 5) THEN 'Autumn' "
            f"WHEN {m} IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END")


def _canonical(m: str) -> str:
    return (f"CASE lower({m}) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' "
            f"WHEN 'metro' THEN 'Metro' WHEN 'light rail' THEN 'Light Rail' ELSE 'Other' END")


_SUPPLEMENT = ", ".join(
    "(DATE '{}', '{}')".format(d, n.replace("'", "''")) for d, n in C.HOLIDAY_SUPPLEMENT
)

_ROUTE_LABELS = " ".join(f"WHEN {k} THEN '{v}'" for k, v in C.ROUTE_TYPE_LABELS.items())

_BANDS = {
    "morning": ("entries_06_10", "exits_06_10"),
    "midday": ("entries_10_15", "exits_10_15"),
    "evening": ("entries_15_19", "exits_15_19"),
    "night": ("entries_19_06", "exits_19_06"),
    "total": ("entries_24h", "exits_24h"),
}

_GATE_COUNTS = ",\n    ".join(
    f"{_lenient(e)} AS {b}_entries, {_lenient(x)} AS {b}_exits" for b, (e, x) in _BANDS.items()
)

STAR_CTES = f"""
clean_trips AS (
  SELECT ym AS year_month, CAST(year(ym) AS INTEGER) AS year, CAST(month(ym) AS INTEGER) AS month,
         monthname(ym) AS month_name, card_type, travel_mode AS transport_mode,
         CAST(NULLIF(trim(replace(trip, ',', '')), '') AS DOUBLE) AS trip_count
  FROM (SELECT CAST(try_strptime(year_month, '%b-%Y') AS DATE) AS ym, card_type, travel_mode, trip
        FROM trip_counts) t
  WHERE ym BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
fact_trips AS (SELECT strftime(year_month, '%Y-%m') AS month_id, * FROM clean_trips),
gc AS (
  SELECT CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) AS year,
         {_trim('station')} AS station_name,
    {_GATE_COUNTS}
  FROM gate_counts
  WHERE isfinite(TRY_CAST(trim(year) AS DOUBLE))
),
clean_station_counts AS (
  SELECT year, {_slug('station_name')} AS station_id, station_name,
         morning_entries, morning_exits, midday_entries, midday_exits, evening_entries, evening_exits,
         night_entries, night_exits, total_entries, total_exits,
         total_entries + total_exits AS total_flow,
         morning_entries + morning_exits AS morning_total_flow,
         midday_entries + midday_exits AS midday_total_flow,
         evening_entries + evening_exits AS evening_total_flow,
         night_entries + night_exits AS night_total_flow,
         (morning_entries + morning_exits) + (evening_entries + evening_exits) AS peak_total_flow,
         total_entries - total_exits AS entry_exit_imbalance,
         CASE WHEN total_entries + total_exits > 0
              THEN ((morning_entries + morning_exits) + (evening_entries + evening_exits)) / (total_entries + total_exits)
              ELSE 0.0 END AS bottleneck_score
  FROM gc WHERE year BETWEEN 2020 AND 2025
),
fact_station_flow AS (SELECT CAST(year AS VARCHAR) || '_' || station_id AS station_flow_id, * FROM clean_station_counts),
rain_p AS (
  SELECT * FROM (SELECT {_date_parts()} AS date, TRY_CAST(trim(rainfall_amount_mm) AS DOUBLE) AS rainfall,
                        quality AS rainfall_quality FROM rain_daily) r
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
tmax_p AS (
  SELECT * FROM (SELECT {_date_parts()} AS date, TRY_CAST(trim(max_temperature_c) AS DOUBLE) AS max_temp,
                        quality AS max_temp_quality FROM temp_max_daily) x
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
tmin_p AS (
  SELECT * FROM (SELECT {_date_parts()} AS date, TRY_CAST(trim(min_temperature_c) AS DOUBLE) AS min_temp,
                        quality AS min_temp_quality FROM temp_min_daily) n
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
rain_max AS (
  SELECT COALESCE(r.date, x.date) AS date, r.rainfall, r.rainfall_quality, x.max_temp, x.max_temp_quality
  FROM rain_p r FULL OUTER JOIN tmax_p x ON r.date = x.date
),
clean_weather AS (
  SELECT COALESCE(a.date, n.date) AS date,
         COALESCE(a.rainfall, 0.0) AS rainfall_mm, a.max_temp, n.min_temp,
         COALESCE(a.rainfall, 0.0) > 0 AS is_rainy,
         CASE WHEN COALESCE(a.rainfall, 0.0) >= 10 THEN 'Heavy Rain'
              WHEN COALESCE(a.rainfall, 0.0) > 0 THEN 'Rainy'
              WHEN a.max_temp >= 30 THEN 'Hot'
              WHEN a.max_temp <= 15 THEN 'Cool'
              ELSE 'Clear / Mild' END AS weather_category,
         a.rainfall_quality, a.max_temp_quality, n.min_temp_quality
  FROM rain_max a FULL OUTER JOIN tmin_p n ON a.date = n.date
),
dim_weather AS (SELECT date, rainfall_mm, max_temp, min_temp, is_rainy, weather_category FROM clean_weather),
hol AS (
  SELECT CAST(COALESCE(try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%d-%m-%Y'), try_strptime(t, '%d %b %Y'),
                       try_strptime(t, '%d %B %Y'), try_strptime(t, '%Y-%m-%d')) AS DATE) AS date, holiday_name
  FROM (SELECT {_trim('date')} AS t, {_trim('holiday_name')} AS holiday_name FROM holiday_list) h
),
clean_holidays AS (
  SELECT DISTINCT date, holiday_name, TRUE AS is_holiday FROM (
    SELECT date, holiday_name FROM hol WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
    UNION ALL
    SELECT * FROM (VALUES {_SUPPLEMENT}) s(date, holiday_name)
  ) u
),
cal AS (SELECT CAST(range AS DATE) AS date FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)),
dim_date AS (
  SELECT c.date, CAST(year(c.date) AS INTEGER) AS year, CAST(quarter(c.date) AS INTEGER) AS quarter,
         CAST(month(c.date) AS INTEGER) AS month, monthname(c.date) AS month_name,
         CAST(day(c.date) AS INTEGER) AS day, CAST(isodow(c.date) - 1 AS INTEGER) AS weekday,
         dayname(c.date) AS weekday_name, isodow(c.date) >= 6 AS is_weekend,
         COALESCE(h.is_holiday, FALSE) AS is_holiday, COALESCE(h.holiday_name, 'Non-Holiday') AS holiday_name,
         {_season('month(c.date)')} AS season, strftime(c.date, '%Y-%m') AS year_month
  FROM cal c LEFT JOIN clean_holidays h ON h.date = c.date
),
stops AS (
  SELECT stop_id, {_trim('stop_name')} AS station_name,
         TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon
  FROM gtfs_stops
),
dim_station AS (
  SELECT DISTINCT {_slug('station_name')} AS station_id, stop_id AS station_id_gtfs, station_name,
         lat AS stop_lat, lon AS stop_lon,
         CASE WHEN lat IS NULL OR lon IS NULL THEN 'Unknown'
              WHEN lat BETWEEN -33.90 AND -33.84 AND lon BETWEEN 151.18 AND 151.23 THEN 'Sydney CBD'
              WHEN lon < 151.05 THEN 'Western Sydney'
              WHEN lon > 151.23 THEN 'Eastern Sydney'
              WHEN lat < -33.82 THEN 'Northern Sydney'
              WHEN lat > -33.96 THEN 'Southern Sydney'
              ELSE 'Inner Sydney' END AS region
  FROM stops
  WHERE lat BETWEEN -38 AND -28 AND lon BETWEEN 140 AND 154
),
dim_route AS (
  SELECT DISTINCT route_id, agency_id, route_short_name, route_long_name,
         TRY_CAST(trim(route_type) AS INTEGER) AS route_type,
         CASE TRY_CAST(trim(route_type) AS INTEGER) {_ROUTE_LABELS} ELSE 'Other' END AS transport_mode
  FROM gtfs_routes
),
monthly_weather AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         strftime(min(date), '%Y-%m') AS month_id,
         avg(rainfall_mm) AS avg_rainfall_mm, sum(rainfall_mm) AS total_rainfall_mm,
         count(*) FILTER (WHERE is_rainy) AS rainy_days,
         avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp
  FROM dim_weather GROUP BY 1, 2
),
monthly_trend AS (
  SELECT year, month, month_name, sum(trip_count) AS total_trips FROM fact_trips GROUP BY 1, 2, 3
),
demand_with_weather AS (
  SELECT t.year, t.month, t.month_name, t.total_trips, printf('%04d-%02d', t.year, t.month) AS month_id,
         w.avg_rainfall_mm, w.total_rainfall_mm, w.rainy_days, w.avg_max_temp, w.avg_min_temp
  FROM monthly_trend t LEFT JOIN monthly_weather w
    ON w.year = t.year AND w.month = t.month AND w.month_id = printf('%04d-%02d', t.year, t.month)
),
forecast_dataset AS (
  SELECT s.year_month, s.year, s.month, s.month_name, s.transport_mode, s.trip_count,
         strftime(s.year_month, '%Y-%m') AS month_id,
         w.avg_rainfall_mm, w.total_rainfall_mm, w.rainy_days, w.avg_max_temp, w.avg_min_temp
  FROM (SELECT year_month, year, month, month_name, transport_mode, COALESCE(sum(trip_count), 0.0) AS trip_count
        FROM fact_trips
        WHERE year_month IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND month_name IS NOT NULL
          AND transport_mode IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5) s
  LEFT JOIN (SELECT DISTINCT month_id, avg_rainfall_mm, total_rainfall_mm, rainy_days, avg_max_temp, avg_min_temp
             FROM demand_with_weather) w
    ON w.month_id = strftime(s.year_month, '%Y-%m')
),
forecast_features AS (
  SELECT * FROM (
    SELECT *, CAST(quarter(year_month) AS INTEGER) AS quarter, CAST(month(year_month) AS INTEGER) AS month_num,
           {_season('month(year_month)')} AS season,
           lag(trip_count, 1) OVER w AS lag_1_demand,
           lag(trip_count, 3) OVER w AS lag_3_demand,
           CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                THEN avg(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_3m_avg,
           CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
                THEN avg(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_6m_avg
    FROM forecast_dataset
    WINDOW w AS (PARTITION BY transport_mode ORDER BY year_month)
  ) f
  WHERE lag_1_demand IS NOT NULL AND lag_3_demand IS NOT NULL AND rolling_3m_avg IS NOT NULL
    AND rolling_6m_avg IS NOT NULL
),
time_split AS (
  SELECT CASE WHEN year < {C.TEST_YEAR} THEN 'train' ELSE 'test' END AS split, year_month, month_id, transport_mode,
         trip_count, year, month_num, quarter, season, avg_rainfall_mm, total_rainfall_mm, rainy_days,
         avg_max_temp, avg_min_temp, lag_1_demand, lag_3_demand, rolling_3m_avg, rolling_6m_avg
  FROM forecast_features WHERE year <= {C.TEST_YEAR}
),
naive_forecast AS (
  SELECT year_month, month_id, transport_mode, trip_count AS actual_demand, lag_1_demand AS baseline_prediction
  FROM time_split WHERE split = 'test'
)
"""


def with_star(select: str) -> str:
    """A complete query: the star-schema CTEs followed by ``select``."""
    return "WITH " + STAR_CTES.strip() + "\n" + select.strip()


def _table(name: str) -> str:
    return with_star(f"SELECT * FROM {name}")


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


STAR_NAMES = list(STAR_TABLES)

MONTHLY_DEMAND_TREND_SQL = with_star("SELECT * FROM monthly_trend ORDER BY year, month")

TRANSPORT_MODE_DEMAND_SQL = with_star("""
SELECT transport_mode, sum(trip_count) AS total_trips, avg(trip_count) AS avg_monthly_trips
FROM fact_trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1""")

CARD_TYPE_DEMAND_SQL = with_star("""
SELECT card_type, sum(trip_count) AS total_trips, avg(trip_count) AS avg_monthly_trips
FROM fact_trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1""")

CANONICAL_MODE_DEMAND_SQL = with_star(f"""
SELECT {_canonical('transport_mode')} AS transport_mode, sum(trip_count) AS total_trips,
       avg(trip_count) AS avg_monthly_trips
FROM fact_trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1""")

YEARLY_MODE_DEMAND_SQL = with_star("""
SELECT year, transport_mode, sum(trip_count) AS total_trips FROM fact_trips GROUP BY 1, 2
ORDER BY year, total_trips DESC NULLS LAST, transport_mode""")

MONTHLY_SEASONALITY_SQL = with_star("""
SELECT month, month_name, transport_mode, avg(trip_count) AS avg_monthly_trips FROM fact_trips
GROUP BY 1, 2, 3 ORDER BY transport_mode, month""")

YEARLY_DEMAND_SQL = with_star("""
SELECT year, COALESCE(sum(trip_count), 0.0) AS trip_count FROM fact_trips GROUP BY 1 ORDER BY 1""")

YOY_MODE_DEMAND_SQL = with_star(f"""
, cutoff AS (
  SELECT max(month) AS m FROM fact_trips WHERE year = (SELECT max(year) FROM fact_trips)
), ytd AS (
  SELECT year, {_canonical('transport_mode')} AS transport_mode, sum(trip_count) AS total_trips
  FROM fact_trips WHERE month <= (SELECT m FROM cutoff) GROUP BY 1, 2
), prev AS (
  SELECT *, lag(total_trips) OVER (PARTITION BY transport_mode ORDER BY year) AS previous_year_trips FROM ytd
)
SELECT year, transport_mode, total_trips, previous_year_trips, total_trips - previous_year_trips AS yoy_change,
       CASE WHEN previous_year_trips IS NULL OR previous_year_trips = 0 THEN NULL
            ELSE (total_trips - previous_year_trips) * 100.0 / previous_year_trips END AS yoy_growth_pct
FROM prev WHERE transport_mode <> 'Other' ORDER BY year, transport_mode""")

DEMAND_OVERVIEW_SQL = with_star("""
, per_mode AS (
  SELECT year_month, year, month, month_name, transport_mode, COALESCE(sum(trip_count), 0.0) AS total_trips
  FROM fact_trips WHERE year_month IS NOT NULL AND transport_mode IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT *, sum(total_trips) OVER (PARTITION BY year_month) AS monthly_total_trips,
       CASE WHEN sum(total_trips) OVER (PARTITION BY year_month) > 0
            THEN total_trips / sum(total_trips) OVER (PARTITION BY year_month) ELSE 0.0 END AS mode_share
FROM per_mode ORDER BY year_month, transport_mode""")

YEARLY_STATION_FLOW_TREND_SQL = with_star("""
SELECT year, sum(total_entries) AS total_entries, sum(total_exits) AS total_exits, sum(total_flow) AS total_flow,
       avg(bottleneck_score) AS avg_bottleneck_score
FROM fact_station_flow GROUP BY 1 ORDER BY 1""")

TOP_STATION_FLOW_SQL = with_star(f"""
SELECT station_name, sum(total_entries) AS total_entries, sum(total_exits) AS total_exits,
       sum(total_flow) AS total_flow, avg(bottleneck_score) AS avg_bottleneck_score
FROM fact_station_flow GROUP BY 1 ORDER BY total_flow DESC NULLS LAST, station_name ASC NULLS LAST
LIMIT {C.TOP_STATIONS_K}""")

PEAK_STATION_PRESSURE_SQL = with_star(f"""
SELECT * FROM (
  SELECT station_name, sum(morning_total_flow) AS morning_peak_flow, sum(evening_total_flow) AS evening_peak_flow,
         sum(peak_total_flow) AS total_peak_flow, sum(total_flow) AS total_flow,
         sum(peak_total_flow) / sum(total_flow) AS peak_flow_share
  FROM fact_station_flow GROUP BY 1 HAVING sum(total_flow) > 0
) p ORDER BY peak_flow_share DESC, total_peak_flow DESC, station_name ASC NULLS LAST LIMIT {C.TOP_STATIONS_K}""")

ENTRY_EXIT_IMBALANCE_SQL = with_star(f"""
SELECT station_name, sum(total_entries) AS total_entries, sum(total_exits) AS total_exits,
       sum(entry_exit_imbalance) AS net_entry_exit_imbalance, abs(sum(entry_exit_imbalance)) AS abs_imbalance,
       sum(total_flow) AS total_flow
FROM fact_station_flow GROUP BY 1 HAVING sum(total_flow) > 0
ORDER BY abs_imbalance DESC, station_name ASC NULLS LAST LIMIT {C.TOP_STATIONS_K}""")

TOP_BOTTLENECK_STATIONS_SQL = with_star(f"""
SELECT station_name, avg(bottleneck_score) AS avg_bottleneck_score, sum(total_flow) AS total_flow
FROM fact_station_flow WHERE total_flow <> 0 GROUP BY 1
ORDER BY avg_bottleneck_score DESC, station_name ASC NULLS LAST LIMIT {C.TOP_BOTTLENECK_K}""")

STATION_LOCATIONS_SQL = with_star("""
SELECT station_id, arg_min(stop_lat, station_id_gtfs) AS stop_lat, arg_min(stop_lon, station_id_gtfs) AS stop_lon,
       arg_min(region, station_id_gtfs) AS region
FROM dim_station WHERE station_id IS NOT NULL GROUP BY 1""")

STATION_MART_SQL = with_star("""
, loc AS (
  SELECT station_id, arg_min(stop_lat, station_id_gtfs) AS stop_lat, arg_min(stop_lon, station_id_gtfs) AS stop_lon,
         arg_min(region, station_id_gtfs) AS region
  FROM dim_station WHERE station_id IS NOT NULL GROUP BY 1
)
SELECT f.*, l.stop_lat, l.stop_lon, COALESCE(l.region, 'Unmatched / Unknown') AS region,
       CASE WHEN f.bottleneck_score >= 0.70 THEN 'High Peak Pressure'
            WHEN f.bottleneck_score >= 0.50 THEN 'Medium Peak Pressure'
            ELSE 'Low Peak Pressure' END AS pressure_category
FROM fact_station_flow f LEFT JOIN loc l ON l.station_id = f.station_id""")

STATIONS_PER_REGION_SQL = with_star(f"""
SELECT station_id, station_id_gtfs, station_name, stop_lat, stop_lon, region FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY station_id_gtfs) AS rn FROM dim_station
) r WHERE rn <= {C.STOPS_PER_REGION_N} ORDER BY region, station_id_gtfs""")

STATION_NAME_SLUGS_SQL = with_star("""
SELECT station_name, station_id, count(*) AS row_count FROM clean_station_counts GROUP BY 1, 2""")

STATION_FLOW_STREAM_TOTALS_SQL = with_star("""
SELECT year, station_id, sum(total_entries) AS total_entries, sum(total_exits) AS total_exits,
       sum(total_flow) AS total_flow, count(*) AS row_count
FROM clean_station_counts GROUP BY 1, 2""")

MONTHLY_WEATHER_SQL = with_star("SELECT * FROM monthly_weather ORDER BY year, month")

DEMAND_WITH_WEATHER_SQL = with_star("SELECT * FROM demand_with_weather ORDER BY year, month")

# The fan-out join itself: every fact row meets every weather row of its month.
MONTHLY_DEMAND_WEATHER_SQL = with_star("""
SELECT t.year, t.month, t.month_name, printf('%04d-%02d', t.year, t.month) AS month_id,
       sum(t.trip_count) AS total_trips, avg(w.rainfall_mm) AS avg_rainfall_mm,
       sum(w.rainfall_mm) AS total_rainfall_mm,
       CAST(sum(CASE WHEN w.is_rainy THEN 1 ELSE 0 END) AS BIGINT) AS rainy_days,
       avg(w.max_temp) AS avg_max_temp, avg(w.min_temp) AS avg_min_temp
FROM fact_trips t LEFT JOIN dim_weather w ON year(w.date) = t.year AND month(w.date) = t.month
GROUP BY 1, 2, 3 ORDER BY 1, 2""")

WEATHER_DEMAND_RELATIONSHIP_SQL = with_star("""
SELECT t.month_id, t.year, t.month, t.month_name, t.transport_mode, t.total_trips,
       w.avg_rainfall_mm, w.total_rainfall_mm, w.rainy_days, w.avg_max_temp, w.avg_min_temp,
       CASE WHEN w.rainy_days >= 15 THEN 'High Rainfall Month' WHEN w.rainy_days >= 8 THEN 'Moderate Rainfall Month'
            ELSE 'Low Rainfall Month' END AS rainfall_month_category
FROM (SELECT month_id, year, month, month_name, transport_mode, sum(trip_count) AS total_trips
      FROM fact_trips GROUP BY 1, 2, 3, 4, 5) t
LEFT JOIN monthly_weather w ON w.month_id = t.month_id
ORDER BY t.year, t.month, t.transport_mode""")

WEATHER_NUMERIC_SUMMARY_SQL = with_star(_union([
    f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, min({m}) AS min,
       quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50, quantile_cont({m}, 0.75) AS p75,
       max({m}) AS max FROM clean_weather"""
    for m in ("rainfall_mm", "max_temp", "min_temp")
]))

HOLIDAYS_PER_YEAR_SQL = with_star("""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS holiday_count FROM clean_holidays GROUP BY 1 ORDER BY 1""")

TABLE_ROW_COUNTS_SQL = with_star(_union(
    [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in STAR_NAMES]
))

_KEYS = {
    "fact_trips": "month_id || card_type || transport_mode",
    "fact_station_flow": "station_flow_id",
    "dim_date": "date",
    "dim_station": "station_id_gtfs",
    "dim_route": "route_id",
    "dim_weather": "date",
}
_MISSING = {
    "fact_trips": "trip_count IS NULL",
    "fact_station_flow": "total_flow IS NULL",
    "dim_date": "date IS NULL",
    "dim_station": "station_id_gtfs IS NULL",
    "dim_route": "route_id IS NULL",
    "dim_weather": "rainfall_mm IS NULL OR max_temp IS NULL OR min_temp IS NULL",
}

DUPLICATE_KEYS_SQL = with_star(_union(
    [f"SELECT '{n}' AS table_name, count(*) - count(DISTINCT {k}) AS duplicate_count FROM {n}" for n, k in _KEYS.items()]
))

DATA_QUALITY_SUMMARY_SQL = with_star(_union([
    f"""SELECT '{n}' AS dataset, count(*) AS row_count, count(*) - count(DISTINCT {k}) AS duplicate_count,
       CAST(sum(CASE WHEN {_MISSING[n]} THEN 1 ELSE 0 END) AS BIGINT) AS missing_key_metric_count FROM {n}"""
    for n, k in _KEYS.items()
]))

NULL_COUNTS_SQL = with_star(_union([
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {n}"
    for n, schema in STAR_TABLES.items() for c in schema.names
]))

_PROFILED = (
    ("fact_trips", "transport_mode"), ("fact_trips", "card_type"), ("dim_weather", "weather_category"),
    ("dim_weather", "is_rainy"), ("dim_date", "is_weekend"), ("dim_date", "season"), ("dim_station", "region"),
)

VALUE_FREQUENCIES_SQL = with_star(_union([
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, lower(CAST({c} AS VARCHAR)) AS value, count(*) AS count
       FROM {t} WHERE {c} IS NOT NULL GROUP BY 3""" if c in ("is_rainy", "is_weekend") else
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count
       FROM {t} WHERE {c} IS NOT NULL GROUP BY 3"""
    for t, c in _PROFILED
]))

RANGE_AND_CARDINALITY_SQL = with_star("""
SELECT (SELECT min(year_month) FROM fact_trips) AS first_trip_month,
       (SELECT max(year_month) FROM fact_trips) AS last_trip_month,
       (SELECT min(year) FROM fact_station_flow) AS first_flow_year,
       (SELECT max(year) FROM fact_station_flow) AS last_flow_year,
       (SELECT count(DISTINCT station_name) FROM fact_station_flow) AS distinct_station_names,
       (SELECT min(date) FROM dim_weather) AS first_weather_date,
       (SELECT max(date) FROM dim_weather) AS last_weather_date""")

FORECAST_DATASET_SQL = with_star("SELECT * FROM forecast_dataset ORDER BY transport_mode, year_month")

FORECAST_FEATURES_SQL = with_star("SELECT * FROM forecast_features")

TIME_SPLIT_SQL = with_star("SELECT * FROM time_split")

NAIVE_FORECAST_SQL = with_star("SELECT * FROM naive_forecast")

NAIVE_FORECAST_METRICS_SQL = with_star("""
SELECT 'Naive Baseline' AS model, avg(abs(actual_demand - baseline_prediction)) AS MAE,
       sqrt(avg((actual_demand - baseline_prediction) ^ 2)) AS RMSE,
       100.0 * avg(CASE WHEN actual_demand > 1000 THEN abs(actual_demand - baseline_prediction) / actual_demand END)
         AS Adjusted_MAPE,
       CASE WHEN sum(abs(actual_demand)) <> 0
            THEN 100.0 * sum(abs(actual_demand - baseline_prediction)) / sum(abs(actual_demand)) END AS WMAPE,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual_demand) = 0 THEN CASE WHEN avg((actual_demand - baseline_prediction) ^ 2) = 0
                                                      THEN 1.0 ELSE 0.0 END
            ELSE 1.0 - avg((actual_demand - baseline_prediction) ^ 2) / var_pop(actual_demand) END AS R2
FROM naive_forecast""")

RAW_FEED_READ_SQL = _union([
    f"SELECT '{n}' AS feed, count(*) AS row_count, CAST({k} AS BIGINT) AS column_count FROM {n}"
    for n, k in (
        ("trip_counts", 6), ("gate_counts", 16), ("gtfs_stops", 8), ("gtfs_routes", 6),
        ("rain_daily", 8), ("temp_max_daily", 8), ("temp_min_daily", 8), ("holiday_list", 3),
    )
])

_LISTING = {
    "fact_trips": 8, "fact_station_flow": 22, "dim_date": 13, "dim_station": 6, "dim_route": 6, "dim_weather": 6,
}

STAR_SCHEMA_LISTING_SQL = with_star(_union(
    [f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST({k} AS BIGINT) AS column_count FROM {n}"
     for n, k in _LISTING.items()]
))

CATALOG_LISTING_SQL = TABLE_ROW_COUNTS_SQL

CLEAN_LAYER_LISTING_SQL = with_star(_union(
    [f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST({k} AS BIGINT) AS column_count FROM {n}"
     for n, k in (("clean_trips", 7), ("clean_station_counts", 21), ("clean_weather", 9), ("dim_date", 13),
                  ("dim_station", 6), ("dim_route", 6))]
))


STATION_FLOW_YOY_SQL = with_star("""
SELECT station_name, year, row_count, total_flow, previous_year_flow,
       total_flow - previous_year_flow AS flow_change,
       CASE WHEN previous_year_flow <> 0 THEN (total_flow - previous_year_flow) * 100.0 / previous_year_flow END
         AS flow_growth_pct
FROM (
  SELECT *, CASE WHEN lag(year) OVER w = year - 1 THEN lag(total_flow) OVER w END AS previous_year_flow
  FROM (SELECT station_name, year, count(*) AS row_count, sum(total_flow) AS total_flow
        FROM fact_station_flow GROUP BY 1, 2) y
  WINDOW w AS (PARTITION BY station_name ORDER BY year)
) p
ORDER BY station_name NULLS LAST, year""")

_CORRELATION_PARTS = [
    f"""SELECT '{m}' AS weather_feature, count(*) FILTER (WHERE {m} IS NOT NULL AND total_trips IS NOT NULL) AS months,
       CASE WHEN var_pop(total_trips) FILTER (WHERE {m} IS NOT NULL) > 0
             AND var_pop({m}) FILTER (WHERE total_trips IS NOT NULL) > 0
            THEN corr(total_trips, {m}) END AS correlation,
       CASE WHEN var_pop({m}) FILTER (WHERE total_trips IS NOT NULL) > 0 THEN regr_slope(total_trips, {m}) END AS slope,
       CASE WHEN var_pop({m}) FILTER (WHERE total_trips IS NOT NULL) > 0 THEN regr_intercept(total_trips, {m}) END
         AS intercept
FROM demand_with_weather"""
    for m in ("avg_rainfall_mm", "total_rainfall_mm", "rainy_days", "avg_max_temp", "avg_min_temp")
]

WEATHER_DEMAND_CORRELATION_SQL = with_star(
    "SELECT * FROM (" + _union(_CORRELATION_PARTS) + ") c ORDER BY abs(correlation) DESC NULLS LAST, weather_feature"
)

RAINFALL_CATEGORY_DEMAND_SQL = with_star("""
, rel AS (
  SELECT t.transport_mode, t.total_trips,
         CASE WHEN w.rainy_days >= 15 THEN 'High Rainfall Month' WHEN w.rainy_days >= 8 THEN 'Moderate Rainfall Month'
              ELSE 'Low Rainfall Month' END AS rainfall_month_category
  FROM (SELECT month_id, transport_mode, sum(trip_count) AS total_trips FROM fact_trips GROUP BY 1, 2) t
  LEFT JOIN monthly_weather w ON w.month_id = t.month_id
)
SELECT rainfall_month_category, transport_mode, count(*) AS month_count, sum(total_trips) AS total_trips,
       avg(total_trips) AS avg_monthly_trips
FROM rel GROUP BY 1, 2""")

HOLIDAY_MONTH_DEMAND_SQL = with_star("""
SELECT t.month_id, t.year, t.month, t.month_name, t.transport_mode, t.total_trips,
       c.holiday_days, c.calendar_days,
       CASE WHEN c.calendar_days > 0 THEN t.total_trips / c.calendar_days END AS avg_daily_trips
FROM (SELECT month_id, year, month, month_name, transport_mode, sum(trip_count) AS total_trips
      FROM fact_trips GROUP BY 1, 2, 3, 4, 5) t
LEFT JOIN (SELECT year, month, count(DISTINCT date) AS calendar_days,
                  count(DISTINCT CASE WHEN is_holiday THEN date END) AS holiday_days
           FROM dim_date GROUP BY 1, 2) c ON c.year = t.year AND c.month = t.month""")

STATION_REGION_FLOW_SQL = with_star("""
, loc AS (
  SELECT station_id, arg_min(region, station_id_gtfs) AS region
  FROM dim_station WHERE station_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT f.year, COALESCE(l.region, 'Unmatched / Unknown') AS region, count(DISTINCT f.station_id) AS station_count,
         count(*) AS row_count, sum(f.total_entries) AS total_entries, sum(f.total_exits) AS total_exits,
         sum(f.total_flow) AS total_flow
  FROM fact_station_flow f LEFT JOIN loc l ON l.station_id = f.station_id GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(total_flow) OVER (PARTITION BY year) > 0
               THEN total_flow * 100.0 / sum(total_flow) OVER (PARTITION BY year) END AS flow_share_pct
FROM r""")

CANONICAL_MODE_SHARE_TREND_SQL = with_star(f"""
SELECT year, transport_mode, total_trips, sum(total_trips) OVER (PARTITION BY year) AS year_total_trips,
       CASE WHEN sum(total_trips) OVER (PARTITION BY year) > 0
            THEN total_trips * 100.0 / sum(total_trips) OVER (PARTITION BY year) END AS mode_share_pct
FROM (SELECT year, {_canonical("transport_mode")} AS transport_mode, sum(trip_count) AS total_trips
      FROM fact_trips GROUP BY 1, 2) t""")

STATION_DAY_TYPE_FLOW_SQL = with_star(f"""
, gcd AS (
  SELECT CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) AS year, {_trim('station')} AS station_name,
         {_trim('day_type')} AS day_type,
    {_GATE_COUNTS}
  FROM gate_counts
  WHERE isfinite(TRY_CAST(trim(year) AS DOUBLE))
)
SELECT station_name, year, day_type, count(*) AS row_count, sum(total_entries) AS total_entries,
       sum(total_exits) AS total_exits, sum(total_entries + total_exits) AS total_flow,
       avg(CASE WHEN total_entries + total_exits > 0
                THEN ((morning_entries + morning_exits) + (evening_entries + evening_exits))
                     / (total_entries + total_exits)
                ELSE 0.0 END) AS avg_bottleneck_score
FROM gcd WHERE year BETWEEN 2020 AND 2025
GROUP BY 1, 2, 3""")

ROUTES_PER_MODE_SQL = with_star("""
SELECT transport_mode, count(*) AS row_count, count(DISTINCT route_id) AS route_count,
       count(DISTINCT agency_id) AS agency_count
FROM dim_route GROUP BY 1""")

TIME_BAND_FLOW_SQL = with_star(_union([
    f"""SELECT year, '{b}' AS time_band, '{h}' AS band_hours, sum({b}_total_flow) AS band_flow,
       sum(total_flow) AS total_flow,
       CASE WHEN sum(total_flow) > 0 THEN sum({b}_total_flow) * 100.0 / sum(total_flow) END AS band_share_pct
FROM fact_station_flow GROUP BY year"""
    for b, h in (("morning", "06-10"), ("midday", "10-15"), ("evening", "15-19"), ("night", "19-06"))
]))


# Current gate counts: every delivery with its key, then the latest row of each key.
_COUNT_COLUMNS = ", ".join(f"{b}_{w}" for b in _BANDS for w in ("entries", "exits"))

_CURRENT_COUNTS = f"""
, gcm AS (
  SELECT *, {_slug('station_name')} AS station_id FROM (
    SELECT CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) AS year, TRY_CAST(trim(month) AS INTEGER) AS month,
           {_trim('station')} AS station_name, gate, day_type,
    {_GATE_COUNTS}, CAST(loaded_at AS TIMESTAMP) AS loaded_at
    FROM gate_counts
    WHERE isfinite(TRY_CAST(trim(year) AS DOUBLE))
  ) g WHERE year BETWEEN 2020 AND 2025
),
current_gate_counts AS (
  SELECT year, month, station_id, gate, day_type, {_COUNT_COLUMNS}, loaded_at,
         count(*) OVER (PARTITION BY year, month, station_id, gate, day_type) AS delivery_count
  FROM gcm
  WHERE month BETWEEN 1 AND 12 AND station_id IS NOT NULL AND gate IS NOT NULL AND day_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, month, station_id, gate, day_type ORDER BY loaded_at DESC,
    {_COUNT_COLUMNS.replace(',', ' DESC,')} DESC) = 1
)
"""

CURRENT_GATE_COUNTS_SQL = with_star(f"{_CURRENT_COUNTS} SELECT * FROM current_gate_counts")

STATION_FLOW_ANOMALIES_SQL = with_star(f"""{_CURRENT_COUNTS}
, monthly_flow AS (
  SELECT station_id, make_date(year, month, 1) AS year_month, sum(total_entries + total_exits) AS flow
  FROM current_gate_counts GROUP BY 1, 2
),
past AS (
  SELECT *, count(*) OVER w AS n, min(flow) OVER w AS lowest, max(flow) OVER w AS highest,
         avg(flow) OVER w AS usual_flow, stddev_samp(flow) OVER w AS spread
  FROM monthly_flow
  WINDOW w AS (PARTITION BY station_id ORDER BY year_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT station_id, year_month, flow, usual_flow,
       CASE WHEN lowest < highest THEN (flow - usual_flow) / spread END AS deviation
FROM past
WHERE n = 12 AND abs(flow - usual_flow) > CASE WHEN lowest < highest THEN 3 * spread ELSE 0 END""")

_DELIVERED_TRIPS = f"""
, delivered AS (
  SELECT ym AS year_month, year(ym) AS year, line, lower({_trim('card_type')}) AS card, lower({_trim('travel_mode')}) AS mode,
         loaded_at, COALESCE(CAST(NULLIF(trim(replace(trip, ',', '')), '') AS DOUBLE), 0) AS trips, row_number() OVER () AS row
  FROM (SELECT CAST(try_strptime(year_month, '%b-%Y') AS DATE) AS ym, * FROM trip_counts) t
  WHERE ym BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
)
"""

DEMAND_REVISIONS_SQL = with_star(f"""{_DELIVERED_TRIPS}
, versions AS (
  SELECT *, CASE WHEN line IS NULL THEN row END AS own,
         row_number() OVER (PARTITION BY year_month, line, card, mode, CASE WHEN line IS NULL THEN row END
                            ORDER BY loaded_at, trips DESC) AS from_first,
         row_number() OVER (PARTITION BY year_month, line, card, mode, CASE WHEN line IS NULL THEN row END
                            ORDER BY loaded_at DESC, trips DESC) AS from_last
  FROM delivered
),
figures AS (
  SELECT year_month, sum(trips) FILTER (WHERE from_first = 1) AS first_value,
         sum(trips) FILTER (WHERE from_last = 1) AS current_value
  FROM versions GROUP BY year_month, line, card, mode, own
),
months AS (
  SELECT year_month, count(*) AS figure_count, count(*) FILTER (WHERE first_value <> current_value) AS revised_count,
         sum(first_value) AS first_trips, sum(current_value) AS current_trips
  FROM figures GROUP BY 1
)
SELECT m.*, d.delivered_trips,
       CASE WHEN first_trips <> 0 THEN 100 * (current_trips - first_trips) / first_trips END AS revision_pct
FROM months m JOIN (SELECT year_month, sum(trips) AS delivered_trips FROM delivered GROUP BY 1) d USING (year_month)""")

OPERATOR_DEMAND_SQL = with_star(f"""{_DELIVERED_TRIPS}
, owners AS (
  SELECT {_trim('route_short_name')} AS line, CASE WHEN count(DISTINCT agency_id) > 1 THEN 'Multiple' ELSE min(agency_id) END AS agency_id
  FROM gtfs_routes WHERE route_short_name IS NOT NULL AND agency_id IS NOT NULL GROUP BY 1
)
SELECT CAST(year AS INTEGER) AS year, COALESCE(agency_id, 'Unmatched / Unknown') AS agency_id,
       count(DISTINCT {_trim('d.line')}) AS line_count, sum(trips) AS total_trips
FROM delivered d LEFT JOIN owners o ON o.line = {_trim('d.line')} GROUP BY 1, 2""")


def _rejects(feed: str, value: str, unreadable: str, in_range: str) -> str:
    return f"""SELECT '{feed}' AS feed, CASE WHEN {unreadable} THEN 'unreadable' ELSE 'out of range' END AS reason,
       count(*) AS rejected_rows
FROM (SELECT {value} FROM {feed}) v WHERE {unreadable} OR NOT ({in_range}) GROUP BY 1, 2"""


_IN_PERIOD = "day BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'"

CLEANING_REJECTS_SQL = with_star(_union([
    _rejects("trip_counts", "CAST(try_strptime(year_month, '%b-%Y') AS DATE) AS day", "day IS NULL", _IN_PERIOD),
    _rejects("gate_counts", "trunc(TRY_CAST(trim(year) AS DOUBLE)) AS year", "year IS NULL", "year BETWEEN 2020 AND 2025"),
    _rejects("gtfs_stops", "TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon",
             "lat IS NULL OR lon IS NULL", "lat BETWEEN -38 AND -28 AND lon BETWEEN 140 AND 154"),
    *[_rejects(feed, f"{_date_parts()} AS day", "day IS NULL", _IN_PERIOD)
      for feed in ("rain_daily", "temp_max_daily", "temp_min_daily")],
])) + f"""
UNION ALL
SELECT 'holiday_list', CASE WHEN date IS NULL THEN 'unreadable' ELSE 'out of range' END, count(*)
FROM hol WHERE date IS NULL OR NOT ({_IN_PERIOD.replace('day', 'date')}) GROUP BY 1, 2"""

# All pairs, which the Spark jobs avoid.
STATION_INTERCHANGES_SQL = with_star("""
, typed AS (
  SELECT DISTINCT stop_id, s.station_name, s.lat, s.lon, g.location_type, g.parent_station
  FROM stops s JOIN gtfs_stops g USING (stop_id) WHERE s.lat BETWEEN -38 AND -28 AND s.lon BETWEEN 140 AND 154
),
pairs AS (
  SELECT a.stop_id, a.station_name, b.stop_id AS other, 2 * 6371000 * asin(least(1.0, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
  FROM typed a LEFT JOIN typed b ON b.parent_station IS NULL AND b.location_type IS DISTINCT FROM '1'
  WHERE a.location_type = '1'
)
SELECT stop_id, station_name, count(other) FILTER (WHERE distance <= 400) AS nearby_stops,
       min(distance) FILTER (WHERE distance <= 400) AS nearest_stop_m
FROM pairs GROUP BY 1, 2""")

STATION_MATCH_CANDIDATES_SQL = with_star("""
, missing AS (
  SELECT station_id, sum(total_flow) AS total_flow FROM fact_station_flow
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM dim_station WHERE station_id IS NOT NULL)
  GROUP BY 1
),
candidates AS (
  SELECT DISTINCT d.station_id AS candidate_id FROM dim_station d JOIN gtfs_stops g ON g.stop_id = d.station_id_gtfs
  WHERE g.location_type = '1'
)
SELECT station_id, candidate_id, CAST(levenshtein(station_id, candidate_id) AS INTEGER) AS edit_distance, total_flow
FROM missing LEFT JOIN candidates ON TRUE
QUALIFY edit_distance IS NOT DISTINCT FROM min(edit_distance) OVER (PARTITION BY station_id)""")

_WEATHER_ORDER = ("date", "rainfall_mm", "max_temp", "min_temp", "is_rainy", "weather_category", "rainfall_quality",
                  "max_temp_quality", "min_temp_quality")
_FORWARD = ", ".join(f"{c} ASC NULLS LAST" for c in _WEATHER_ORDER)

ORDERED_PREVIEW_SQL = with_star(f"""
, placed AS (SELECT *, row_number() OVER (ORDER BY {_FORWARD}) AS place, count(*) OVER () AS n FROM clean_weather)
SELECT 'first' AS part, CAST(place AS INTEGER) AS position, {", ".join(_WEATHER_ORDER)} FROM placed WHERE place <= 5
UNION ALL
SELECT 'last', CAST(place - greatest(n - 5, 0) AS INTEGER), {", ".join(_WEATHER_ORDER)} FROM placed WHERE place > n - 5""")



def _refreshed(table: str, period: str, rows: str, total: str) -> str:
    return f"""SELECT '{table}' AS table_name, {period} AS period, count(*) FILTER (WHERE NOT late) AS rows_before,
       count(*) AS rows_after, COALESCE(sum({total}) FILTER (WHERE NOT late), 0) AS total_before, sum({total}) AS total_after
FROM (SELECT *, loaded_at >= TIMESTAMP '2025-07-01' AS late FROM {rows}) t GROUP BY 2 HAVING bool_or(late)"""


DASHBOARD_REFRESH_SQL = with_star(_DELIVERED_TRIPS + _CURRENT_COUNTS + _union([
    _refreshed("fact_trips", "strftime(year_month, '%Y-%m')", "delivered", "trips"),
    _refreshed("fact_station_flow", "CAST(year AS VARCHAR)", "gcm", "total_entries + total_exits"),
]))

# Seasonal adjustment by self joins on the month's number.
SEASONALLY_ADJUSTED_DEMAND_SQL = with_star(f"""
, months AS (
  SELECT year_month, {_canonical('transport_mode')} AS transport_mode, year * 12 + month AS number, month,
         sum(COALESCE(trip_count, 0)) AS total_trips
  FROM fact_trips GROUP BY ALL
),
trends AS (
  SELECT a.transport_mode, a.number, sum(b.total_trips * CASE WHEN abs(a.number - b.number) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend_trips
  FROM months a JOIN months b ON a.transport_mode = b.transport_mode AND abs(a.number - b.number) <= 6
  GROUP BY 1, 2 HAVING count(*) = 13
),
ratios AS (
  SELECT transport_mode, month, avg(total_trips / trend_trips) AS ratio FROM months JOIN trends USING (transport_mode, number)
  WHERE trend_trips > 0 GROUP BY 1, 2
),
means AS (SELECT transport_mode, avg(ratio) AS mean FROM ratios GROUP BY 1 HAVING count(*) = 12 AND avg(ratio) > 0)
SELECT year_month, transport_mode, total_trips, trend_trips, ratio / mean AS seasonal_factor,
       CASE WHEN ratio / mean <> 0 THEN total_trips / (ratio / mean) END AS adjusted_trips
FROM months LEFT JOIN trends USING (transport_mode, number) LEFT JOIN means USING (transport_mode)
LEFT JOIN ratios USING (transport_mode, month)""")

STEP_FREE_ACCESS_SQL = with_star(f"""
, platforms AS (
  SELECT {_slug(_trim('s.stop_name'))} AS station_id,
         CASE WHEN p.wheelchair_boarding IN ('1', '2') THEN p.wheelchair_boarding ELSE s.wheelchair_boarding END AS access
  FROM gtfs_stops s JOIN gtfs_stops p ON p.parent_station = s.stop_id
  WHERE s.location_type = '1' AND (p.location_type = '0' OR p.location_type IS NULL)
)
SELECT f.station_id, f.total_flow, count(p.station_id) AS platform_count, count(*) FILTER (WHERE access = '1') AS step_free_platforms,
       count(p.station_id) FILTER (WHERE access IS NULL OR access NOT IN ('1', '2')) AS unknown_platforms
FROM (SELECT station_id, sum(total_flow) AS total_flow FROM fact_station_flow WHERE station_id IS NOT NULL GROUP BY 1) f
LEFT JOIN platforms p USING (station_id) GROUP BY 1, 2""")

TRAIN_TRIPS_VS_GATE_ENTRIES_SQL = with_star(f"""{_DELIVERED_TRIPS}{_CURRENT_COUNTS}
, figures AS (
  SELECT * FROM delivered WHERE mode = 'train'
  QUALIFY line IS NULL OR row_number() OVER (PARTITION BY year_month, line, card ORDER BY loaded_at DESC, trips DESC) = 1
),
trips AS (SELECT year_month, sum(trips) AS train_trips FROM figures GROUP BY 1),
entries AS (SELECT make_date(year, month, 1) AS year_month, sum(total_entries) AS gate_entries FROM current_gate_counts GROUP BY 1),
ratios AS (
  SELECT year_month, train_trips, gate_entries, CASE WHEN train_trips <> 0 THEN gate_entries / train_trips END AS entries_per_trip
  FROM trips FULL JOIN entries USING (year_month)
)
SELECT *, 100 * (entries_per_trip / NULLIF((SELECT median(entries_per_trip) FROM ratios), 0) - 1) AS deviation_pct FROM ratios""")


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result SQL can state."""
    return {
        "raw_feed_read": RAW_FEED_READ_SQL,
        "clean_trips": _table("clean_trips"),
        "clean_station_counts": _table("clean_station_counts"),
        "clean_weather": _table("clean_weather"),
        "clean_holidays": _table("clean_holidays"),
        "fact_trips": _table("fact_trips"),
        "fact_station_flow": _table("fact_station_flow"),
        "dim_date": _table("dim_date"),
        "dim_station": _table("dim_station"),
        "dim_route": _table("dim_route"),
        "dim_weather": _table("dim_weather"),
        "monthly_demand_trend": MONTHLY_DEMAND_TREND_SQL,
        "transport_mode_demand": TRANSPORT_MODE_DEMAND_SQL,
        "card_type_demand": CARD_TYPE_DEMAND_SQL,
        "yearly_mode_demand": YEARLY_MODE_DEMAND_SQL,
        "monthly_seasonality": MONTHLY_SEASONALITY_SQL,
        "yearly_demand": YEARLY_DEMAND_SQL,
        "canonical_mode_demand": CANONICAL_MODE_DEMAND_SQL,
        "canonical_mode_share_trend": CANONICAL_MODE_SHARE_TREND_SQL,
        "yoy_mode_demand": YOY_MODE_DEMAND_SQL,
        "demand_overview": DEMAND_OVERVIEW_SQL,
        "yearly_station_flow_trend": YEARLY_STATION_FLOW_TREND_SQL,
        "top_station_flow": TOP_STATION_FLOW_SQL,
        "peak_station_pressure": PEAK_STATION_PRESSURE_SQL,
        "entry_exit_imbalance": ENTRY_EXIT_IMBALANCE_SQL,
        "top_bottleneck_stations": TOP_BOTTLENECK_STATIONS_SQL,
        "station_locations": STATION_LOCATIONS_SQL,
        "station_mart": STATION_MART_SQL,
        "stations_per_region": STATIONS_PER_REGION_SQL,
        "station_name_slugs": STATION_NAME_SLUGS_SQL,
        "station_flow_yoy": STATION_FLOW_YOY_SQL,
        "station_region_flow": STATION_REGION_FLOW_SQL,
        "station_day_type_flow": STATION_DAY_TYPE_FLOW_SQL,
        "routes_per_mode": ROUTES_PER_MODE_SQL,
        "time_band_flow": TIME_BAND_FLOW_SQL,
        "rainfall_category_demand": RAINFALL_CATEGORY_DEMAND_SQL,
        "holiday_month_demand": HOLIDAY_MONTH_DEMAND_SQL,
        "station_flow_stream_totals": STATION_FLOW_STREAM_TOTALS_SQL,
        "monthly_demand_stream": MONTHLY_DEMAND_TREND_SQL,
        "monthly_weather": MONTHLY_WEATHER_SQL,
        "demand_with_weather": DEMAND_WITH_WEATHER_SQL,
        "monthly_demand_weather": MONTHLY_DEMAND_WEATHER_SQL,
        "weather_demand_relationship": WEATHER_DEMAND_RELATIONSHIP_SQL,
        "weather_numeric_summary": WEATHER_NUMERIC_SUMMARY_SQL,
        "weather_demand_correlation": WEATHER_DEMAND_CORRELATION_SQL,
        "holidays_per_year": HOLIDAYS_PER_YEAR_SQL,
        "table_row_counts": TABLE_ROW_COUNTS_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
        "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
        "null_counts": NULL_COUNTS_SQL,
        "value_frequencies": VALUE_FREQUENCIES_SQL,
        "range_and_cardinality": RANGE_AND_CARDINALITY_SQL,
        "forecast_dataset": FORECAST_DATASET_SQL,
        "forecast_features": FORECAST_FEATURES_SQL,
        "time_split": TIME_SPLIT_SQL,
        "naive_forecast": NAIVE_FORECAST_SQL,
        "naive_forecast_metrics": NAIVE_FORECAST_METRICS_SQL,
        "star_schema_build": STAR_SCHEMA_LISTING_SQL,
        "star_schema_load": STAR_SCHEMA_LISTING_SQL,
        "catalog_publish": CATALOG_LISTING_SQL,
        "clean_layer_export": CLEAN_LAYER_LISTING_SQL,
        "current_gate_counts": CURRENT_GATE_COUNTS_SQL,
        "station_flow_anomalies": STATION_FLOW_ANOMALIES_SQL,
        "demand_revisions": DEMAND_REVISIONS_SQL,
        "operator_demand": OPERATOR_DEMAND_SQL,
        "cleaning_rejects": CLEANING_REJECTS_SQL,
        "station_interchanges": STATION_INTERCHANGES_SQL,
        "station_match_candidates": STATION_MATCH_CANDIDATES_SQL,
        "ordered_preview": ORDERED_PREVIEW_SQL,
        "dashboard_refresh": DASHBOARD_REFRESH_SQL,
        "seasonally_adjusted_demand": SEASONALLY_ADJUSTED_DEMAND_SQL,
        "step_free_access": STEP_FREE_ACCESS_SQL,
        "train_trips_vs_gate_entries": TRAIN_TRIPS_VS_GATE_ENTRIES_SQL,
    }
