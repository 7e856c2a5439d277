"""Parameters and lookup values shared by the cleaning, reporting and forecasting jobs.

Every threshold, box and label lives here so callers can pass their own values
instead of editing job code.
"""

from __future__ import annotations

import datetime as _dt

# Analysis period kept by every cleaning step, both years included.
PERIOD_START_YEAR = 2020
PERIOD_END_YEAR = 2025
PERIOD_START = _dt.date(2020, 1, 1)
PERIOD_END = _dt.date(2025, 12, 31)

# Year whose rows are held out to score the demand forecasts.
TEST_YEAR = 2025

# Rows loaded from this time on are the delivery that a refresh brings in.
DELIVERY_START = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)

# Report sizes.
TOP_STATIONS_K = 20
TOP_BOTTLENECK_K = 10
TOP_FEATURES_K = 15
STOPS_PER_REGION_N = 3

# Stop coordinates outside this box (degrees, bounds included) are not stops of the network.
STATE_LAT_RANGE = (-38.0, -28.0)
STATE_LON_RANGE = (140.0, 154.0)

# Coarse city regions for stops, first match wins. Each rule is a label and a list of
# (coordinate, operator, value) conditions over "lat" and "lon". The north and south rules
# are kept exactly as the source analysis wrote them, even though they look swapped.
REGION_RULES = (
    ("Sydney CBD", (("lat", ">=", -33.90), ("lat", "<=", -33.84), ("lon", ">=", 151.18), ("lon", "<=", 151.23))),
    ("Western Sydney", (("lon", "<", 151.05),)),
    ("Eastern Sydney", (("lon", ">", 151.23),)),
    ("Northern Sydney", (("lat", "<", -33.82),)),
    ("Southern Sydney", (("lat", ">", -33.96),)),
)
REGION_FALLBACK = "Inner Sydney"
REGION_UNKNOWN = "Unknown"
REGION_UNMATCHED = "Unmatched / Unknown"

# Street stops this near a station (metres along a sphere of the Earth's mean radius) are within a walk.
WALKING_DISTANCE_M = 400.0
EARTH_RADIUS_M = 6_371_000.0

# Operator labels of trips whose line no route or several operators' routes bear.
OPERATOR_UNMATCHED = "Unmatched / Unknown"
OPERATOR_SEVERAL = "Multiple"

# GTFS route_type codes and their readable transport mode labels; other codes are "Other".
ROUTE_TYPE_LABELS = {
    0: "Tram / Light Rail",
    1: "Subway / Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    7: "Funicular",
    100: "Railway Service",
    109: "Suburban Railway",
    700: "Bus Service",
    714: "Rail Replacement Bus",
    900: "Tram Service",
    1000: "Ferry Service",
}
ROUTE_TYPE_OTHER = "Other"

# Standard transport modes, matched on the lower-cased raw label; anything else is "Other".
CANONICAL_MODES = {
    "bus": "Bus",
    "train": "Train",
    "ferry": "Ferry",
    "metro": "Metro",
    "light rail": "Light Rail",
}
CANONICAL_OTHER = "Other"

# Southern-hemisphere seasons by calendar month; months not listed are "Spring".
SEASON_MONTHS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
}
SEASON_FALLBACK = "Spring"

# Daily weather categories: rainfall (mm) and maximum temperature (degrees C) thresholds.
HEAVY_RAIN_MM = 10.0
HOT_MAX_TEMP = 30.0
COOL_MAX_TEMP = 15.0

# Monthly rainfall categories by number of rainy days.
HIGH_RAINFALL_DAYS = 15
MODERATE_RAINFALL_DAYS = 8

# Station peak pressure categories by bottleneck score.
HIGH_PRESSURE_SCORE = 0.70
MEDIUM_PRESSURE_SCORE = 0.50

# Forecast error categories by absolute percentage error.
HIGH_FORECAST_ERROR_PCT = 20.0
MEDIUM_FORECAST_ERROR_PCT = 10.0

# Percentage errors are only taken where the actual demand exceeds this value.
MIN_ACTUAL_FOR_PCT_ERROR = 1000.0

# Day-first formats tried on each holiday date, in order.
HOLIDAY_DATE_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d MMM yyyy", "d MMMM yyyy", "yyyy-MM-dd")
DEFAULT_HOLIDAY_NAME = "Public Holiday"
NON_HOLIDAY_NAME = "Non-Holiday"

# Public holidays of 2024 and 2025 appended to the delivered holiday list (date, name).
HOLIDAY_SUPPLEMENT = (
    ("2024-01-01", "New Year's Day"),
    ("2024-01-26", "Australia Day"),
    ("2024-03-29", "Good Friday"),
    ("2024-03-30", "Easter Saturday"),
    ("2024-03-31", "Easter Sunday"),
    ("2024-04-01", "Easter Monday"),
    ("2024-04-25", "Anzac Day"),
    ("2024-06-10", "King's Birthday"),
    ("2024-10-07", "Labour Day"),
    ("2024-12-25", "Christmas Day"),
    ("2024-12-26", "Boxing Day"),
    ("2025-01-01", "New Year's Day"),
    ("2025-01-27", "Australia Day"),
    ("2025-04-18", "Good Friday"),
    ("2025-04-19", "Easter Saturday"),
    ("2025-04-20", "Easter Sunday"),
    ("2025-04-21", "Easter Monday"),
    ("2025-04-25", "Anzac Day"),
    ("2025-06-09", "King's Birthday"),
    ("2025-10-06", "Labour Day"),
    ("2025-12-25", "Christmas Day"),
    ("2025-12-26", "Boxing Day"),
)

# Random forest settings of the demand forecast.
FOREST_NUM_TREES = 300
FOREST_MAX_DEPTH = 8
FOREST_SEED = 42

# Relative accuracy of approximate profiling aggregates.
APPROX_DISTINCT_RSD = 0.01
APPROX_PERCENTILE_ACCURACY = 10000
