"""Where the test tables lie: the folder that TEST_DATA_DIR names."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]

FEEDS = (
    "trip_counts", "gate_counts", "gtfs_stops", "gtfs_routes",
    "rain_daily", "temp_max_daily", "temp_min_daily", "holiday_list",
)


def feeds_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
