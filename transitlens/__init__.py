"""Transit demand analytics on Spark.

Cleans raw ridership, station gate-count, timetable, weather and holiday feeds into a
star schema, reports demand trends, station pressure, weather effects and data quality,
forecasts monthly demand with Spark MLlib and exports dashboard tables.
"""

__version__ = "0.1.0"
