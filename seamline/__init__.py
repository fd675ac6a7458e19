"""Seamline: mine production analytics on PySpark.

Builds daily metrics, quality reports, dashboard feeds and production forecasts from shift logs,
sensor readings and weather data.
"""

__version__ = "0.1.0"
