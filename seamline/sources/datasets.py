"""Typed readers for the mine operator's datasets, stored in one directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seamline import schemas
from seamline.cluster import paths

SCHEMAS = {
    "mines": schemas.MINES,
    "production_logs": schemas.PRODUCTION_LOGS,
    "log_corrections": schemas.LOG_CORRECTIONS,
    "equipment_sensors": schemas.EQUIPMENT_SENSORS,
    "equipment_units": schemas.EQUIPMENT_UNITS,
    "weather_data": schemas.WEATHER_DATA,
    "weather_sites": schemas.WEATHER_SITES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "dump_lines": schemas.NUMBERED_LINES,
    "sensor_csv_lines": schemas.NUMBERED_LINES,
}


@dataclass(frozen=True)
class Datasets:
    """The datasets in a directory, read lazily and without schema inference."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the named dataset, which may be a single file or a directory."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read the named dataset, or return ``None`` if it does not exist."""
        return self.read(name) if paths.exists(self.spark, self._path(name)) else None

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def mines(self) -> DataFrame:
        """Mine dimension table; a mine may have multiple rows."""
        return self.read("mines")

    @property
    def logs(self) -> DataFrame:
        """Per-shift production logs with tonnage and quality grade."""
        return self.read("production_logs")

    @property
    def corrections(self) -> DataFrame:
        """Late-arriving and corrected production logs."""
        return self.read("log_corrections")

    @property
    def sensors(self) -> DataFrame:
        """Equipment sensor readings."""
        return self.read("equipment_sensors")

    @property
    def units(self) -> DataFrame:
        """Equipment dimension table with one row per unit, used to join readings to mines."""
        return self.read("equipment_units")

    @property
    def weather(self) -> DataFrame:
        """Observed weather, one row per date, at the reference location used for all mines."""
        return self.read("weather_data")

    @property
    def sites(self) -> DataFrame:
        """Coordinates for weather API requests, one row per location."""
        return self.read("weather_sites")

    @property
    def responses(self) -> DataFrame:
        """Log of all weather API calls and their raw responses."""
        return self.read("weather_responses")
