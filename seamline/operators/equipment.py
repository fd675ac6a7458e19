"""Daily utilization and fuel consumption from machine readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.measures import active_indicator, has_alert, percent
from seamline.functions.parsing import finite_or_null
from seamline.operators.scans import reading_date

READING_TOTAL_COLUMNS = ("readings", "active_readings", "fuel_sum", "fuel_readings")


def reading_total_aggs(count_column: str = "*") -> list[Column]:
    """Return additive aggregates of readings, aliased as ``READING_TOTAL_COLUMNS``, that roll up to a coarser grain.

    If readings are mixed with other rows, set ``count_column`` to a column that is non-null only for readings.
    """
    fuel = finite_or_null("fuel_consumption")
    aggs = (
        F.count(count_column),
        F.sum(active_indicator()),
        F.sum(fuel),
        F.count(fuel),
    )
    return [agg.alias(name) for agg, name in zip(aggs, READING_TOTAL_COLUMNS)]


def reading_total_rollup_aggs() -> list[Column]:
    """Return the aggregates that roll up the output of ``reading_total_aggs``."""
    return [F.sum(name).alias(name) for name in READING_TOTAL_COLUMNS]


def with_rates(totals: DataFrame, utilization_column: str = "utilization") -> DataFrame:
    """Add the percentage of active readings and ``avg_fuel_consumption`` to the output of ``reading_total_aggs``."""
    return totals.withColumns(
        {
            utilization_column: percent(F.col("active_readings"), F.col("readings")),
            "avg_fuel_consumption": F.try_divide("fuel_sum", "fuel_readings"),
        }
    )


def join_machine_keys(
    per_machine: DataFrame, units: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``keys`` from the machine registry, dropping unregistered machines and those with a null key."""
    return per_machine.join(
        units.select("equipment_id", *keys).dropna(subset=list(keys)), "equipment_id"
    )


def machine_day_totals(sensors: DataFrame) -> DataFrame:
    """Compute ``reading_total_aggs`` and ``alerts`` per ``date`` and machine."""
    return sensors.groupBy(reading_date(sensors).alias("date"), "equipment_id").agg(
        *reading_total_aggs(), F.count_if(has_alert()).alias("alerts")
    )


def pooled_and_fleet_rate_aggs() -> list[Column]:
    """Return reading- and machine-weighted utilization and fuel aggregates over a date's ``machine_day_totals``."""
    return [
        percent(F.sum("active_readings"), F.sum("readings")).alias(
            "utilization_pooled"
        ),
        F.avg(percent(F.col("active_readings"), F.col("readings"))).alias(
            "utilization_per_machine"
        ),
        F.try_divide(F.sum("fuel_sum"), F.sum("fuel_readings")).alias("fuel_pooled"),
        F.avg(F.try_divide("fuel_sum", "fuel_readings")).alias("fuel_per_machine"),
    ]


def daily_equipment_by_unit(sensors: DataFrame) -> DataFrame:
    """Compute ``readings``, ``utilization``, ``avg_fuel_consumption`` and ``alerts`` per date and machine."""
    return with_rates(machine_day_totals(sensors)).select(
        "date",
        "equipment_id",
        "readings",
        "utilization",
        "avg_fuel_consumption",
        "alerts",
    )


def daily_equipment_fleet(by_unit: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily ``equipment_utilization`` and ``avg_fuel_consumption``, weighting each machine equally."""
    return by_unit.groupBy(*keys, "date").agg(
        F.avg("utilization").alias("equipment_utilization"),
        F.avg("avg_fuel_consumption").alias("avg_fuel_consumption"),
    )


def daily_equipment_pooled(
    sensors: DataFrame, keys: Sequence[str] = (), units: DataFrame | None = None
) -> DataFrame:
    """Compute daily ``equipment_utilization`` and ``avg_fuel_consumption``, weighting each reading equally.

    If the readings lack ``keys``, pass the machine registry as ``units``. It is joined to each
    machine's daily totals, so a machine with many readings does not skew the join.
    """
    date = reading_date(sensors).alias("date")
    if units is None:
        totals = sensors.groupBy(*keys, date).agg(*reading_total_aggs())
    else:
        per_machine = sensors.groupBy("equipment_id", date).agg(*reading_total_aggs())
        keyed_totals = join_machine_keys(per_machine, units, keys)
        totals = keyed_totals.groupBy(*keys, "date").agg(*reading_total_rollup_aggs())
    return with_rates(totals, "equipment_utilization").select(
        *keys, "date", "equipment_utilization", "avg_fuel_consumption"
    )
