"""Estimate each machine's baseline fuel consumption while active, using sigma clipping.

Each pass computes the mean and population standard deviation of the remaining values and removes outliers
too far from the mean. Passes repeat until no values are removed.

The retained values always form an interval, so a machine's state between passes is one summary row. The values
are shuffled once, with skewed machines salted into multiple slices; after that only the summaries are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import cached, written
from seamline.cluster.session import get_num_shuffle_partitions
from seamline.operators.fleet import filter_active_fuel_readings
from seamline.operators.ordering import newest_per_key

VALUES_PER_SLICE = 1_000_000

_MACHINE_KEYS = ["equipment_id"]
_SLICE_KEYS = ["equipment_id", "slice"]


@dataclass(frozen=True)
class SigmaClipConfig:
    """Remove values beyond ``deviations`` standard deviations plus ``slack``, for at most ``max_passes`` passes."""

    deviations: float = 3.0
    slack: float = 1e-9
    max_passes: int = 10


def clipped_fuel_baseline(
    sensors: DataFrame,
    config: SigmaClipConfig = SigmaClipConfig(),
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Return each machine's mean, min and max after clipping, and the number of passes that removed values."""
    readings = filter_active_fuel_readings(sensors).select(
        "equipment_id", "timestamp", F.col("fuel_consumption").alias("fuel")
    )
    num_slices = F.ceil(F.count("*") / values_per_slice).cast("int").alias("slices")
    states = [
        written(
            readings.groupBy(*_MACHINE_KEYS).agg(
                F.count("*").alias("readings"), num_slices, *_summary_aggs(0)
            )
        )
    ]

    fuel = F.col("fuel")
    is_retained = fuel.between(F.col("lowest_kept"), F.col("highest_kept"))
    is_inlier = (
        F.abs(fuel - F.col("baseline_fuel"))
        <= config.deviations * F.col("stddev") + config.slack
    )
    with cached(_partition_by_slice(readings, states[0])) as salted_readings:
        while len(states) <= config.max_passes and not states[-1].isEmpty():
            bounds = states[-1].withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
            clipped = (
                salted_readings.join(bounds.hint("shuffle_hash"), _SLICE_KEYS)
                .filter(is_retained & is_inlier)
                .groupBy(
                    *_MACHINE_KEYS,
                    "readings",
                    "slices",
                    F.col("kept").alias("kept_before"),
                )
                .agg(*_summary_aggs(len(states)))
            )
            states.append(
                written(
                    clipped.filter(F.col("kept") < F.col("kept_before")).drop(
                        "kept_before"
                    )
                )
            )
    return newest_per_key(
        reduce(DataFrame.unionByName, states).drop("slices", "stddev"),
        _MACHINE_KEYS,
        ["rounds"],
    )


def _summary_aggs(num_passes: int) -> list[Column]:
    """Return the summary aggregates for a pass. The mean is clamped, as rounding could push it outside [min, max]."""
    min_fuel, max_fuel = F.min("fuel"), F.max("fuel")
    return [
        F.count("*").alias("kept"),
        F.lit(num_passes).alias("rounds"),
        F.least(F.greatest(F.avg("fuel"), min_fuel), max_fuel).alias("baseline_fuel"),
        min_fuel.alias("lowest_kept"),
        max_fuel.alias("highest_kept"),
        F.stddev_pop("fuel").alias("stddev"),
    ]


def _partition_by_slice(readings: DataFrame, machine_stats: DataFrame) -> DataFrame:
    """Repartition by machine and slice. The salt includes the input partition id, so duplicates stay spread out."""
    hot_keys = machine_stats.filter(F.col("slices") > 1).select(
        *_MACHINE_KEYS, "slices"
    )
    with_slice_counts = lookup_join(
        readings,
        hot_keys,
        _MACHINE_KEYS,
        key_counts=machine_stats.select(
            *_MACHINE_KEYS, F.col("readings").alias("count")
        ),
    )
    salt = F.pmod(
        F.hash("timestamp", "fuel", F.spark_partition_id()),
        F.coalesce("slices", F.lit(1)),
    )
    salted_readings = with_slice_counts.select(
        "equipment_id", salt.alias("slice"), "fuel"
    )
    return salted_readings.repartition(
        get_num_shuffle_partitions(readings.sparkSession), *_SLICE_KEYS
    )
