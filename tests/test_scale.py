"""Tests for the physical plan properties that let jobs scale on a large cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from seamline.cluster import paths, scratch
from seamline.operators import fleet, timelines
from seamline.operators.metrics import daily_metrics_full
from seamline.operators.ordering import sort_rows
from seamline.operators.scans import scan_production, scan_sensors
from seamline.plans.ingest import read_refresh_inputs
from seamline.queries import dashboards, equipment, forecasts, metrics, upkeep, weather
from seamline.sources.datasets import Datasets
from tests.support import with_row_counter, get_physical_plan

LAZY_JOINS = [
    metrics.mine_day_violations,
    metrics.site_daily_metrics,
    weather.site_weather_lookup,
    weather.weather_request_plan,
    upkeep.missing_shift_reports,
    dashboards.production_rollup,
    dashboards.mine_monthly_leaders,
    dashboards.fuel_per_ton_mined,
    dashboards.rain_production_correlation,
    dashboards.smoothed_mine_production,
    equipment.sensor_silence_gaps,
    equipment.alert_to_maintenance_delay,
    forecasts.mine_forecast_features,
]


@pytest.fixture
def data(spark, settings, awkward_data):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Datasets(spark, awkward_data)


def test_date_filters_are_pushed_down(data):
    assert "GreaterThanOrEqual(date,2024-03-01)" in get_physical_plan(
        scan_production(data.logs, "2024-03-01", "2024-03-31")
    )
    assert "LessThan(timestamp,2024-04-01" in get_physical_plan(
        scan_sensors(data.sensors, "2024-03-01", "2024-03-31")
    )
    assert "GreaterThanOrEqual(timestamp," in get_physical_plan(
        forecasts.forecast_features(data.spark, data.folder)
    )


def test_full_refresh_prunes_columns_and_shuffles_only_partial_aggregates(data):
    plan = get_physical_plan(daily_metrics_full(data.logs, data.sensors, data.weather))
    assert "GreaterThan(tons_extracted,0.0)" in plan
    assert not re.search("equipment_id|maintenance_alert|mine_id", plan)
    partial_agg_shuffles = re.findall(
        r"Exchange hash.*\n.*HashAggregate.*partial_", plan
    )
    assert plan.count("Exchange hashpartitioning") == len(partial_agg_shuffles)


def test_full_refresh_from_warehouse_prunes_timestamp_column(data, warehouse):
    plan = get_physical_plan(daily_metrics_full(*read_refresh_inputs(warehouse)))
    assert "fuel_consumption" in plan and "timestamp" not in plan


def test_mine_features_use_single_window_operator(data):
    assert (
        get_physical_plan(
            forecasts.mine_forecast_features(data.spark, data.folder)
        ).count("Window [")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        equipment.equipment_downtime_episodes,
        equipment.time_weighted_utilization,
        equipment.alert_to_maintenance_delay,
    ],
    ids=lambda query: query.__name__,
)
def test_windows_over_readings_are_partitioned_by_date(data, query):
    partition_specs = re.findall(
        r"windowspecdefinition\(([^(]*), timestamp#",
        get_physical_plan(query(data.spark, data.folder)),
    )
    assert partition_specs and all("date#" in spec for spec in partition_specs)


@pytest.mark.parametrize(
    "query",
    [
        dashboards.mine_monthly_leaders,
        dashboards.rain_scatter_sample,
        equipment.approx_dominant_machines,
    ],
    ids=lambda query: query.__name__,
)
def test_partial_top_k_is_applied_before_shuffle(data, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(data.spark, data.folder))
    )


def test_row_numbering_spreads_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(90_000, numPartitions=16).select(
        F.least(F.pmod(F.hash("id"), 3000), F.lit(1000)).alias("value")
    )
    numbered_df = sort_rows(skewed_df, "value")
    sorted_rows = sorted(numbered_df.collect())
    assert [row.row_no for row in sorted_rows] == list(range(1, 90_001))
    assert [row.value for row in sorted_rows] == sorted(
        row.value for row in skewed_df.collect()
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000
    )


@pytest.mark.parametrize(
    "operator",
    [timelines.silence_gaps, timelines.maintenance_delays],
    ids=lambda operator: operator.__name__,
)
def test_timelines_scan_readings_once(data, operator):
    sensors, row_counter = with_row_counter(data.sensors)
    operator(sensors).toArrow()
    assert row_counter.value == data.sensors.count()


def test_fuel_quantiles_scan_readings_once_and_use_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    readings = spark.range(60_000, numPartitions=4).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS equipment_id",
        "TIMESTAMP_NTZ '2024-03-01' AS timestamp",
        "'active' AS status",
        "sqrt(id) AS fuel_consumption",
    )
    sensors, row_counter = with_row_counter(readings)
    units = spark.range(1000).selectExpr(
        "string(id) AS equipment_id", "'pump' AS equipment_type"
    )
    quantiles = fleet.fuel_quantiles(sensors, units)
    assert (
        [row.readings for row in quantiles.collect()] == [row_counter.value] == [60_000]
    )
    assert "skew=true" in get_physical_plan(quantiles)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.scratch_path(spark, "table").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_removes_only_its_intermediate_scratch_tables(spark):
    existing_df = scratch.written(spark.range(5))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.written(existing_df.filter("id < 3")))
        return intermediate_dfs[0]

    assert (
        scratch.materialize_and_clean_up(build).count() == 3
        and existing_df.count() == 5
    )
    assert not any(
        paths.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
