"""Test iterative, sketch-based and sampled results against brute-force Python references."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from seamline import schemas
from seamline.operators import fleet, rain, trends
from seamline.operators.fuel_baseline import clipped_fuel_baseline
from seamline.queries import dashboards, equipment
from seamline.queries.cleaning_sql import DATED_READINGS, MINE_PRODUCTION
from seamline.queries.dashboards_sql import PRODUCTION_WITH_RAINFALL
from seamline.sources.datasets import Datasets
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    frame,
    make_date,
    collect_sorted_rows,
    run_sql,
)

ACTIVE_READINGS = f"SELECT * FROM ({DATED_READINGS}) WHERE status = 'active' AND fuel_consumption IS NOT NULL"


def collect_sorted_values_by_key(sql, data_dir):
    """Run the query and return the last column's sorted values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in collect_sorted_rows(run_sql(sql, data_dir)):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def clip(equipment_id, values):
    retained, iterations = values, 0
    while iterations < 10:
        mean, threshold = fmean(retained), 3 * pstdev(retained) + 1e-9
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        equipment_id,
        len(values),
        len(retained),
        iterations,
        fmean(retained),
        min(retained),
        max(retained),
    )


def expected_production_index(daily_production):
    by_mine = defaultdict(dict)
    by_date = defaultdict(dict)
    for mine, date, tons in daily_production:
        by_mine[mine][date] = by_date[date][mine] = math.log(tons)
    date_effects = dict.fromkeys(by_date, 0.0)
    for _ in range(20):
        mine_effects = {
            mine: fmean(y - date_effects[date] for date, y in days.items())
            for mine, days in by_mine.items()
        }
        previous_effects = date_effects
        date_effects = {
            date: fmean(y - mine_effects[mine] for mine, y in mines.items())
            for date, mines in by_date.items()
        }
        if all(
            abs(date_effects[date] - previous_effects[date]) <= 1e-9
            for date in date_effects
        ):
            break
    return [
        (
            date,
            len(by_date[date]),
            100 * math.exp(date_effects[date] - fmean(date_effects.values())),
        )
        for date in date_effects
    ]


def test_fuel_baseline(spark, any_data):
    fuel_by_equipment = collect_sorted_values_by_key(
        f"SELECT equipment_id, fuel_consumption FROM ({ACTIVE_READINGS})", any_data
    )
    assert_rows_equal(
        equipment.robust_fuel_baseline(spark, any_data),
        [clip(*key, values) for key, values in fuel_by_equipment.items()],
    )


@pytest.mark.parametrize("values_per_slice", [5, 1_000_000])
def test_single_task_and_distributed_fuel_baselines_match(values_per_slice):
    fuel_by_equipment = {
        "never settles": [1.0] * 30 + [10.0**power for power in range(1, 14)],
        "two passes": [20 + step / 10 for step in range(40)] + [-999.0, 60.0],
        "narrow": [1e6 + 0.001] * 20 + [1e6 + 0.002] * 20 + [1e6 + 0.1],
        "constant": [0.1] * 7,
        "single": [-5.0],
        "stuck at an error code": [3.4e38] * 77,
        **{
            str(spike): [20 + step / 1000 for step in range(1000)] + [-999.0, spike]
            for spike in (1e15, 1e18, 3.4e38)
        },
    }
    readings = [
        (make_timestamp("2024-01-01"), equipment_id, "active", value, None)
        for equipment_id, values in fuel_by_equipment.items()
        for value in values
    ]
    expected = [
        clip(equipment_id, values) for equipment_id, values in fuel_by_equipment.items()
    ]
    assert [row[3] for row in expected] == [10, 2, 1, 0, 0, 0, 2, 2, 2]
    sensors_df = frame(readings, schemas.EQUIPMENT_SENSORS)
    assert_rows_equal(
        clipped_fuel_baseline(sensors_df, values_per_slice=values_per_slice), expected
    )


def test_production_index(spark, any_data):
    expected = expected_production_index(
        collect_sorted_rows(run_sql(MINE_PRODUCTION, any_data))
    )
    assert_rows_equal(
        dashboards.like_for_like_production_index(spark, any_data), expected
    )


def test_production_index_stops_after_twenty_iterations_when_mines_barely_overlap():
    daily_production = [
        (mine, make_date("2024-01-01", mine + offset), 10.0 + 5 * offset)
        for mine in range(12)
        for offset in (0, 1)
    ]
    logs_df = frame(
        [(date, mine, "Day", tons, None) for mine, date, tons in daily_production],
        schemas.PRODUCTION_LOGS,
    )
    assert_rows_equal(
        trends.compute_like_for_like_index(logs_df),
        expected_production_index(daily_production),
    )


def test_fuel_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    fuel_by_group = collect_sorted_values_by_key(
        "SELECT coalesce(equipment_type, 'unknown'), date_trunc('month', date)::DATE, fuel_consumption "
        f"FROM ({ACTIVE_READINGS}) LEFT JOIN equipment_units USING (equipment_id)",
        any_data,
    )
    result = collect_sorted_rows(equipment.approx_fuel_quantiles(spark, any_data))
    assert [row[:3] for row in result] == [
        (*key, len(values)) for key, values in sorted(fuel_by_group.items())
    ]
    for equipment_type, month, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(fuel_by_group[equipment_type, month], estimate)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(fuel_by_group[equipment_type, month], estimate)
                >= (quantile - 0.005) * count - 1
            )


def test_active_machine_counts_are_exact_for_small_fleet(spark, any_data):
    active_ids_sql = f"SELECT date, if(status = 'active', '#' || equipment_id, '') FROM ({DATED_READINGS})"
    ids_by_date = collect_sorted_values_by_key(active_ids_sql, any_data)
    expected = []
    for (date,) in ids_by_date:
        for window_days in (1, 7, 30):
            active_ids = [
                equipment_id
                for lag in range(window_days)
                for equipment_id in ids_by_date.get((make_date(str(date), -lag),), ())
                if equipment_id
            ]
            expected.append((date, window_days, len(active_ids), len(set(active_ids))))
    assert_rows_equal(equipment.approx_active_machines(spark, any_data), expected)


def test_active_machine_counts_for_large_fleet_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    date = F.date_add(
        F.lit(make_date("2024-01-01")), (F.col("id") / 100_000).cast("int")
    )
    sensors_df = spark.range(200_000).select(
        date.cast("timestamp_ntz").alias("timestamp"),
        F.col("id").cast("string").alias("equipment_id"),
        F.lit("active").alias("status"),
    )
    counts_df = fleet.count_active_machines(sensors_df)
    for _, _, true_count, estimate in collect_sorted_rows(counts_df):
        assert estimate == pytest.approx(true_count, rel=0.05)
    counts_with_duplicates_df = fleet.count_active_machines(
        sensors_df.union(sensors_df).repartition(5)
    )
    assert_rows_equal(
        counts_with_duplicates_df.drop("active_readings"),
        counts_df.drop("active_readings"),
    )


def test_scatter_sample_is_balanced_and_representative_subset(spark, any_data):
    population = run_sql(PRODUCTION_WITH_RAINFALL, any_data).to_pandas()
    sample = dashboards.rain_scatter_sample(spark, any_data).toArrow().to_pandas()
    assert set(sample.weather_impact) == set(population.weather_impact)
    for label, stratum in population.groupby("weather_impact"):
        stratum_sample = sample[sample.weather_impact == label]
        assert sorted(stratum_sample.pick_no) == list(
            range(1, min(500, len(stratum)) + 1)
        )
        assert set(stratum_sample.class_points) == {len(stratum)}
        source_rows = stratum.merge(
            stratum_sample[["mine_id", "date"]].drop_duplicates()
        )
        assert_rows_equal(
            stratum_sample[stratum.columns].itertuples(index=False),
            source_rows.itertuples(index=False),
        )
        for column in ("date", "total_production_daily"):
            sample_values, stratum_values = sorted(stratum_sample[column]), sorted(
                stratum[column]
            )
            cdf_diffs = (
                bisect_right(sample_values, value) / len(sample_values)
                - bisect_right(stratum_values, value) / len(stratum_values)
                for value in stratum_values
            )
            assert max(map(abs, cdf_diffs)) <= 0.12


def test_scatter_sample_is_independent_of_row_order(spark, awkward_data):
    datasets = Datasets(spark, awkward_data)
    shuffled_df = datasets.logs.repartition(5).sortWithinPartitions(
        F.desc("tons_extracted")
    )
    samples = [
        rain.stratified_sample(
            rain.join_production_with_rainfall(logs_df, datasets.weather), 20
        )
        for logs_df in (datasets.logs, shuffled_df)
    ]
    assert_rows_equal(*samples)
