"""Test features, labels and the time-based split on a daily production series of 1, 2, 3 and so on."""

import pytest
from pyspark.sql import functions as F

from seamline.forecasting.features import (
    FEATURE_COLUMNS,
    build_features,
    get_latest_features,
    scan_history,
    time_split,
    build_training_data,
)
from tests.support import NAN, assert_rows_equal, make_date, make_daily_metrics_ramp


def test_features_start_at_fourteenth_row():
    features_df = build_features(make_daily_metrics_ramp(30))
    assert features_df.columns == ["date", "total_production_daily", *FEATURE_COLUMNS]
    assert (len(FEATURE_COLUMNS), features_df.count()) == (30, 17)
    first_row = features_df.orderBy("date").first()
    assert (
        first_row.date,
        first_row.day_of_week,
        first_row.day_of_month,
        first_row.month,
    ) == (make_date("2024-07-14"), 6, 14, 7)
    assert (first_row.production_lag_1, first_row.production_lag_7) == (13, 7)
    assert (
        first_row.production_rolling_3,
        first_row.production_rolling_7,
        first_row.production_rolling_14,
    ) == (13, 11, 7.5)
    assert (first_row.is_rainy, first_row.heavy_rain) == (1, 0)
    assert_rows_equal(
        get_latest_features(features_df).select("date"), [(make_date("2024-07-30"),)]
    )


@pytest.mark.parametrize("missing", [None, NAN])
def test_missing_value_drops_its_row_and_next_thirteen(missing):
    utilization_with_missing = F.when(
        F.col("date") == make_date("2024-07-20"), missing
    ).otherwise(80.0)
    features_df = build_features(
        make_daily_metrics_ramp(34).withColumn(
            "equipment_utilization", utilization_with_missing
        )
    )
    assert_rows_equal(
        features_df.select("total_production_daily"),
        [(day,) for day in (14, 15, 16, 17, 18, 19, 34)],
    )


def test_lags_are_row_based_but_labels_require_next_calendar_day():
    metrics_with_gap_df = make_daily_metrics_ramp(18).filter(
        F.col("date") != make_date("2024-07-15")
    )
    labelled_df = build_training_data(metrics_with_gap_df).select(
        "total_production_daily", "production_lag_1", "label"
    )
    assert_rows_equal(labelled_df, [(16, 14, 17), (17, 16, 18)])
    assert_rows_equal(
        build_training_data(metrics_with_gap_df, horizon=0).select("label"),
        [(14,), (16,), (17,), (18,)],
    )


@pytest.mark.parametrize(
    ("rows", "held_out"), [(1, 1), (5, 1), (17, 4), (35, 7), (78, 16)]
)
def test_time_split_holds_out_latest_20_percent_rounded_up(rows, held_out):
    splits = [
        row.split
        for row in time_split(make_daily_metrics_ramp(rows)).orderBy("date").collect()
    ]
    assert splits == ["train"] * (rows - held_out) + ["test"] * held_out


def test_history_spans_91_dates():
    def get_production_range(history_df):
        return history_df.agg(
            F.min("total_production_daily"), F.max("total_production_daily")
        ).first()

    assert get_production_range(scan_history(make_daily_metrics_ramp(200))) == (
        110,
        200,
    )
    assert get_production_range(
        scan_history(make_daily_metrics_ramp(200), "2024-10-08")
    ) == (10, 100)
