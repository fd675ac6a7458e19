"""Tests for model accuracy on holdout data, data leakage and model persistence."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.forecasting.alert_risk import build_alert_examples, predict_alert_risk
from seamline.forecasting.features import FEATURE_COLUMNS, train_rows
from seamline.forecasting.peer_groups import CLUSTERING_FEATURES, assign_peer_groups
from seamline.operators.metrics import daily_metrics_by_mine
from seamline.plans.forecast import (
    MODEL_NAME,
    fit_company_model,
    log_forecasts,
    build_model_report,
    run_forecast,
)
from seamline.queries import forecasts
from seamline.queries.cleaning_sql import MINE_PRODUCTION, POSITIVE_LOGS
from seamline.queries.forecasts_sql import (
    COMPANY_FEATURES,
    MINE_FEATURES,
    TRAINING_SPLIT,
)
from seamline.queries.metrics_sql import FULL_METRICS, MACHINE_DAYS
from seamline.sources.datasets import SCHEMAS, Datasets
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    make_date,
    collect_sorted_rows,
    run_sql,
    write_datasets,
)

HELD_OUT = f"SELECT * EXCLUDE (split) FROM ({TRAINING_SPLIT}) WHERE split = 'test'"
LATEST_ROWS = f"SELECT * FROM ({MINE_FEATURES}) QUALIFY date = max(date) OVER (PARTITION BY mine_id)"


@pytest.fixture(scope="module")
def train_labels(sample_data):
    return run_sql(
        f"SELECT label FROM ({TRAINING_SPLIT}) WHERE split = 'train'", sample_data
    )["label"].to_numpy()


@pytest.fixture(scope="module")
def awkward_metrics(spark, awkward_data):
    data = Datasets(spark, awkward_data)
    return written(
        daily_metrics_by_mine(data.logs, data.sensors, data.units, data.weather)
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_beats_naive_baseline(predictions_df):
    pdf = to_pandas(predictions_df)
    assert len(pdf) >= 1000 and pdf.prediction.notna().all()
    assert np.mean((pdf.prediction - pdf.label) ** 2) < np.mean(
        (pdf.total_production_daily - pdf.label) ** 2
    )


def assert_prediction_interval_quality(predictions_df, train_labels):
    pdf = to_pandas(predictions_df)
    assert (pdf.lower_bound >= 0).all() and pdf.prediction.between(
        pdf.lower_bound, pdf.upper_bound
    ).all()
    assert 0.7 <= pdf.label.between(pdf.lower_bound, pdf.upper_bound).mean() <= 0.9
    assert (pdf.upper_bound - pdf.lower_bound).mean() < 0.75 * np.ptp(
        np.percentile(train_labels, [10, 90])
    )


def test_company_forecasts_stay_within_training_label_range(spark, sample_data):
    daily_totals = collect_sorted_rows(
        run_sql(
            f"SELECT date, total_production_daily FROM ({COMPANY_FEATURES})",
            sample_data,
        )
    )
    same_day_labels = [total for _, total in daily_totals]
    next_day_labels = [
        next_row[1]
        for row, next_row in zip(daily_totals, daily_totals[1:])
        if (next_row[0] - row[0]).days == 1
    ]
    for query, labels in (
        (forecasts.forecast_next_day_production, same_day_labels),
        (forecasts.forecast_day_ahead_production, next_day_labels),
    ):
        (result,) = query(spark, sample_data).collect()
        y_train = labels[: len(labels) * 4 // 5]
        assert (result.date - daily_totals[-1][0]).days == 1
        assert (result.train_rows, result.test_rows) == (
            len(y_train),
            len(labels) - len(y_train),
        )
        assert min(y_train) <= result.predicted_production <= max(y_train)


def test_model_report_ranks_all_features(spark, sample_data):
    ranked = sorted(
        forecasts.company_model_report(spark, sample_data).collect(),
        key=lambda row: row.rank_no,
    )
    assert sorted(row.feature for row in ranked) == sorted(FEATURE_COLUMNS)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [row.is_top_ten for row in ranked] == [True] * 10 + [False] * 20
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_forecast_log_matches_sql_and_fits_training_data(spark, sample_data):
    result = forecasts.company_forecast_log(spark, sample_data)
    expected_sql = f"""
        WITH days AS ({FULL_METRICS})
        SELECT today.date AS as_of, today.date > '2024-08-31' AS is_new,
               tomorrow.total_production_daily AS actual_production, true AS same_as_fitted
        FROM days today LEFT JOIN days tomorrow ON tomorrow.date = today.date + 1
        WHERE today.date >= (SELECT max(date) - 90 FROM days WHERE date <= '2024-08-31') ORDER BY 1 OFFSET 13
    """
    actual_df = result.selectExpr(
        "as_of", "split = 'new' AS is_new", "actual_production", "same_as_fitted"
    )
    assert_matches_sql(actual_df, expected_sql, sample_data)
    train_pdf = to_pandas(result.where("split = 'train'"))
    errors = train_pdf.predicted_production - train_pdf.total_production_daily
    assert np.sqrt(np.mean(errors**2)) <= 0.8 * train_pdf.total_production_daily.std(
        ddof=0
    )


@pytest.mark.parametrize("days", [0, 13, 40])
def test_forecasts_are_empty_with_insufficient_data(spark, tmp_path, days):
    alternate_day_logs = [
        (make_date("2024-06-01", 2 * n), 1, "Day", 10.0 + n, 4.0) for n in range(days)
    ]
    data = write_datasets(
        tmp_path, dict.fromkeys(SCHEMAS, ()) | {"production_logs": alternate_day_logs}
    )
    label_queries = [forecasts.mine_forecast_holdout, forecasts.mine_forecast_intervals]
    feature_queries = [
        forecasts.mine_forecast_week_ahead,
        forecasts.mine_forecast_from_saved_model,
    ]
    history_queries = [forecasts.company_model_report, forecasts.company_forecast_log]
    queries = {
        0: label_queries + feature_queries + history_queries,
        13: feature_queries,
        40: label_queries,
    }
    for query in (*queries[days], forecasts.forecast_day_ahead_production):
        assert query(spark, data).collect() == []


def test_pooled_random_forest_beats_naive_baseline(spark, sample_data, train_labels):
    result = forecasts.mine_forecast_holdout(spark, sample_data)
    assert_matches_sql(result.drop("prediction"), HELD_OUT, sample_data)
    assert (
        to_pandas(result)
        .prediction.between(train_labels.min(), train_labels.max())
        .all()
    )
    assert_beats_naive_baseline(result)


def test_reloaded_model_forecasts_every_mine(spark, sample_data, train_labels):
    result = written(forecasts.mine_forecast_from_saved_model(spark, sample_data))
    expected_sql = f"""
        SELECT mine_id, date + 1 AS date, total_production_daily AS last_production,
               true AS same_as_fitted, 'Medium' AS confidence
        FROM ({LATEST_ROWS})
    """
    assert_matches_sql(result.drop("predicted_production"), expected_sql, sample_data)
    assert (
        to_pandas(result)
        .predicted_production.between(train_labels.min(), train_labels.max())
        .all()
    )


def test_production_features_have_above_average_importance(spark, sample_data):
    ranked = sorted(
        forecasts.forecast_feature_importance(spark, sample_data).collect(),
        key=lambda row: row.rank_no,
    )
    assert sorted(row.feature for row in ranked) == sorted(FEATURE_COLUMNS)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [(row.rank_no, row.is_top_ten) for row in ranked] == [
        (rank, rank <= 10) for rank in range(1, 31)
    ]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranked if row.feature.startswith("production_"))
        > 7 / 30
    )


def test_week_ahead_forecast_covers_seven_days_per_mine(spark, awkward_data):
    result = forecasts.mine_forecast_week_ahead(spark, awkward_data)
    expected_sql = f"""
        SELECT mine_id, days_ahead, date + days_ahead AS date, total_production_daily AS last_production
        FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_ahead FROM ({LATEST_ROWS}))
    """
    assert_matches_sql(
        result.where("predicted_production > 0").drop("predicted_production"),
        expected_sql,
        awkward_data,
    )


def test_backtest_beats_naive_baseline(spark, sample_data):
    result = forecasts.mine_forecast_backtest(spark, sample_data)
    expected_sql = f"""
        SELECT mine_id, date, date_trunc('month', date + 1)::DATE AS fold_month,
               rank() OVER (ORDER BY fold_month) - 1 AS train_rows, total_production_daily, label
        FROM ({TRAINING_SPLIT}) QUALIFY dense_rank() OVER (ORDER BY fold_month DESC) <= 3
    """
    assert_matches_sql(result.drop("prediction"), expected_sql, sample_data)
    assert_beats_naive_baseline(result)


def test_best_tree_depth_beats_naive_baseline(spark, sample_data):
    rows = sorted(forecasts.mine_forecast_tuning(spark, sample_data).collect())
    split_stats_sql = f"""
        SELECT count(*) FILTER (NOT late), count(*) FILTER (late),
               sqrt(avg((label - total_production_daily) ** 2) FILTER (late))
        FROM (SELECT *, row_number() OVER (PARTITION BY mine_id ORDER BY date DESC)
                            <= (count(*) OVER (PARTITION BY mine_id) + 4) // 5 AS late
              FROM ({TRAINING_SPLIT}) WHERE split = 'train')
    """
    (split_stats,) = collect_sorted_rows(run_sql(split_stats_sql, sample_data))
    assert_rows_equal(
        [row[:4] for row in rows], [(depth, *split_stats) for depth in (4, 7, 10)]
    )
    (best,) = [row for row in rows if row.is_best]
    assert best.mae <= best.rmse == min(row.rmse for row in rows) < best.baseline_rmse


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(
    spark, sample_data, train_labels
):
    result = forecasts.mine_forecast_intervals(spark, sample_data)
    expected_sql = f"SELECT mine_id, date, label FROM ({HELD_OUT})"
    assert_matches_sql(
        result.select("mine_id", "date", "label"), expected_sql, sample_data
    )
    assert_prediction_interval_quality(result, train_labels)


def test_per_mine_models_beat_naive_baseline(spark, sample_data):
    result = forecasts.per_mine_forecast_models(spark, sample_data)
    expected_sql = f"""
        SELECT mine_id, date, count(*) FILTER (split = 'train') OVER (PARTITION BY mine_id) AS train_rows,
               total_production_daily, label
        FROM ({TRAINING_SPLIT}) QUALIFY split = 'test' AND train_rows >= 30
    """
    assert_matches_sql(
        result.where("prediction >= 0").drop("prediction"), expected_sql, sample_data
    )
    assert_beats_naive_baseline(result)


def test_alert_risk_scores_every_holdout_example(spark, any_data):
    result = forecasts.maintenance_alert_risk(spark, any_data)
    expected_sql = f"""
        SELECT equipment_id, date, lead(alerts) OVER machine > 0 AS label FROM ({MACHINE_DAYS})
        WINDOW machine AS (PARTITION BY equipment_id ORDER BY date)
        QUALIFY lead(date) OVER machine = date + 1 AND date >= '2024-07-01'
    """
    assert_matches_sql(
        result.where("risk BETWEEN 0 AND 1").drop("risk"), expected_sql, any_data
    )


def test_alert_risk_meets_auc_threshold(spark, sample_data):
    result = forecasts.maintenance_alert_risk(spark, sample_data).withColumn(
        "label", F.col("label").cast("double")
    )
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(result) >= 0.7
    )


def test_alert_risk_does_not_leak_future_data(spark, awkward_data):
    sensors = Datasets(spark, awkward_data).sensors
    truncated_df = sensors.where("to_date(timestamp) <= '2024-09-15'")
    cutoff_filter = "date <= '2024-09-15'"
    assert_rows_equal(
        build_alert_examples(truncated_df).drop("label"),
        build_alert_examples(sensors).where(cutoff_filter).drop("label"),
    )
    risks = [
        collect_sorted_rows(
            predict_alert_risk(df, "2024-07-01").where(cutoff_filter).drop("label")
        )
        for df in (truncated_df, sensors)
    ]
    assert [row[-1] for row in risks[0]] == pytest.approx(
        [row[-1] for row in risks[1]], abs=1e-6
    )


def test_alert_risk_is_low_without_past_alerts(spark, awkward_data):
    no_alerts_df = Datasets(spark, awkward_data).sensors.withColumn(
        "maintenance_alert", F.lit(False)
    )
    assert (
        0
        < predict_alert_risk(no_alerts_df, "2024-07-01").agg(F.max("risk")).first()[0]
        < 0.01
    )


def test_clustering_features_match_sql(spark, any_data):
    expected_sql = f"""
        WITH sizes AS (
            SELECT mine_id, avg(total_production_daily) AS mean_production,
                   stddev_pop(total_production_daily) / mean_production AS variation
            FROM ({MINE_PRODUCTION}) GROUP BY mine_id HAVING count(*) >= 30
        ), grades AS (
            SELECT mine_id, avg(quality_grade) AS mean_grade FROM ({POSITIVE_LOGS})
            WHERE quality_grade BETWEEN 0 AND 10 GROUP BY mine_id
        )
        SELECT * FROM sizes JOIN grades USING (mine_id)
    """
    clustered_df = forecasts.mine_peer_groups(spark, any_data).where(
        "peer_group BETWEEN 0 AND 3"
    )
    assert_matches_sql(clustered_df.drop("peer_group"), expected_sql, any_data)


def test_peer_groups_have_low_within_cluster_variance(spark, sample_data):
    mines = to_pandas(forecasts.mine_peer_groups(spark, sample_data))
    features = mines[list(CLUSTERING_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(mines.peer_group).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(mines)), centroids.index.get_indexer(mines.peer_group)
    ]
    assert assigned_sq_distances.sum() <= 0.65 * (scaled_features.to_numpy() ** 2).sum()
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.9


def test_identical_mines_form_one_peer_group():
    schema = ", ".join(
        ["mine_id bigint", *(f"{name} double" for name in CLUSTERING_FEATURES)]
    )
    features_df = frame([(mine_id, 0.1, 0.0, 4.0) for mine_id in range(5)], schema)
    assert_rows_equal(assign_peer_groups(features_df).select("peer_group"), [(0,)] * 5)
