"""Feature, forecast and model evaluation queries at the company and mine level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.forecasting import selection
from seamline.forecasting.alert_risk import predict_alert_risk
from seamline.forecasting.features import (
    FEATURE_COLUMNS,
    LABEL,
    MINE_KEYS,
    TARGET,
    build_features,
    get_holdout_rows,
    scan_history,
    train_rows,
    build_training_data,
)
from seamline.forecasting.forest import (
    POOLED_FOREST,
    feature_importances,
    predict_days_ahead,
    score_rows,
    train_forest,
)
from seamline.forecasting.intervals import fit_intervals
from seamline.forecasting.local_models import score_with_mine_models
from seamline.forecasting.peer_groups import assign_peer_groups, build_mine_features
from seamline.forecasting.scores import PREDICTION, baseline_scores
from seamline.functions.dates import Day, date_literal
from seamline.operators.metrics import daily_metrics_by_mine, daily_metrics_full
from seamline.plans import forecast, mine_forecast
from seamline.plans.mine_forecast import training_split
from seamline.plans.refresh import refresh_full
from seamline.queries.metrics import site_daily_metrics
from seamline.schemas import get_column_names
from seamline.sources import tables
from seamline.sources.datasets import Datasets
from seamline.sources.literals import create_empty_df
from seamline.sources.warehouse import Warehouse

# Output schemas for queries that return an empty DataFrame when there are no rows to score.
_HOLDOUT_SCHEMA = (
    f"mine_id bigint, date date, {TARGET} double, label double, prediction double"
)
_INTERVALS_SCHEMA = "mine_id bigint, date date, label double, prediction double, lower_bound double, upper_bound double"
_DAYS_AHEAD_SCHEMA = "mine_id bigint, days_ahead int, date date, last_production double, predicted_production double"
_NEXT_DAY_SCHEMA = (
    "mine_id bigint, date date, last_production double, predicted_production double, "
    "same_as_fitted boolean, confidence string"
)
_FORECAST_LOG_SCHEMA = (
    f"as_of date, split string, {TARGET} double, date date, predicted_production double, "
    "actual_production double, same_as_fitted boolean, confidence string"
)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features from the last 90 days of company-wide metrics."""
    data = Datasets(spark, data_dir)
    return build_features(
        scan_history(daily_metrics_full(data.logs, data.sensors, data.weather))
    )


def site_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features per location, dropping rows with null features."""
    return build_features(site_daily_metrics(spark, data_dir), ["location"])


def mine_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features per mine over the full history."""
    return build_features(_compute_mine_metrics(spark, data_dir), MINE_KEYS)


def forecast_next_day_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh metrics and forecast next-day production with a random forest trained on same-day labels."""
    return forecast.run_forecast(_build_refreshed_warehouse(spark, data_dir), horizon=0)


def forecast_day_ahead_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh metrics and forecast with a random forest trained on next-day labels to avoid target leakage."""
    return forecast.run_forecast(_build_refreshed_warehouse(spark, data_dir), horizon=1)


def company_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the company model, then load its report of ranked features and holdout scores."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    model = forecast.fit_company_model(warehouse, horizon=0)
    path = warehouse.model_path(forecast.MODEL_NAME)
    if model is None:
        return create_empty_df(spark, forecast.REPORT_SCHEMA)
    model.save(path)
    return forecast.build_model_report(path)


def company_forecast_log(
    spark: SparkSession,
    data_dir: str,
    cutoff: Day = "2024-08-31",
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save a model on data through ``cutoff``, then log its daily forecasts alongside the actuals."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    metrics = warehouse.table(tables.DAILY_METRICS).read()
    path = model_path or warehouse.model_path(forecast.MODEL_NAME)
    as_of_date = (
        metrics.filter(F.col("date") <= date_literal(cutoff))
        .agg(F.max("date"))
        .first()[0]
    )
    model = forecast.fit_company_model(warehouse, as_of_date or cutoff, horizon=0)
    if model is None:
        return create_empty_df(spark, _FORECAST_LOG_SCHEMA)
    model.save(path)
    expected = (
        score_rows(model.forest, build_features(metrics))
        .select("date", PREDICTION)
        .toDF("as_of", "before")
    )
    logged = forecast.log_forecasts(warehouse, path).read().join(expected, "as_of")
    return logged.withColumn("same_as_fitted", _matches_previous_prediction()).select(
        *get_column_names(_FORECAST_LOG_SCHEMA)
    )


def mine_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a chronological train/test split of each mine's features, labeled with next-day production."""
    split_table = mine_forecast.store_training_split(
        Warehouse.scratch(spark), _compute_mine_metrics(spark, data_dir)
    )
    return split_table.read().select(*MINE_KEYS, "date", TARGET, LABEL, "split")


def forecast_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive baselines on each mine's holdout set as a benchmark for trained models."""
    data = Datasets(spark, data_dir)
    split = training_split(daily_metrics_full(data.logs, None, data.weather, MINE_KEYS))
    return baseline_scores(get_holdout_rows(split), MINE_KEYS)


def mine_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest pooled across all mines, then score each mine's holdout set."""
    split = _materialize_training_split(spark, data_dir)
    if split.isEmpty():
        return create_empty_df(spark, _HOLDOUT_SCHEMA)
    return mine_forecast.score_holdout(
        mine_forecast.train_pooled_model(Warehouse.scratch(spark), split), split
    )


def mine_forecast_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each mine's next day with the reloaded pooled model and compare with the in-memory model."""
    warehouse = Warehouse.scratch(spark)
    metrics = written(_compute_mine_metrics(spark, data_dir))
    latest_features = written(mine_forecast.latest_mine_features(metrics))
    if latest_features.isEmpty():
        return create_empty_df(spark, _NEXT_DAY_SCHEMA)
    model = mine_forecast.train_pooled_model(
        warehouse, written(training_split(metrics))
    )
    expected = score_rows(model, latest_features).withColumnRenamed(
        PREDICTION, "before"
    )
    predictions = mine_forecast.forecast_from_saved_model(warehouse, expected)
    return predictions.withColumn(
        "same_as_fitted", _matches_previous_prediction()
    ).select(*get_column_names(_NEXT_DAY_SCHEMA))


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pooled model's 30 features by importance and flag the top ten."""
    train = train_rows(training_split(_compute_mine_metrics(spark, data_dir)))
    model = train_forest(
        written(train.select(*MINE_KEYS, "date", *FEATURE_COLUMNS, LABEL)),
        POOLED_FOREST,
        MINE_KEYS,
    )
    return feature_importances(spark, model)


def mine_forecast_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast seven days per mine, using each prediction as input for the next day."""
    metrics = written(_compute_mine_metrics(spark, data_dir))
    if mine_forecast.latest_mine_features(metrics).isEmpty():
        return create_empty_df(spark, _DAYS_AHEAD_SCHEMA)
    model = train_forest(
        written(train_rows(training_split(metrics))), POOLED_FOREST, MINE_KEYS
    )
    return predict_days_ahead(model, metrics, MINE_KEYS)


def mine_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pooled model over the last three months, retraining monthly and logging each fold's scores."""
    fold_scores = selection.backtest(
        build_training_data(_compute_mine_metrics(spark, data_dir), keys=MINE_KEYS)
    )
    mine_forecast.log_scores(fold_scores, "fold_month")
    return fold_scores


def mine_forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the pooled model's tree depth, validating on the later training days without using the holdout set."""
    return selection.tune_depth(
        train_rows(training_split(_compute_mine_metrics(spark, data_dir)))
    )


def mine_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with 80% prediction intervals for each mine's holdout set."""
    split = _materialize_training_split(spark, data_dir)
    if split.isEmpty():
        return create_empty_df(spark, _INTERVALS_SCHEMA)
    predictions = fit_intervals(train_rows(split)).predict(get_holdout_rows(split))
    return predictions.select(
        *MINE_KEYS, "date", LABEL, PREDICTION, "lower_bound", "upper_bound"
    )


def per_mine_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per mine, then score each mine's holdout set with its own model."""
    split = _materialize_training_split(spark, data_dir)
    models = mine_forecast.train_mine_models(Warehouse.scratch(spark), split).read()
    predictions = score_with_mine_models(models, get_holdout_rows(split))
    return predictions.select(
        *MINE_KEYS, "date", "train_rows", TARGET, LABEL, PREDICTION
    )


def maintenance_alert_risk(
    spark: SparkSession, data_dir: str, score_from: Day = "2024-07-01"
) -> DataFrame:
    """Return next-day alert risk and the actual label per machine and day, using a model trained on earlier days."""
    return predict_alert_risk(Datasets(spark, data_dir).sensors, score_from).filter(
        F.col("label").isNotNull()
    )


def mine_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mines into up to four peer groups by production volume, variability and grade."""
    return assign_peer_groups(build_mine_features(Datasets(spark, data_dir).logs))


def _compute_mine_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Datasets(spark, data_dir)
    return daily_metrics_by_mine(data.logs, data.sensors, data.units, data.weather)


def _materialize_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(training_split(_compute_mine_metrics(spark, data_dir)))


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_full(warehouse, data.logs, data.sensors, data.weather)
    return warehouse


def _matches_previous_prediction() -> Column:
    return F.abs(F.col("predicted_production") - F.col("before")) <= 1e-9 * F.abs(
        "before"
    )
