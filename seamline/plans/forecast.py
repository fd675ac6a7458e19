"""Company-wide forecast: training on recent stored metrics and batch inference with the saved model."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline import schemas
from seamline.cluster.scratch import checkpointed
from seamline.cluster.session import run_concurrently
from seamline.forecasting.features import (
    TARGET,
    build_features,
    get_holdout_rows,
    scan_history,
    time_split,
    train_rows,
    build_training_data,
)
from seamline.forecasting.forest import (
    CONFIDENCE,
    ForestSettings,
    feature_importances,
    predict_next_day,
    score_rows,
    top_features,
    train_forest,
)
from seamline.forecasting.scores import PREDICTION, regression_metrics
from seamline.functions.dates import Day, date_literal
from seamline.sources import tables
from seamline.sources.literals import create_literal_df, create_empty_df
from seamline.sources.models import load_model, load_report, save_model
from seamline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "daily_production"
MIN_HISTORY_ROWS = 30

_SCORES_SCHEMA = (
    "train_rows bigint, test_rows bigint, mae double, rmse double, r2 double"
)
_SUMMARY_SCHEMA = (
    f"{_SCORES_SCHEMA}, first_date date, last_train_date date, last_date date"
)
RESULT_SCHEMA = (
    f"date date, predicted_production double, confidence string, {_SCORES_SCHEMA}"
)
REPORT_SCHEMA = f"feature string, importance double, rank_no int, is_top_ten boolean, {_SCORES_SCHEMA}"


@dataclass(frozen=True)
class CompanyModel:
    """A fitted random forest with its source metrics, row counts, holdout scores and split dates."""

    forest: PipelineModel
    history: DataFrame
    scores: tuple
    dates: tuple

    def save(self, path: str) -> None:
        """Save the model and its report: one row per feature, ranked by importance, with the scores and dates."""
        spark = self.history.sparkSession
        importances = feature_importances(spark, self.forest)
        top_rows = top_features(importances).collect()
        log.info(
            "Most important inputs: %s",
            ", ".join(f"{row.feature} {row.importance:.3f}" for row in top_rows),
        )
        summary = (
            create_literal_df(spark, [(*self.scores, *self.dates)], _SUMMARY_SCHEMA)
            .select(F.struct("*"))
            .scalar()
        )
        save_model(
            self.forest,
            path,
            importances.withColumn("summary", summary).select(
                *importances, "summary.*"
            ),
        )


def fit_company_model(
    warehouse: Warehouse,
    as_of: Day | None = None,
    horizon: int = 1,
    settings: ForestSettings = ForestSettings(),
) -> CompanyModel | None:
    """Fit and evaluate a random forest; return ``None`` if history is too short or yields no training rows.

    History is the 90 days of stored metrics up to ``as_of``, which defaults to the latest stored date. The most
    recent 20% is held out and never used for training. See ``build_training_data`` for ``horizon``.
    """
    history = scan_history(warehouse.table(tables.DAILY_METRICS).read(), as_of)
    if history.count() < MIN_HISTORY_ROWS:
        log.warning(
            "Fewer than %d recent days of metrics; no model is fitted", MIN_HISTORY_ROWS
        )
        return None
    split_df = checkpointed(time_split(build_training_data(history, horizon)))
    train_date = F.when(F.col("split") == "train", F.col("date"))
    train_count, *dates = split_df.agg(
        F.count(train_date), F.min("date"), F.max(train_date), F.max("date")
    ).first()
    if not train_count:
        log.warning(
            "Too few recent days are followed by another with metrics; no model is fitted"
        )
        return None

    forest = train_forest(train_rows(split_df), settings)
    scores = regression_metrics(score_rows(forest, get_holdout_rows(split_df))).first()
    log.info("Holdout scores: %s", scores.asDict())
    return CompanyModel(forest, history, (train_count, *scores), tuple(dates))


def run_forecast(
    warehouse: Warehouse,
    as_of: Day | None = None,
    horizon: int = 1,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save a model; return one row with the next-day forecast and scores, or no rows if none was fitted."""
    spark = warehouse.spark
    model = fit_company_model(warehouse, as_of, horizon, settings)
    if model is None:
        return create_empty_df(spark, RESULT_SCHEMA)
    forecast, _ = run_concurrently(
        spark,
        [
            lambda: predict_next_day(model.forest, model.history).first(),
            lambda: model.save(warehouse.model_path(MODEL_NAME)),
        ],
    )
    if forecast is None:
        raise ValueError(
            "The newest metrics hold no complete feature row to predict from"
        )
    return create_literal_df(spark, [(*forecast, *model.scores)], RESULT_SCHEMA)


def build_model_report(model_path: str) -> DataFrame:
    """Return the saved model's ranked feature importances, with its holdout scores on each row."""
    return load_report(model_path).select(*schemas.get_column_names(REPORT_SCHEMA))


def log_forecasts(warehouse: Warehouse, model_path: str) -> Table:
    """Score every stored date since the saved model's first date, without retraining, and upsert the forecast log.

    ``split`` marks each date as training, holdout or unseen data. A rerun adds new dates and fills in
    ``actual_production`` where it has become available. Raises ``NoModelError`` if no model has been
    saved.
    """
    model = load_model(model_path)
    report = load_report(model_path).first()
    metrics = warehouse.table(tables.DAILY_METRICS).read()
    date = F.col("date")
    next_day_window = Window.orderBy(F.unix_date(date)).rangeBetween(1, 1)
    actuals = metrics.select(
        date, F.max(TARGET).over(next_day_window).alias("actual_production")
    )
    split = F.when(date <= date_literal(report.last_train_date), "train").when(
        date <= date_literal(report.last_date), "test"
    )
    scored = score_rows(
        model, build_features(metrics).filter(date >= date_literal(report.first_date))
    )
    forecasts = scored.join(actuals, "date").select(
        date.alias("as_of"),
        split.otherwise("new").alias("split"),
        TARGET,
        F.date_add(date, 1).alias("date"),
        F.col(PREDICTION).alias("predicted_production"),
        "actual_production",
        F.lit(CONFIDENCE).alias("confidence"),
    )
    table = warehouse.table(tables.FORECAST_LOG)
    table.upsert(forecasts, ["as_of"])
    return table
