"""Prediction intervals by split conformal regression.

On each mine's earlier training days, a ridge regression is fitted to production and a second, small regression
to its absolute residuals, giving an error scale. The later training days calibrate the interval width in
multiples of that scale. Coverage is marginal over all mines and tends to be lower for the very largest.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.cluster.scratch import cached
from seamline.forecasting.features import (
    FEATURE_COLUMNS,
    LABEL,
    LAGS,
    MINE_KEYS,
    get_holdout_rows,
    time_split,
    train_rows,
)
from seamline.forecasting.forest import score_rows
from seamline.forecasting.scores import PREDICTION
from seamline.sources.models import NoModelError

RIDGE_PENALTY = 1.0

# Lower bound on the error scale, in tons, so it stays positive even when production is constant.
MIN_ERROR_SCALE = 1e-6


@dataclass(frozen=True)
class IntervalModel:
    """A point model, its error scale weights, and the scale multipliers for the lower and upper bounds."""

    point: PipelineModel
    error_weights: tuple[float, ...]
    below: float
    above: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add non-negative ``prediction``, ``lower_bound`` and ``upper_bound`` columns."""
        prediction = F.col(PREDICTION)
        error_scale = _error_scale(self.error_weights)
        return _predict(self.point, df).withColumns(
            {
                "lower_bound": F.greatest(
                    prediction - self.below * error_scale, F.lit(0.0)
                ),
                "upper_bound": prediction + self.above * error_scale,
            }
        )


def fit_intervals(
    train_df: DataFrame, coverage: float = 0.8, max_label_ratio: float | None = 5.0
) -> IntervalModel:
    """Fit prediction intervals with target probability ``coverage`` on per-mine training rows.

    To limit the influence of outliers, the regressions cap labels at ``max_label_ratio`` times recent
    production; ``None`` disables the cap. Interval widths are always calibrated on uncapped labels.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
            LinearRegression(
                labelCol=LABEL,
                weightCol="weight",
                regParam=RIDGE_PENALTY,
                solver="normal",
            ),
        ]
    )
    with cached(time_split(train_df, keys=MINE_KEYS)) as split_df:
        fit_df = train_rows(split_df)
        if max_label_ratio is not None:
            fit_df = fit_df.withColumn(
                LABEL, F.least(LABEL, max_label_ratio * _recent_output())
            )
        if fit_df.isEmpty():
            raise NoModelError("There are too few training rows to fit intervals on")
        point_model = pipeline.fit(fit_df.withColumn("weight", 1 / _recent_output()))
        error_weights = _fit_error_weights(_predict(point_model, fit_df))
        scaled_residual = (F.col(LABEL) - F.col(PREDICTION)) / _error_scale(
            error_weights
        )
        tail = (1 - coverage) / 2
        low, high = (
            _predict(point_model, get_holdout_rows(split_df))
            .agg(F.percentile_approx(scaled_residual, [tail, 1 - tail]))
            .first()[0]
        )
    return IntervalModel(
        point_model, error_weights, below=max(-low, 0.0), above=max(high, 0.0)
    )


def _predict(point_model: PipelineModel, df: DataFrame) -> DataFrame:
    return score_rows(point_model, df).withColumn(
        PREDICTION, F.greatest(PREDICTION, F.lit(0.0))
    )


def _recent_output() -> Column:
    return F.greatest("production_rolling_14", F.lit(1.0))


def _error_features() -> list[Column]:
    """Return recent volatility and the square root of recent production, as noise averages out in large totals."""
    deviations = [
        F.abs(F.col(f"production_lag_{lag}") - _recent_output()) for lag in LAGS
    ]
    return [sum(deviations) / len(deviations), F.sqrt(_recent_output())]


def _error_scale(weights: tuple[float, ...]) -> Column:
    return F.greatest(
        sum(weight * feature for weight, feature in zip(weights, _error_features())),
        F.lit(MIN_ERROR_SCALE),
    )


def _fit_error_weights(scored_df: DataFrame) -> tuple[float, ...]:
    """Regress absolute error on the error features, both normalized by recent production so no mine dominates."""
    features = [feature / _recent_output() for feature in _error_features()]
    relative_error = F.abs(F.col(LABEL) - F.col(PREDICTION)) / _recent_output()
    normal_equations = [
        F.array(*(F.sum(feature * term) for term in (*features, relative_error)))
        for feature in features
    ]
    system = np.array(scored_df.agg(*normal_equations).first())
    weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]
    return tuple(weights.clip(min=0).tolist())
