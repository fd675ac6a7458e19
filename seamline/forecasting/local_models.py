"""Per-mine ridge regression models, fitted in parallel.

A mine has at most one training row per day, so each fit is small enough for a single task. Each model is a
row of coefficients that can be stored like any other data and applied with a join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.forecasting.features import FEATURE_COLUMNS, LABEL
from seamline.forecasting.scores import PREDICTION

MODEL_SCHEMA = (
    "mine_id bigint, train_rows bigint, intercept double, "
    "weights array<double>, lowest array<double>, highest array<double>"
)

MIN_TRAIN_ROWS = 30

# Ridge penalty, expressed as the number of pseudo-observations shrinking each coefficient toward zero.
PRIOR_ROWS = 100.0

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0


def fit_mine_models(
    train_df: DataFrame,
    min_rows: int = MIN_TRAIN_ROWS,
    iqr_multiplier: float | None = IQR_MULTIPLIER,
) -> DataFrame:
    """Fit an independent model for each mine with at least ``min_rows`` training rows.

    Labels are clipped to the Tukey fences set by ``iqr_multiplier``, so one mistyped or heavily duplicated
    report cannot distort a mine's model. Pass ``None`` to disable clipping.
    """

    def fit_ridge(mine_table: pa.Table) -> pa.Table:
        mine_table = mine_table.sort_by("date")
        features = np.column_stack(
            [mine_table[name].to_numpy() for name in FEATURE_COLUMNS]
        )
        labels = _clip_outliers(mine_table[LABEL].to_numpy(), iqr_multiplier)
        mean = features.mean(axis=0)
        stddev = features.std(axis=0)
        # Features that are constant up to floating-point error get zero weight.
        scale = np.where(stddev > 1e-9 * (1 + np.abs(mean)), stddev, np.inf)
        standardized = (features - mean) / scale
        gram = standardized.T @ standardized + PRIOR_ROWS * np.eye(len(FEATURE_COLUMNS))
        weights = (
            np.linalg.solve(gram, standardized.T @ (labels - labels.mean())) / scale
        )
        return pa.table(
            {
                "mine_id": mine_table["mine_id"][:1],
                "train_rows": [len(labels)],
                "intercept": [labels.mean() - mean @ weights],
                "weights": [weights],
                "lowest": [features.min(axis=0)],
                "highest": [features.max(axis=0)],
            }
        )

    features_df = train_df.select("mine_id", "date", LABEL, *FEATURE_COLUMNS)
    return (
        features_df.groupBy("mine_id")
        .applyInArrow(fit_ridge, MODEL_SCHEMA)
        .filter(F.col("train_rows") >= min_rows)
    )


def score_with_mine_models(models_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``train_rows`` and a non-negative ``prediction``, dropping rows for mines without a model.

    Features are clipped to their training range to avoid extrapolating from an outlier.
    """
    terms = [
        F.col("weights")[i]
        * F.least(F.greatest(name, F.col("lowest")[i]), F.col("highest")[i])
        for i, name in enumerate(FEATURE_COLUMNS)
    ]
    prediction = F.greatest(sum(terms, F.col("intercept")), F.lit(0.0))
    return df.join(models_df, "mine_id").select(
        *df.columns, "train_rows", prediction.alias(PREDICTION)
    )


def _clip_outliers(labels: np.ndarray, iqr_multiplier: float | None) -> np.ndarray:
    """Clip labels to the Tukey fences. A zero IQR gives no scale for outliers, so nothing is clipped."""
    q1, q3 = np.percentile(labels, [25, 75])
    if iqr_multiplier is None or q1 == q3:
        return labels
    return labels.clip(q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
