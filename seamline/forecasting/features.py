"""Build the forecast model's 30 features from daily metrics.

Lags and rolling means count rows, not calendar days, and each time series has one row per date. All windows
share the same partitioning and ordering, so features for any number of mines need only one shuffle.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seamline.functions.dates import Day, within_last_days
from seamline.functions.parsing import finite_or_null
from seamline.functions.weather import HEAVY_RAIN_MM
from seamline.operators.ordering import get_latest_days

TARGET = "total_production_daily"
LABEL = "label"

# Partition keys for per-mine time series.
MINE_KEYS = ("mine_id",)

# Metrics used directly as features, and the source columns of the lag and rolling features, keyed by prefix.
SAME_DAY_FEATURES = (
    "average_quality_grade",
    "equipment_utilization",
    "fuel_efficiency",
    "rainfall_mm",
)
SERIES = {
    "production": TARGET,
    "quality": "average_quality_grade",
    "utilization": "equipment_utilization",
}
LAGS = (1, 2, 3, 7)
ROLLING_SIZES = (3, 7, 14)

FEATURE_COLUMNS = (
    *SAME_DAY_FEATURES,
    *(f"{prefix}_lag_{lag}" for lag in LAGS for prefix in SERIES),
    *(f"{prefix}_rolling_{size}" for size in ROLLING_SIZES for prefix in SERIES),
    "day_of_week",
    "day_of_month",
    "month",
    "is_rainy",
    "heavy_rain",
)

# Rows of history needed to compute one feature row, including the current row.
MIN_HISTORY_ROWS = max(*ROLLING_SIZES, max(LAGS) + 1)

HISTORY_DAYS = 90
TEST_FRACTION = 0.2


def scan_history(
    metrics: DataFrame, as_of: Day | None = None, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Select the date and five numeric metrics from ``lookback_days`` days before ``as_of`` through ``as_of``.

    ``as_of`` defaults to the latest date, which is collected first so that the date filter can be pushed down.
    """
    as_of = as_of or metrics.agg(F.max("date")).first()[0]
    history = (
        metrics.filter(within_last_days(F.col("date"), as_of, lookback_days))
        if as_of
        else metrics
    )
    return history.select("date", TARGET, *SAME_DAY_FEATURES)


def add_lag_features(
    metrics: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<prefix>_lag_<n>``: the value ``n`` rows earlier."""
    window = _series_window(keys)
    return metrics.withColumns(
        {
            f"{prefix}_lag_{lag}": F.lag(name, lag).over(window)
            for lag in lags
            for prefix, name in SERIES.items()
        }
    )


def add_rolling_features(
    metrics: DataFrame,
    window_sizes: Sequence[int] = ROLLING_SIZES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<prefix>_rolling_<n>``: the mean of the last ``n`` rows, or null with fewer than ``n`` non-null values."""
    means = {}
    for size in window_sizes:
        window = _series_window(keys).rowsBetween(1 - size, Window.currentRow)
        for prefix, name in SERIES.items():
            means[f"{prefix}_rolling_{size}"] = F.when(
                F.count(name).over(window) == size, F.avg(name).over(window)
            )
    return metrics.withColumns(means)


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (Monday is 0), ``day_of_month`` and ``month``."""
    return df.withColumns(
        {
            "day_of_week": F.weekday("date"),
            "day_of_month": F.dayofmonth("date"),
            "month": F.month("date"),
        }
    )


def add_rain_flags(df: DataFrame) -> DataFrame:
    """Add ``is_rainy`` and ``heavy_rain`` as 0 or 1."""

    def flag_rainfall_above(threshold_mm: float) -> Column:
        return F.when(F.col("rainfall_mm") > threshold_mm, 1).otherwise(0)

    return df.withColumns(
        {
            "is_rainy": flag_rainfall_above(0),
            "heavy_rain": flag_rainfall_above(HEAVY_RAIN_MM),
        }
    )


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drop rows with any null, whether from incomplete windows at the start of a series or from missing values."""
    # Use separate predicates: optimization time for dropna's single predicate doubles with each derived column.
    return features.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in features.columns)
    )


def build_features(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the complete feature rows: keys, ``date``, daily production and the 30 ``FEATURE_COLUMNS``."""
    return drop_incomplete(_add_all_features(metrics, keys))


def build_training_data(
    metrics: DataFrame, horizon: int = 1, keys: Sequence[str] = ()
) -> DataFrame:
    """Build feature rows labelled with production ``horizon`` days later, dropping rows with a date gap in between.

    With a horizon of 0, the label is the same day's production. The rolling means and fuel efficiency include
    that value, so target leakage inflates the model's scores.
    """
    window = _series_window(keys)
    is_contiguous = F.lead("date", horizon).over(window) == F.date_add("date", horizon)
    label = F.when(is_contiguous, F.lead(TARGET, horizon).over(window))
    return drop_incomplete(_add_all_features(metrics, keys).withColumn(LABEL, label))


def time_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``split`` to ``test`` for the latest ``test_fraction`` of each series (rounded up), otherwise ``train``."""
    window = _series_window(keys)
    num_rows = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # In binary floating point, 35 * 0.2 would round up to 8.
    test_size = F.ceil(num_rows * F.lit(Decimal(str(test_fraction))))
    return df.withColumn(
        "split",
        F.when(F.row_number().over(window) > num_rows - test_size, "test").otherwise(
            "train"
        ),
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set from a ``time_split`` result."""
    return split_df.filter(F.col("split") == "train")


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the holdout set from a ``time_split`` result, for evaluation."""
    return split_df.filter(F.col("split") == "test")


def get_latest_features(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest complete feature row for each series."""
    return get_latest_days(features, 1, keys)


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def _add_all_features(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    clean_df = metrics.select(
        *keys,
        "date",
        *(finite_or_null(name).alias(name) for name in (TARGET, *SAME_DAY_FEATURES)),
    )
    return add_rain_flags(
        add_calendar_features(
            add_rolling_features(add_lag_features(clean_df, keys=keys), keys=keys)
        )
    )
