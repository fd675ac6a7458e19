"""Predict the probability that a machine raises a maintenance alert the next day.

Recent alerts and fuel consumption above the machine's baseline indicate wear, which maintenance resets. A
logistic regression combines these features, all of which use only data available at the end of each day.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.functions.dates import Day, calendar_date, date_literal
from seamline.functions.measures import has_alert, is_active, is_positive

# Window size of a machine's rolling baseline, counting only days with readings.
BASELINE_DAYS = 60

_NON_FEATURE_COLUMNS = ("equipment_id", "date", "label")


def build_alert_examples(sensors: DataFrame) -> DataFrame:
    """Build one feature row per machine and day. ``label`` indicates whether the next day has an alert.

    The label is null if the next day has no readings, for example on the latest date.
    """

    def fraction_true(flag: Column) -> Column:
        return F.avg(flag.cast("int"))

    is_operating = is_active() & is_positive("fuel_consumption")
    daily_stats = sensors.groupBy("equipment_id", calendar_date().alias("date")).agg(
        F.log(F.count("*")).alias("log_readings"),
        fraction_true(has_alert()).alias("alert_share"),
        fraction_true(is_active()).alias("active_share"),
        fraction_true(F.col("status").eqNullSafe("maintenance")).alias(
            "maintenance_share"
        ),
        F.avg(F.when(is_operating, F.log("fuel_consumption"))).alias("log_fuel"),
    )
    equipment_window = Window.partitionBy("equipment_id").orderBy("date")
    alerted = (F.col("alert_share") > 0).cast("double")
    log_fuel = F.col("log_fuel")

    def rolling_mean(value: Column, window_size: int) -> Column:
        return F.avg(value).over(
            equipment_window.rowsBetween(1 - window_size, Window.currentRow)
        )

    def subtract_fuel_baseline(value: Column) -> Column:
        return F.coalesce(value - rolling_mean(log_fuel, BASELINE_DAYS), F.lit(0.0))

    has_next_day = F.lead("date").over(equipment_window) == F.date_add("date", 1)
    return daily_stats.withColumns(
        {
            "alerted": alerted,
            "alert_days_3": rolling_mean(alerted, 3),
            "alert_days_7": rolling_mean(alerted, 7),
            "alert_days_norm": rolling_mean(alerted, BASELINE_DAYS),
            "excess_fuel": subtract_fuel_baseline(log_fuel),
            "excess_fuel_3": subtract_fuel_baseline(rolling_mean(log_fuel, 3)),
            "label": F.when(
                has_next_day, F.lead("alert_share").over(equipment_window) > 0
            ),
        }
    ).drop("log_fuel")


def predict_alert_risk(sensors: DataFrame, score_from: Day) -> DataFrame:
    """Train on the labelled days before ``score_from``, and predict ``risk`` for every day from that date on."""
    examples = written(build_alert_examples(sensors))
    is_before_cutoff = F.col("date") < date_literal(score_from)
    train_df = (
        examples.filter(is_before_cutoff)
        .withColumn("outcome", F.col("label").cast("double"))
        .dropna(subset=["outcome"])
    )
    scoring_df = examples.filter(~is_before_cutoff)

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("label")
    ).first()
    if num_positives in (0, num_examples):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            *_NON_FEATURE_COLUMNS,
            F.lit((num_positives + 1) / (num_examples + 2)).alias("risk")
        )

    feature_columns = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    assembled_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(labelCol="outcome", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        F.col(name) * weight
        for name, weight in zip(feature_columns, model.coefficients.toArray().tolist())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return scoring_df.select(
        *_NON_FEATURE_COLUMNS, (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
