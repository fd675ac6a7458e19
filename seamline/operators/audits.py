"""Data quality checks for problems in the raw data that the metrics would not reveal."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from seamline.functions.parsing import finite_or_null, parse_shift
from seamline.operators.trends import fill_missing_dates

SHIFTS = ("Day", "Night")


def find_missing_shifts(logs: DataFrame) -> DataFrame:
    """Return the ``mine_id``, ``date`` and ``shift`` of every expected report that is missing.

    Each shift that a mine has ever logged is expected on every day from the mine's first log to its last.
    Shifts other than day and night are ignored.
    """
    reported_shifts = (
        logs.withColumn("shift", parse_shift(F.col("shift")))
        .groupBy("mine_id", "date")
        .agg(*(F.bool_or(F.col("shift") == shift).alias(shift) for shift in SHIFTS))
        .dropna(subset=list(SHIFTS))
    )
    mine_days = fill_missing_dates(
        reported_shifts, "mine_id", dict.fromkeys(SHIFTS, False)
    )
    mine_window = Window.partitionBy("mine_id")
    missing_shift_exprs = [
        F.when(F.bool_or(shift).over(mine_window) & ~F.col(shift), shift)
        for shift in SHIFTS
    ]
    missing_by_day = mine_days.select(
        "mine_id", "date", F.array(*missing_shift_exprs).alias("absent")
    )
    return missing_by_day.select(
        "mine_id", "date", F.explode("absent").alias("shift")
    ).dropna(subset=["shift"])


def find_unmatched_keys(
    logs: DataFrame,
    mines: DataFrame,
    sensors: DataFrame,
    units: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Return the join keys that an inner join between two datasets would drop, with their row counts."""
    checks = [
        _count_unmatched(
            "mine_id", logs, mines, "logs_without_mine", "mine_without_logs"
        ),
        _count_unmatched(
            "equipment_id",
            sensors,
            units,
            "readings_without_unit",
            "unit_without_readings",
        ),
        _count_unmatched("mine_id", units, mines, "unit_without_mine"),
        _count_unmatched("location", mines, sites, "location_without_site"),
    ]
    unmatched = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), checks
    )
    return unmatched.select("check_name", "mine_id", "text_key", "row_count")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's null, non-finite and exact distinct counts, and its finite min and max.

    Each column is scanned and aggregated separately. With Parquet this reads no more data than a single scan
    of all columns, which would have to duplicate every row once per distinct count.
    """
    profiles = reduce(
        DataFrame.union, (_profile_column(df, field) for field in df.schema)
    )
    return profiles.select(F.lit(table_name).alias("table_name"), "*")


def _count_unmatched(
    key: str,
    left: DataFrame,
    right: DataFrame,
    left_only_label: str,
    right_only_label: str | None = None,
) -> DataFrame:
    """Count rows per unmatched key. One aggregation over the union checks both directions without a join."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    check_name = F.when(F.bool_and("is_left"), left_only_label).when(
        ~F.bool_or("is_left"), right_only_label
    )
    return (
        tagged_keys.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("mine_id" if key == "mine_id" else "text_key"))
        .agg(check_name.alias("check_name"), F.count("*").alias("row_count"))
        .filter(F.col("check_name").isNotNull())
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    is_measure = isinstance(field.dataType, DoubleType)
    raw_value = F.col("value")
    value = finite_or_null(raw_value) if is_measure else raw_value
    numeric_value = value if is_measure else F.lit(None).cast("double")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        df.groupBy(F.col(field.name).alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(raw_value.isNull()).alias("null_count"),
            count_rows_where(raw_value.isNotNull() & value.isNull()).alias(
                "non_finite_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
