"""Build small DataFrames from Python values, such as settings and scores."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from ``rows`` without starting a Python worker."""
    structs = [
        F.struct(*map(_to_literal, row)).cast(f"struct<{schema}>") for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_literal_df(spark, [], schema).filter(F.lit(False))


def _to_literal(value: object) -> Column:
    """Build a literal, passing dates and datetimes as ISO strings to avoid time zone or calendar conversion."""
    return F.lit(value.isoformat() if isinstance(value, dt.date) else value)
