"""Lookups on the mines dimension table, which may have several rows per mine and grows over time.

No broadcast hint is used: Spark broadcasts the table automatically while it is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_mines(df: DataFrame, mines: DataFrame) -> DataFrame:
    """Inner join to ``mines`` on ``mine_id``. Duplicate mine entries fan out, and unmatched rows are dropped."""
    return df.join(mines, "mine_id")


def mine_locations(mines: DataFrame) -> DataFrame:
    """Return one non-null ``location`` per mine, resolving conflicts to the smallest by code point."""
    with_location_df = mines.filter(F.col("location").isNotNull())
    return with_location_df.groupBy("mine_id").agg(F.min("location").alias("location"))
