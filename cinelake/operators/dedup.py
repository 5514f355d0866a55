"""Counting exactly repeated rows once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows_by(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows, shuffled on ``key`` only.

    Hash-partitioning on the key satisfies the all-column grouping of
    ``distinct()``, so the exchange that a later join or aggregation on the same
    key needs is the only one. All rows with a NULL key go to one task, so the key
    should be one that the table never leaves out.
    """
    return df.repartition(key).distinct()


def stored_and_distinct_counts(df: DataFrame, key: str) -> DataFrame:
    """Per key: stored rows and distinct rows, in one shuffle on the key.

    Rows are equal when every column is equal, NULL matching NULL.
    """
    per_row = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(key).agg(
        F.sum("copies").alias("storedRows"),
        F.count(F.lit(1)).alias("distinctRows"),
    )


def distinct_counts_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: ``rows`` and the number of distinct non-null values of each column.

    One pass and one shuffle on the key. The distinct values of a key are held
    together, so they must be few, like the regions of a title.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), *[F.size(F.collect_set(c)).cast("bigint").alias(c) for c in columns]
    )
