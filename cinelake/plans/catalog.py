"""The joined catalogue and the questions asked of it directly.

The catalogue is one row per distinct alternative title whose key matches a
title-facts row: the 8 akas columns, then the 8 non-key basics columns. Both
inputs are deduplicated on a shuffle keyed by the join key, so the join itself
needs no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import distinct_rows_by
from cinelake.schemas import AKAS_COLUMNS, BASICS_COLUMNS, CATALOGUE_COLUMNS
from cinelake.sources.tables import read_akas, read_basics


def distinct_basics(basics: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per title for delivered title facts, whose same-key rows are copies.

    Only ``columns`` (plus the key) are carried, so the scan reads no more than
    the question needs, and filters on any of them still reach the scan.
    """
    keep = ["tconst"] + [c for c in (columns or BASICS_COLUMNS) if c != "tconst"]
    return distinct_rows_by(basics.select(*keep).where(F.col("tconst").isNotNull()), "tconst")


def distinct_akas(akas: DataFrame) -> DataFrame:
    """Distinct alternative-title rows with a key, partitioned by the key."""
    return distinct_rows_by(akas.where(F.col("titleId").isNotNull()), "titleId")


def join_catalogue(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Inner join of deduplicated inputs on ``titleId = tconst``, the key kept once.

    ``basics`` must already hold one row per key (see :func:`distinct_basics`).
    Its non-key columns follow the 8 akas columns in their fixed order.
    """
    b_cols = [c for c in basics.columns if c != "tconst"]
    ordered = [c for c in CATALOGUE_COLUMNS if c in AKAS_COLUMNS or c in b_cols]
    return akas.join(basics, akas["titleId"] == basics["tconst"], "inner").select(*ordered)


def catalogue(
    akas: DataFrame,
    basics: DataFrame,
    basics_columns: Sequence[str] | None = None,
    basics_rows_are_copies: bool = True,
) -> DataFrame:
    """The joined catalogue from raw inputs, exact repeats counted once on each side.

    With ``basics_rows_are_copies`` (delivered tables) a title's repeated rows are
    identical, so only the needed basics columns are deduplicated. Otherwise
    (freshly parsed dumps) every basics column takes part in the deduplication.
    """
    if basics_rows_are_copies:
        b = distinct_basics(basics, basics_columns)
    else:
        b = distinct_rows_by(basics.where(F.col("tconst").isNotNull()), "tconst")
    return join_catalogue(distinct_akas(akas), b)


def load_catalogue(spark: SparkSession, folder: str, basics_columns: Sequence[str] | None = None) -> DataFrame:
    return catalogue(read_akas(spark, folder), read_basics(spark, folder), basics_columns)


# --------------------------------------------------------------------------- join


def join_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per distinct alternative title with a known title."""
    return load_catalogue(spark, folder)


# The same result in DuckDB SQL over the tables as views.
JOIN_TITLES_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     b AS (SELECT DISTINCT * FROM title_basics)
SELECT a.titleId, a.ordering, a.title, a.region, a.language, a.types, a.attributes,
       a.isOriginalTitle, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult,
       b.startYear, b.endYear, b.runtimeMinutes, b.genres
FROM a JOIN b ON a.titleId = b.tconst
"""

# ------------------------------------------------------------------ yearly runtime


def first_rows_of_films(catalogue_df: DataFrame) -> DataFrame:
    """The rows through which films count in the yearly runtimes: those numbered 1, with a running time."""
    return catalogue_df.where(
        (F.col("titleType") == "movie")
        & F.col("runtimeMinutes").isNotNull()
        & (F.col("ordering") == 1)
    )


def runtime_totals_per_year(catalogue_df: DataFrame) -> DataFrame:
    """Sum of runtimes and number of films per release year, each film counted
    through its alternative-title rows numbered 1. A NULL year is a group."""
    return first_rows_of_films(catalogue_df).groupBy("startYear").agg(
        F.sum("runtimeMinutes").cast("bigint").alias("totalRuntime"),
        F.count(F.lit(1)).alias("films"),
    )


def truncated_mean_runtime_per_year(catalogue_df: DataFrame) -> DataFrame:
    """Yearly mean runtime as integer division of the total by the count."""
    totals = runtime_totals_per_year(catalogue_df)
    return totals.select(
        "startYear", F.expr("totalRuntime div films").cast("bigint").alias("avgRunTime")
    )


_YEAR_COLUMNS = ["titleType", "startYear", "runtimeMinutes"]


def avg_runtime_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean film runtime per release year, truncated to whole minutes."""
    return truncated_mean_runtime_per_year(load_catalogue(spark, folder, _YEAR_COLUMNS))


def runtime_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total runtime and number of counted films per release year."""
    return runtime_totals_per_year(load_catalogue(spark, folder, _YEAR_COLUMNS))


AVG_RUNTIME_BY_YEAR_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     b AS (SELECT DISTINCT * FROM title_basics),
     t AS (SELECT b.startYear, b.runtimeMinutes FROM a JOIN b ON a.titleId = b.tconst
           WHERE b.titleType = 'movie' AND b.runtimeMinutes IS NOT NULL AND a.ordering = 1)
SELECT startYear, CAST(sum(runtimeMinutes) // count(*) AS BIGINT) AS avgRunTime
FROM t GROUP BY startYear
"""

RUNTIME_TOTALS_BY_YEAR_SQL = """
WITH a AS (SELECT DISTINCT * FROM title_akas),
     b AS (SELECT DISTINCT * FROM title_basics),
     t AS (SELECT b.startYear, b.runtimeMinutes FROM a JOIN b ON a.titleId = b.tconst
           WHERE b.titleType = 'movie' AND b.runtimeMinutes IS NOT NULL AND a.ordering = 1)
SELECT startYear, CAST(sum(runtimeMinutes) AS BIGINT) AS totalRuntime,
       CAST(count(*) AS BIGINT) AS films
FROM t GROUP BY startYear
"""
