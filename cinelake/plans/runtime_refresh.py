"""The yearly film runtime report, kept up to date from delivery to delivery by what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs import catalogue_from_dumps
from cinelake.plans.catalog import first_rows_of_films
from cinelake.sinks.lake import write_parquet
from cinelake.sources.tables import read_dump_lines
from cinelake.workspace import fresh_folder

_COUNTED = ["titleId", "startYear", "runtimeMinutes"]


def counted_films(catalogue_df: DataFrame) -> DataFrame:
    """What each title adds to the report: ``titleId, startYear, runtimeMinutes, films``."""
    return first_rows_of_films(catalogue_df).groupBy(*_COUNTED).agg(F.count(F.lit(1)).alias("films"))


def changed_films(before: DataFrame, after: DataFrame) -> DataFrame:
    """What titles add now that they did not before, and, with negative ``films``, the other way round.

    Both sides are added up map-side; titles that did not change cancel out.
    """
    taken_back = before.select(*_COUNTED, (-F.col("films")).alias("films"))
    return after.unionByName(taken_back).groupBy(*_COUNTED).agg(F.sum("films").alias("films")).where("films <> 0")


def with_changes(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals per year, ``startYear, films, totalRuntime``, once the changes are added or taken back.

    A year that has lost all its films stays, with zeros.
    """
    added = changes.select("startYear", "films", (F.col("films") * F.col("runtimeMinutes")).alias("totalRuntime"))
    both = added if totals is None else added.unionByName(totals)
    return both.groupBy("startYear").agg(F.sum("films").alias("films"), F.sum("totalRuntime").alias("totalRuntime"))


def add_delivery(spark: SparkSession, root: str, catalogue_df: DataFrame, number: int, previous: int | None = None) -> DataFrame:
    """Store films and totals after delivery ``number``, made from those after ``previous``; returns the totals.

    Every delivery's state has its own folder, so a run that failed, or is repeated,
    starts from the same state and leaves the same one. Adding a delivery that is
    already counted under a new number changes no total.
    """
    folder = f"{root}/after-{number}"
    write_parquet(counted_films(catalogue_df), f"{folder}/films")
    films = spark.read.parquet(f"{folder}/films")
    if previous is None:
        write_parquet(with_changes(None, films), f"{folder}/totals")
    else:
        changes = changed_films(spark.read.parquet(f"{root}/after-{previous}/films"), films)
        write_parquet(with_changes(spark.read.parquet(f"{root}/after-{previous}/totals"), changes), f"{folder}/totals")
    return spark.read.parquet(f"{folder}/totals")


def refreshed_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """The report after a delivery, with each year's number of films before it."""
    earlier = before.select(F.col("startYear").alias("year"), F.col("films").alias("filmsBefore"))
    return after.join(earlier, F.col("startYear").eqNullSafe(F.col("year")), "left").select(
        "startYear",
        F.coalesce("filmsBefore", F.lit(0).cast("bigint")).alias("filmsBefore"),
        "films",
        "totalRuntime",
        F.expr("CASE WHEN films > 0 THEN totalRuntime div films END").alias("avgRunTime"),
    )


def yearly_runtime_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly runtime report brought from the first delivery in ``folder`` to the next."""
    root = fresh_folder(spark, "runtime_refresh")
    before = add_delivery(spark, root, catalogue_from_dumps(read_dump_lines(spark, folder)), 1)
    after = add_delivery(spark, root, catalogue_from_dumps(read_dump_lines(spark, folder, "dump_lines_next")), 2, previous=1)
    return refreshed_report(before, after)
