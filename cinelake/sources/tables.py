"""Readers of the delivered catalogue tables stored as Parquet.

``folder`` holds one ``<name>.parquet`` per table. Columns are selected by name
in their fixed order, so a table written with extra or reordered columns still
reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import AKAS, BASICS, RATINGS

TITLE_BASICS = "title_basics"
TITLE_AKAS = "title_akas"
RATING_EVENTS = "rating_events"
DUMP_LINES = "dump_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_akas(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, TITLE_AKAS), AKAS)


def read_basics(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, TITLE_BASICS), BASICS)


def read_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, RATING_EVENTS), RATINGS)


def read_dump_lines(spark: SparkSession, folder: str, name: str = DUMP_LINES) -> DataFrame:
    return read_table(spark, folder, name).select(
        F.col("file").cast("string"), F.col("lineNo").cast("bigint"), F.col("line").cast("string")
    )
