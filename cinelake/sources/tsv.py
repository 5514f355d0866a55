"""Tab-separated files with a header, read with Spark's CSV reader.

Columns bind by position, so the reader checks each file's header against the
schema's names (``enforceSchema=false``) and fails on a file whose columns are
named or ordered differently, instead of silently filling the wrong columns.
Files whose order may vary should be loaded as lines and parsed with
:mod:`cinelake.sources.dumps`, which binds by name.

Field rules match the line parser: quotes are ordinary characters; ``\\N`` and
empty fields are NULL; short lines are padded with NULLs and extra fields are
dropped; integers are NULL unless they are an optional sign plus digits within
32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.functions.columns import MISSING_TOKEN, missing_as_null, strict_int
from cinelake.schemas import AKAS, AKAS_INT_COLUMNS, BASICS, BASICS_INT_COLUMNS

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "nullValue": MISSING_TOKEN,
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_tsv(spark: SparkSession, path: str, schema: StructType, int_columns: list[str]) -> DataFrame:
    """Typed rows of TSV files under ``schema`` (every column nullable).

    Fields are read as text and typed with the library's own rules, so the
    result does not depend on the CSV reader's number parsing.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**TSV_OPTIONS).csv(path)
    return raw.select(
        [
            (strict_int(missing_as_null(f.name)) if f.name in int_columns else missing_as_null(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """TSV files with column types inferred from the data (an extra pass over it)."""
    return spark.read.options(**TSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_akas_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, AKAS, AKAS_INT_COLUMNS)


def read_basics_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, BASICS, BASICS_INT_COLUMNS)
