"""Parquet lake folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    files: int | None = None,
) -> None:
    """Write ``df`` as Parquet under a save mode; a failed write raises.

    ``overwrite`` (the default) replaces the folder, so a rerun never piles up
    copies; ``append`` adds one more copy of the rows per run. ``partition_by``
    lays the folder out by column values so that filters on them prune files
    (the columns then read back last). ``files`` spreads the rows round-robin
    over that many write tasks to size the output files.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    if files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the outcome of a write that was not broken off."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def replace_safely(df: DataFrame, path: str) -> None:
    """Replace a folder by a frame that may read from it.

    The new state is first written whole to a folder beside it, from which
    :func:`restored` repairs the folder if the second write is broken off.
    """
    write_parquet(df, f"{path}_next")
    write_parquet(df.sparkSession.read.parquet(f"{path}_next"), path)


def restored(spark: SparkSession, path: str) -> str:
    """The folder, put into its next state first if :func:`replace_safely` did not finish."""
    if not is_complete(spark, path) and is_complete(spark, f"{path}_next"):
        write_parquet(spark.read.parquet(f"{path}_next"), path)
    return path
