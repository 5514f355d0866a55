"""Shared steps of the document operators: reading tables, keys for rows, folds and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``bound`` rows of ``labels``, those of the smallest id hashes.

    ``labels`` has ``(doc_id, label)``. They are chosen before any document is
    read, so the side that is broadcast has at most ``bound`` rows whatever the
    size of both tables.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").alias("labelled_id"), "label")
        .orderBy(F.xxhash64("labelled_id"), "label")
        .limit(bound)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: runs of ASCII letters (lower-cased), digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches one after the other, so that a sorted group can be read as a stream."""
    for batch in batches:
        for part in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(part, 1000).columns))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for checkpoints and intermediate tables.

    It is the one the session names in ``spark.checkpoint.dir``, or else the
    one set on the Spark context.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared folder, so that a lost executor costs no recomputation.

    What was shuffled to compute it is of no more use then, and its files are freed at once.
    """
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(_FREES_SHUFFLES, None)
    spark.conf.set(_FREES_SHUFFLES, "true")
    try:
        # A frame takes this setting when it is made.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(_FREES_SHUFFLES)
        else:
            spark.conf.set(_FREES_SHUFFLES, before)
